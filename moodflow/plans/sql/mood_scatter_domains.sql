SELECT min(polarity) AS min_polarity, max(polarity) AS max_polarity,
       min(subjectivity) AS min_subjectivity, max(subjectivity) AS max_subjectivity,
       list_sort(list(DISTINCT cluster) FILTER (WHERE cluster IS NOT NULL)) AS clusters
FROM (SELECT title, polarity, subjectivity, cluster FROM songs ORDER BY title LIMIT 1000)
