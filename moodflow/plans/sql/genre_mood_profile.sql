SELECT t.tag, count(*) AS songs, avg(s.polarity) AS mean_polarity, avg(s.subjectivity) AS mean_subjectivity,
       count(*) FILTER (WHERE s.cluster = 0) AS cluster_0, count(*) FILTER (WHERE s.cluster = 1) AS cluster_1,
       count(*) FILTER (WHERE s.cluster = 2) AS cluster_2
FROM song_tags t JOIN songs s ON s.title = t.title GROUP BY t.tag
