SELECT title, polarity, subjectivity, cluster FROM songs ORDER BY title LIMIT 1000
