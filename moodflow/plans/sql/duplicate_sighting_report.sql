SELECT title, count(*) AS sightings, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
       count(DISTINCT topic_partition) AS partitions
FROM rel WHERE title IS NOT NULL GROUP BY title HAVING count(*) >= 2
