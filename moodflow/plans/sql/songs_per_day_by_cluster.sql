SELECT d.day, c.cluster, count(s.title) AS songs
FROM (SELECT CAST(unnest(generate_series(min(CAST(timezone('UTC', processed_at) AS DATE)),
                                         max(CAST(timezone('UTC', processed_at) AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day
      FROM songs) d
CROSS JOIN (SELECT cluster FROM mood_centres) c
LEFT JOIN songs s ON CAST(timezone('UTC', s.processed_at) AS DATE) = d.day AND s.cluster = c.cluster
GROUP BY d.day, c.cluster
