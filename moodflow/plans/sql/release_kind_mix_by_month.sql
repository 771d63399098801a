SELECT CAST(date_trunc('month', timezone('UTC', f.first_at)) AS DATE) AS month, coalesce(p.kind, 'none') AS kind,
       count(*) AS releases
FROM (SELECT title, min(sent_at) AS first_at FROM rel WHERE title IS NOT NULL GROUP BY title) f
JOIN tparts p ON p.title = f.title WHERE p.valid GROUP BY 1, 2
