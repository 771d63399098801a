SELECT CAST(date_trunc('month', timezone('UTC', processed_at)) AS DATE) AS month, count(*) AS songs,
       avg(polarity) AS mean_polarity, avg(subjectivity) AS mean_subjectivity,
       CAST(count(*) FILTER (WHERE polarity > 0) AS DOUBLE) / nullif(count(polarity), 0) AS share_positive
FROM songs GROUP BY 1
