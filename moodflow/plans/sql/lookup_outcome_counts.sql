SELECT status, count(*) AS messages, count(DISTINCT title) AS titles FROM looked GROUP BY status
