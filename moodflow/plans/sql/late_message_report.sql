SELECT CAST(timezone('UTC', sent_at) AS DATE) AS day, count(*) AS messages,
       count(*) FILTER (WHERE lag > 3600) AS late, max(lag) AS max_lag_seconds
FROM (SELECT sent_at, epoch(sent_at)::BIGINT - epoch(event_at)::BIGINT AS lag FROM rel WHERE event_at IS NOT NULL)
GROUP BY 1
