SELECT to_timestamp(b.b) AS bucket_start, count(s.title) AS songs, b.iv AS interval_seconds
FROM (SELECT unnest(range(CAST(floor(lo / iv) * iv AS BIGINT), CAST(floor(hi / iv) * iv AS BIGINT) + 1, iv)) AS b, iv, lo, hi
      FROM (SELECT lo, hi,
                   (SELECT min(i) FROM unnest([1, 10, 60, 300, 1800, 3600, 10800, 43200, 86400, 604800, 2592000, 31536000]) u(i)
                    WHERE floor(hi / i) - floor(lo / i) + 1 <= 100) AS iv
            FROM (SELECT CAST(floor(epoch(min(processed_at))) AS BIGINT) AS lo,
                         CAST(floor(epoch(max(processed_at))) AS BIGINT) AS hi FROM songs))) b
LEFT JOIN songs s ON CAST(floor(floor(epoch(s.processed_at)) / b.iv) * b.iv AS BIGINT) = b.b
GROUP BY b.b, b.iv
