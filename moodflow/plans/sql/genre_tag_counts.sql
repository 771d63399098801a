SELECT tag, count(*) AS messages, count(DISTINCT title) AS titles FROM rel_tags GROUP BY tag
