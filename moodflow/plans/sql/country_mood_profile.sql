SELECT c.country, count(*) AS songs, avg(s.polarity) AS mean_polarity, avg(s.subjectivity) AS mean_subjectivity,
       CAST(count(*) FILTER (WHERE s.polarity > 0) AS DOUBLE) / nullif(count(s.polarity), 0) AS share_positive
FROM (SELECT DISTINCT title, c AS country FROM (
        SELECT title, regexp_replace(unnest(string_split(country, ' / ')), '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g') AS c
        FROM songs WHERE country IS NOT NULL) WHERE c <> '') c
JOIN songs s ON s.title = c.title GROUP BY c.country
