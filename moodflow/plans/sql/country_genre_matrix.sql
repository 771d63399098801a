SELECT country, tag, count(DISTINCT title) AS releases FROM (
  SELECT title,
         regexp_replace(unnest(string_split(country, ' / ')), '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g') AS country,
         genre
  FROM (SELECT DISTINCT title, genre, country FROM rel
        WHERE title IS NOT NULL AND genre IS NOT NULL AND country IS NOT NULL)) c,
  LATERAL (SELECT regexp_replace(unnest(string_split(c.genre, ' / ')), '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g') AS tag) g
WHERE country <> '' AND tag <> ''
GROUP BY 1, 2
