SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS releases
FROM (SELECT DISTINCT title, genre, tag FROM (
        SELECT title, genre, regexp_replace(unnest(string_split(genre, ' / ')), '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g') AS tag
        FROM (SELECT DISTINCT title, genre FROM rel WHERE title IS NOT NULL AND genre IS NOT NULL)) WHERE tag <> '') a
JOIN (SELECT DISTINCT title, genre, tag FROM (
        SELECT title, genre, regexp_replace(unnest(string_split(genre, ' / ')), '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g') AS tag
        FROM (SELECT DISTINCT title, genre FROM rel WHERE title IS NOT NULL AND genre IS NOT NULL)) WHERE tag <> '') b
  ON a.title = b.title AND a.genre = b.genre AND a.tag < b.tag
GROUP BY 1, 2
