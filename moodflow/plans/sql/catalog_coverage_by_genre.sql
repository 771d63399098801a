SELECT tag, count(*) AS releases, count(*) FILTER (WHERE covered) AS covered,
       CAST(count(*) FILTER (WHERE covered) AS DOUBLE) / count(*) AS coverage
FROM (
  SELECT DISTINCT l.title, t.tag,
         a.artist_key IS NOT NULL AND u.artist_key IS NOT NULL AND u.used_has_lyrics AS covered
  FROM (SELECT title, genre FROM (
          SELECT title, genre, row_number() OVER (PARTITION BY title ORDER BY sent_at DESC, msg_id DESC) AS rn
          FROM rel WHERE title IS NOT NULL) WHERE rn = 1 AND genre IS NOT NULL) l
  JOIN tkeys k ON k.title = l.title AND k.valid
  LEFT JOIN cat_artist a ON a.artist_key = k.artist_key
  LEFT JOIN cat_used u ON u.artist_key = k.artist_key AND u.song_key = k.song_key,
  LATERAL (SELECT regexp_replace(unnest(string_split(l.genre, ' / ')), '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g') AS tag) t
  WHERE t.tag <> '')
GROUP BY tag
