-- Shared building blocks of the DuckDB statements, one per "-- view:" marker,
-- in dependency order.  A statement gets the views it names as a WITH clause.
-- White space is [\s\x0B\x{85}\pZ]: the Unicode White_Space characters.

-- view: rel_raw
SELECT msg_id, topic_partition, msg_offset, sent_at, decode(value) AS v,
       CASE WHEN json_valid(decode(value)) THEN json_type(decode(value)) = 'OBJECT' ELSE false END AS is_obj
FROM release_messages

-- view: rel
SELECT msg_id, topic_partition, msg_offset, sent_at,
       CASE WHEN is_obj AND regexp_full_match(coalesce(json_extract_string(v, '$."@timestamp"'), ''),
                 '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})')
            THEN TRY_CAST(json_extract_string(v, '$."@timestamp"') AS TIMESTAMPTZ) END AS event_at,
       CASE WHEN is_obj AND json_type(v, '$.Genere') = 'VARCHAR' THEN json_extract_string(v, '$.Genere') END AS genre,
       CASE WHEN is_obj AND json_type(v, '$.Country') = 'VARCHAR' THEN json_extract_string(v, '$.Country') END AS country,
       CASE WHEN is_obj AND json_type(v, '$.artists_songs') = 'VARCHAR' THEN json_extract_string(v, '$.artists_songs') END AS title
FROM rel_raw

-- view: lyr
SELECT msg_id, sent_at,
       CASE WHEN is_obj AND regexp_full_match(coalesce(json_extract_string(v, '$."@timestamp"'), ''),
                 '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})')
            THEN TRY_CAST(json_extract_string(v, '$."@timestamp"') AS TIMESTAMPTZ) END AS event_at,
       CASE WHEN is_obj AND json_type(v, '$.Genere') = 'VARCHAR' THEN json_extract_string(v, '$.Genere') END AS genre,
       CASE WHEN is_obj AND json_type(v, '$.Country') = 'VARCHAR' THEN json_extract_string(v, '$.Country') END AS country,
       CASE WHEN is_obj AND json_type(v, '$.artists_songs') = 'VARCHAR' THEN json_extract_string(v, '$.artists_songs') END AS title,
       CASE WHEN is_obj AND json_type(v, '$.Lyrics') = 'VARCHAR' THEN json_extract_string(v, '$.Lyrics') END AS lyrics,
       is_obj
FROM (SELECT msg_id, sent_at, decode(value) AS v,
             CASE WHEN json_valid(decode(value)) THEN json_type(decode(value)) = 'OBJECT' ELSE false END AS is_obj
      FROM lyrics_messages)

-- view: tparts
SELECT title,
       coalesce(regexp_matches(title, '^(.+?) - (.+?)(?: \[([^\]]+)\])?(?: \((\d{4})\))?$'), false) AS valid,
       nullif(regexp_extract(title, '^(.+?) - (.+?)(?: \[([^\]]+)\])?(?: \((\d{4})\))?$', 1), '') AS artist,
       nullif(regexp_extract(title, '^(.+?) - (.+?)(?: \[([^\]]+)\])?(?: \((\d{4})\))?$', 2), '') AS song,
       nullif(regexp_extract(title, '^(.+?) - (.+?)(?: \[([^\]]+)\])?(?: \((\d{4})\))?$', 3), '') AS kind,
       CAST(nullif(regexp_extract(title, '^(.+?) - (.+?)(?: \[([^\]]+)\])?(?: \((\d{4})\))?$', 4), '') AS INTEGER) AS year
FROM (SELECT DISTINCT title FROM rel WHERE title IS NOT NULL)

-- view: tkeys
SELECT title, valid,
       regexp_replace(lower(artist), '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g') AS artist_key,
       regexp_replace(lower(song), '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g') AS song_key
FROM tparts

-- view: cat
SELECT track_id, added_at, lyrics,
       regexp_replace(lower(artist), '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g') AS artist_key,
       regexp_replace(lower(song), '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g') AS song_key
FROM lyrics_catalog

-- view: cat_used
SELECT artist_key, song_key, added_at AS key_added_at, track_id AS used_track_id,
       lyrics IS NOT NULL AS used_has_lyrics
FROM (SELECT *, row_number() OVER (PARTITION BY artist_key, song_key ORDER BY added_at, track_id) AS rn FROM cat)
WHERE rn = 1

-- view: cat_artist
SELECT artist_key, min(added_at) AS artist_added_at FROM cat GROUP BY artist_key

-- view: looked
SELECT r.msg_id, r.title, r.sent_at, r.genre, r.country,
       CASE WHEN coalesce(k.valid, false) = false THEN 'invalid'
            WHEN a.artist_added_at IS NULL OR a.artist_added_at > r.sent_at THEN 'unknown_artist'
            WHEN u.key_added_at IS NULL OR u.key_added_at > r.sent_at OR NOT u.used_has_lyrics THEN 'retry'
            ELSE 'found' END AS status,
       u.used_track_id
FROM rel r
LEFT JOIN tkeys k ON k.title = r.title
LEFT JOIN cat_artist a ON k.valid AND a.artist_key = k.artist_key
LEFT JOIN cat_used u ON k.valid AND u.artist_key = k.artist_key AND u.song_key = k.song_key

-- view: lex
SELECT word, CAST(polarity AS DOUBLE) AS polarity, CAST(subjectivity AS DOUBLE) AS subjectivity,
       CAST(intensity AS DOUBLE) AS intensity
FROM sentiment_lexicon

-- view: latest
SELECT msg_id, sent_at, title, genre, country, lyrics
FROM (SELECT *, row_number() OVER (PARTITION BY title ORDER BY sent_at DESC, msg_id DESC) AS rn
      FROM lyr WHERE title IS NOT NULL)
WHERE rn = 1

-- view: latest_tok
SELECT title, lyrics IS NOT NULL AS has_text, i, toks[i] AS word,
       CASE WHEN i > 1 THEN toks[i - 1] END AS prev1, CASE WHEN i > 2 THEN toks[i - 2] END AS prev2
FROM (SELECT title, lyrics, regexp_extract_all(lower(lyrics), '[\pL'']+') AS toks FROM latest) t,
     LATERAL (SELECT unnest(CASE WHEN len(coalesce(toks, [])) = 0 THEN [NULL::BIGINT]
                                 ELSE range(1, len(toks) + 1) END) AS i)

-- view: latest_tok_scored
SELECT t.*, s.polarity AS wp, s.subjectivity AS ws, m.intensity AS mi,
       (t.prev1 IN ('no', 'not', 'never') OR coalesce(suffix(t.prev1, 'n''t'), false))
         OR (m.intensity IS NOT NULL AND (t.prev2 IN ('no', 'not', 'never') OR coalesce(suffix(t.prev2, 'n''t'), false))) AS neg,
       o.word IS NOT NULL AS is_mod
FROM latest_tok t
LEFT JOIN (SELECT * FROM lex WHERE intensity = 1) s ON s.word = t.word
LEFT JOIN (SELECT * FROM lex WHERE intensity <> 1) m ON m.word = t.prev1
LEFT JOIN (SELECT * FROM lex WHERE intensity <> 1) o ON o.word = t.word

-- view: latest_scores
SELECT title,
       CASE WHEN bool_or(has_text) THEN coalesce(avg(CASE WHEN wp IS NOT NULL THEN least(greatest(wp * coalesce(mi, 1.0) * CASE WHEN coalesce(neg, false) THEN -0.5 ELSE 1.0 END, -1.0), 1.0) END), 0.0) END AS polarity,
       CASE WHEN bool_or(has_text) THEN coalesce(avg(CASE WHEN ws IS NOT NULL THEN least(greatest(ws * coalesce(mi, 1.0), 0.0), 1.0) END), 0.0) END AS subjectivity
FROM latest_tok_scored
GROUP BY title

-- view: songs
SELECT l.title, l.genre, l.country, l.lyrics, s.polarity, s.subjectivity,
       CASE WHEN s.polarity IS NOT NULL AND s.subjectivity IS NOT NULL THEN
         (SELECT c.cluster FROM mood_centres c
          ORDER BY (s.polarity - c.polarity) ^ 2 + (s.subjectivity - c.subjectivity) ^ 2, c.cluster LIMIT 1)
       END AS cluster,
       l.sent_at AS processed_at
FROM latest l LEFT JOIN latest_scores s ON s.title = l.title

-- view: song_tags
SELECT DISTINCT title, trim_tag AS tag FROM (
  SELECT title, regexp_replace(unnest(string_split(genre, ' / ')), '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g') AS trim_tag
  FROM songs WHERE genre IS NOT NULL)
WHERE trim_tag <> ''

-- view: rel_tags
SELECT DISTINCT msg_id, title, trim_tag AS tag FROM (
  SELECT msg_id, title, regexp_replace(unnest(string_split(genre, ' / ')), '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g') AS trim_tag
  FROM rel WHERE genre IS NOT NULL)
WHERE trim_tag <> ''
