SELECT title,
       CASE WHEN len(pieces) >= 2 THEN pieces[1] END AS artist,
       CASE WHEN len(pieces) < 2 THEN NULL
            WHEN regexp_matches(song, '(^|[^\pL\pN_])[0-9]{4}([^\pL\pN_]|$)')
              THEN CASE WHEN length(song) > 6 THEN left(song, length(song) - 6) ELSE '' END
            ELSE song END AS song
FROM (SELECT title, pieces, lower(split_part(pieces[2], '[', 1)) AS song
      FROM (SELECT title, string_split(title, '-') AS pieces FROM (SELECT DISTINCT title FROM rel WHERE title IS NOT NULL)))
