SELECT artist_key, count(*) AS songs, avg(polarity) AS mean_polarity, avg(subjectivity) AS mean_subjectivity,
       arg_min(title, (-polarity, title)) FILTER (WHERE polarity IS NOT NULL) AS happiest_title,
       arg_min(title, (polarity, title)) FILTER (WHERE polarity IS NOT NULL) AS saddest_title
FROM (SELECT s.*, regexp_replace(lower(regexp_extract(s.title, '^(.+?) - (.+?)(?: \[([^\]]+)\])?(?: \((\d{4})\))?$', 1)),
                                 '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g') AS artist_key
      FROM songs s WHERE regexp_matches(s.title, '^(.+?) - (.+?)(?: \[([^\]]+)\])?(?: \((\d{4})\))?$'))
GROUP BY artist_key
