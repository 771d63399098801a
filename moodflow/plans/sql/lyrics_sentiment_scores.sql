SELECT msg_id, title,
       CASE WHEN bool_or(has_text) THEN coalesce(avg(CASE WHEN wp IS NOT NULL THEN least(greatest(wp * coalesce(mi, 1.0) * CASE WHEN coalesce(neg, false) THEN -0.5 ELSE 1.0 END, -1.0), 1.0) END), 0.0) END AS polarity,
       CASE WHEN bool_or(has_text) THEN coalesce(avg(CASE WHEN ws IS NOT NULL THEN least(greatest(ws * coalesce(mi, 1.0), 0.0), 1.0) END), 0.0) END AS subjectivity
FROM (
  SELECT t.*, s.polarity AS wp, s.subjectivity AS ws, m.intensity AS mi,
         (t.prev1 IN ('no', 'not', 'never') OR coalesce(suffix(t.prev1, 'n''t'), false))
           OR (m.intensity IS NOT NULL AND (t.prev2 IN ('no', 'not', 'never') OR coalesce(suffix(t.prev2, 'n''t'), false))) AS neg
  FROM (
    SELECT msg_id, title, lyrics IS NOT NULL AS has_text, toks[i] AS word,
           CASE WHEN i > 1 THEN toks[i - 1] END AS prev1, CASE WHEN i > 2 THEN toks[i - 2] END AS prev2
    FROM (SELECT msg_id, title, lyrics, regexp_extract_all(lower(lyrics), '[\pL'']+') AS toks FROM lyr WHERE is_obj) x,
         LATERAL (SELECT unnest(CASE WHEN len(coalesce(toks, [])) = 0 THEN [NULL::BIGINT]
                                     ELSE range(1, len(toks) + 1) END) AS i)) t
  LEFT JOIN (SELECT * FROM lex WHERE intensity = 1) s ON s.word = t.word
  LEFT JOIN (SELECT * FROM lex WHERE intensity <> 1) m ON m.word = t.prev1)
GROUP BY msg_id, title
