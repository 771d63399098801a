SELECT t.title, count(t.word) AS tokens,
       count(*) FILTER (WHERE s.word IS NOT NULL) AS scored,
       count(*) FILTER (WHERE m.word IS NOT NULL) AS modifiers,
       CAST(count(*) FILTER (WHERE s.word IS NOT NULL) AS DOUBLE) / nullif(count(t.word), 0) AS coverage
FROM latest_tok t
LEFT JOIN (SELECT word FROM lex WHERE intensity = 1) s ON s.word = t.word
LEFT JOIN (SELECT word FROM lex WHERE intensity <> 1) m ON m.word = t.word
GROUP BY t.title
