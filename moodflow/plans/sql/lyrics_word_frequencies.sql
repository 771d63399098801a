SELECT word, occurrences, songs, CAST(rank AS INTEGER) AS rank FROM (
  SELECT word, count(*) AS occurrences, count(DISTINCT title) AS songs,
         row_number() OVER (ORDER BY count(*) DESC, word) AS rank
  FROM latest_tok WHERE word IS NOT NULL GROUP BY word)
WHERE rank <= 100
