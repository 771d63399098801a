SELECT tag, CAST(rank AS INTEGER) AS rank, title, polarity, processed_at FROM (
  SELECT t.tag, s.title, s.polarity, s.processed_at,
         row_number() OVER (PARTITION BY t.tag ORDER BY s.processed_at DESC, s.title) AS rank
  FROM song_tags t JOIN songs s ON s.title = t.title WHERE s.polarity > 0)
WHERE rank <= 5
