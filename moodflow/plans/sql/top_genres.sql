SELECT genre, songs, CAST(rank AS INTEGER) AS rank, 100.0 * songs / sum(songs) OVER () AS share_pct
FROM (SELECT genre, count(*) AS songs, row_number() OVER (ORDER BY count(*) DESC, genre) AS rank
      FROM songs WHERE genre IS NOT NULL GROUP BY genre)
WHERE rank <= 10
