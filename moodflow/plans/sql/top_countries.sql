SELECT country, songs, CAST(rank AS INTEGER) AS rank, 100.0 * songs / sum(songs) OVER () AS share_pct
FROM (SELECT country, count(*) AS songs, row_number() OVER (ORDER BY count(*) DESC, country) AS rank
      FROM songs WHERE country IS NOT NULL GROUP BY country)
WHERE rank <= 10
