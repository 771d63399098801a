SELECT count(*) AS songs FROM songs
