SELECT artist_key, song_key, count(*) AS variants, list_sort(list(title)) AS titles
FROM tkeys WHERE valid GROUP BY artist_key, song_key HAVING count(*) >= 2
