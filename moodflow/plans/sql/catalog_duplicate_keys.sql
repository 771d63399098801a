SELECT c.artist_key, c.song_key, count(*) AS tracks, count(c.lyrics) AS with_lyrics, min(u.used_track_id) AS kept_track_id
FROM cat c JOIN cat_used u ON u.artist_key = c.artist_key AND u.song_key = c.song_key
GROUP BY c.artist_key, c.song_key HAVING count(*) >= 2
