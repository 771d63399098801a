SELECT k.artist_key, count(DISTINCT k.song_key) AS releases, count(*) AS messages,
       min(r.event_at) AS first_event_at, max(r.event_at) AS last_event_at
FROM rel r JOIN tkeys k ON k.title = r.title WHERE k.valid GROUP BY k.artist_key
