SELECT title, genre, country, lyrics, polarity, subjectivity, cluster, processed_at FROM songs
