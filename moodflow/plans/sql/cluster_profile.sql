SELECT s.cluster, s.songs, s.mean_polarity, s.mean_subjectivity, t.tag AS top_tag, coalesce(t.n, 0) AS top_tag_songs
FROM (SELECT cluster, count(*) AS songs, avg(polarity) AS mean_polarity, avg(subjectivity) AS mean_subjectivity
      FROM songs WHERE cluster IS NOT NULL GROUP BY cluster) s
LEFT JOIN (SELECT cluster, tag, n FROM (
             SELECT s.cluster, t.tag, count(*) AS n,
                    row_number() OVER (PARTITION BY s.cluster ORDER BY count(*) DESC, t.tag) AS rn
             FROM songs s JOIN song_tags t ON t.title = s.title WHERE s.cluster IS NOT NULL
             GROUP BY s.cluster, t.tag) WHERE rn = 1) t ON t.cluster = s.cluster
