"""Jobs over scored lyrics and the song store: sentiment, moods and dashboard panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodflow.functions.text import split_tags, tokens
from moodflow.operators import dashboard
from moodflow.operators.lookup import with_title_keys
from moodflow.operators.moods import assign_moods, fit_moods, nearest_centre, save_moods
from moodflow.operators.sentiment import candidate_words, score_sentiment, token_scores
from moodflow.operators.similar import nearest_by_mood
from moodflow.operators.store import STORED_COLUMNS, SongStore, latest_messages, score_and_label, stored_songs
from moodflow.plans import inputs
from moodflow.session import run_folder
from moodflow.sources.tables import read_table
from moodflow.sources.topics import decode_lyrics_messages


def lyrics_sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polarity and subjectivity of every lyrics message whose value is a JSON object."""
    msgs = decode_lyrics_messages(read_table(spark, data_dir, "lyrics_messages"), with_flag=True)
    msgs = msgs.where("is_object")
    return score_sentiment(msgs, inputs.lexicon(spark, data_dir), key="msg_id", text="lyrics",
                           carry=("title",)).select("msg_id", "title", "polarity", "subjectivity")


def assign_mood_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest given mood centre (and its distance) of every scored lyrics message."""
    scored = lyrics_sentiment_scores(spark, data_dir)
    return assign_moods(scored, inputs.centres(spark, data_dir)).select("msg_id", "cluster", "distance")


def upsert_scored_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the song store (one row per title, newest message wins) and read it back."""
    rows = stored_songs(inputs.lyrics(spark, data_dir), inputs.lexicon(spark, data_dir),
                        inputs.centres(spark, data_dir), keep_msg_id=True)
    store = SongStore(spark, run_folder(spark, "song-store"))
    store.upsert(rows, batch_id=0)
    return store.current().select(*STORED_COLUMNS)


def stored_song_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.record_count(inputs.song_rows(spark, data_dir, []), "songs")


def top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most frequent whole genre strings with their share of the ten."""
    return dashboard.top_terms(inputs.song_rows(spark, data_dir, ["genre"]), "genre", 10)


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most frequent whole country strings with their share of the ten."""
    return dashboard.top_terms(inputs.song_rows(spark, data_dir, ["country"]), "country", 10)


def songs_over_time(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Stored songs per automatic time bucket of processing time, empty buckets included."""
    return dashboard.date_histogram(inputs.song_rows(spark, data_dir, []), "processed_at", start, end)


def songs_per_day_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily stored songs per mood cluster over every day and cluster, zeros included."""
    songs = inputs.songs(spark, data_dir).withColumn("day", F.to_date("processed_at"))
    span = songs.agg(F.struct(F.min("day").alias("lo"), F.max("day").alias("hi")).alias("s")).scalar()
    clusters = [c for c, _, _ in inputs.centres(spark, data_dir)]
    grid = (spark.range(1)
            .select(F.explode(F.sequence(span["lo"], span["hi"])).alias("day"))
            .where(F.col("day").isNotNull())
            .select("day", F.explode(F.array(*[F.lit(c) for c in clusters])).alias("cluster")))
    counts = (songs.where(F.col("cluster").isNotNull())
              .groupBy("day", "cluster").agg(F.count(F.lit(1)).alias("songs")))
    return (grid.join(counts, ["day", "cluster"], "left")
            .select("day", F.col("cluster").cast("int"),
                    F.coalesce("songs", F.lit(0)).cast("long").alias("songs")))


def mood_scatter_points(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """The first ``n`` stored songs by title as points; only these are scored."""
    first = latest_messages(inputs.lyrics(spark, data_dir), ["lyrics"]).orderBy("title").limit(n)
    return dashboard.scatter_points(
        score_and_label(first, inputs.lexicon(spark, data_dir), inputs.centres(spark, data_dir)), n)


def mood_scatter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.scatter_domains(mood_scatter_points(spark, data_dir))


def scoped_song_store(spark: SparkSession, data_dir: str, start=None, end=None,
                      condition=None) -> DataFrame:
    """Stored songs within [start, end) that meet an optional condition."""
    return dashboard.scope(inputs.songs(spark, data_dir), start, end, condition)


def _song_tags(songs: DataFrame, field: str = "genre", name: str = "tag") -> DataFrame:
    return songs.select("*", F.explode(split_tags(field)).alias(name))


def _mood_means(prefix: str = "") -> list:
    return [F.avg("polarity").alias("mean_polarity"), F.avg("subjectivity").alias("mean_subjectivity")]


def genre_mood_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre tag: songs, mean scores and how its songs split over the clusters."""
    tagged = _song_tags(inputs.songs(spark, data_dir))
    return tagged.groupBy("tag").agg(
        F.count(F.lit(1)).alias("songs"), *_mood_means(),
        *[F.count_if(F.col("cluster") == i).alias(f"cluster_{i}") for i in range(3)])


def latest_mood_picks(spark: SparkSession, data_dir: str, mood: str = "happy", n: int = 5) -> DataFrame:
    """The ``n`` latest happy (polarity > 0) or sad (< 0) songs per genre tag."""
    songs = inputs.songs(spark, data_dir)
    cond = F.col("polarity") > 0 if mood == "happy" else F.col("polarity") < 0
    tagged = _song_tags(songs.where(cond))
    w = Window.partitionBy("tag").orderBy(F.col("processed_at").desc(), F.col("title").asc())
    return (tagged.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("tag", F.col("rank").cast("int"), "title", "polarity", "processed_at"))


def lexicon_candidate_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of the stored songs that could be added to the lexicon, with scores taken from the lines around them."""
    songs = inputs.song_rows(spark, data_dir, ["lyrics"]).where("lyrics is not null")
    return candidate_words(songs.select("title", "lyrics"), inputs.lexicon(spark, data_dir))


def similar_mood_songs(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """For every stored song, the ``n`` songs of other artists closest in mood among those that share a genre tag."""
    songs = with_title_keys(inputs.songs(spark, data_dir)).where("valid").select(
        "title", F.col("artist_key").alias("artist"), split_tags("genre").alias("tags"), "polarity", "subjectivity")
    return nearest_by_mood(songs, n)


def _positive_share():
    known = F.col("polarity").isNotNull()
    return (F.count_if(known & (F.col("polarity") > 0)) / F.nullif(F.count_if(known), F.lit(0))) \
        .cast("double").alias("share_positive")


def country_mood_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: songs, mean scores and the share of positive songs."""
    tagged = _song_tags(inputs.songs(spark, data_dir), "country", "country_tag")
    return (tagged.groupBy("country_tag")
            .agg(F.count(F.lit(1)).alias("songs"), *_mood_means(), _positive_share())
            .withColumnRenamed("country_tag", "country"))


def mood_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly song count, mean mood and share of positive songs."""
    songs = inputs.songs(spark, data_dir).withColumn("month", F.trunc("processed_at", "month"))
    return songs.groupBy("month").agg(F.count(F.lit(1)).alias("songs"), *_mood_means(), _positive_share())


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per mood cluster: size, mean scores and its most common genre tag."""
    songs = inputs.songs(spark, data_dir).where(F.col("cluster").isNotNull())
    stats = songs.groupBy("cluster").agg(F.count(F.lit(1)).alias("songs"), *_mood_means())
    tag_counts = _song_tags(songs).groupBy("cluster", "tag").agg(F.count(F.lit(1)).alias("n"))
    top = (tag_counts.groupBy("cluster")
           .agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("tag"))).alias("t"))
           .select("cluster", F.col("t.tag").alias("top_tag"), (-F.col("t.neg")).alias("top_tag_songs")))
    return (stats.join(top, "cluster", "left")
            .select("cluster", "songs", "mean_polarity", "mean_subjectivity", "top_tag",
                    F.coalesce("top_tag_songs", F.lit(0)).cast("long").alias("top_tag_songs")))


def artist_mood_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per artist: stored songs, mean mood, and the happiest and saddest title."""
    songs = with_title_keys(inputs.songs(spark, data_dir)).where("valid")
    pol, title = F.col("polarity"), F.col("title")
    return songs.groupBy("artist_key").agg(
        F.count(F.lit(1)).alias("songs"), *_mood_means(),
        F.min(F.when(pol.isNotNull(), F.struct((-pol).alias("k"), title.alias("t"))))["t"].alias("happiest_title"),
        F.min(F.when(pol.isNotNull(), F.struct(pol.alias("k"), title.alias("t"))))["t"].alias("saddest_title"))


def lexicon_coverage_by_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored song: tokens, scored tokens, modifier tokens and scored share."""
    songs = inputs.song_rows(spark, data_dir, ["lyrics"]).select("title", "lyrics")
    t = token_scores(songs, ["title"], "lyrics", inputs.lexicon(spark, data_dir))
    counts = t.groupBy("title").agg(F.count("word").alias("tokens"), F.count_if("is_scored").alias("scored"),
                                    F.count_if("is_modifier").alias("modifiers"))
    return counts.withColumn("coverage", (F.col("scored") / F.nullif(F.col("tokens"), F.lit(0))).cast("double"))


def lyrics_word_frequencies(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` most frequent words of the stored lyrics, with the songs holding them."""
    songs = inputs.song_rows(spark, data_dir, ["lyrics"])

    def marked(words, once: bool):
        return F.transform(words, lambda word: F.struct(word.alias("word"), F.lit(once).alias("once")))

    # Every word as often as it occurs, then once for its song: so tasks remember words, not the words of each song.
    words = (songs.select(tokens("lyrics").alias("words"))
             .select(F.inline(F.concat(marked("words", False), marked(F.array_distinct("words"), True))))
             .groupBy("word").agg(F.count_if(~F.col("once")).alias("occurrences"), F.count_if("once").alias("songs")))
    top = words.orderBy(F.col("occurrences").desc(), F.col("word").asc()).limit(n)
    w = Window.orderBy(F.col("occurrences").desc(), F.col("word").asc())
    return top.select("word", "occurrences", "songs", F.row_number().over(w).cast("int").alias("rank"))


QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]


def approx_polarity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate polarity quantiles (rank error well under 1%) of the stored songs."""
    songs = inputs.songs(spark, data_dir).where(F.col("polarity").isNotNull())
    qs = songs.agg(F.percentile_approx("polarity", QUANTILES, 10000).alias("v"))
    return (qs.select(F.posexplode("v").alias("i", "polarity"))
            .select(F.element_at(F.array(*[F.lit(q) for q in QUANTILES]), F.col("i") + 1).alias("q"),
                    "polarity")
            .where(F.col("polarity").isNotNull()))


FIT_SCHEMA = T.StructType([
    T.StructField("cluster", T.IntegerType()), T.StructField("polarity", T.DoubleType()),
    T.StructField("subjectivity", T.DoubleType()), T.StructField("songs", T.LongType()),
])


def fit_mood_clusters(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    """Fit k mood clusters over the stored songs, save the model, report centres and sizes."""
    songs = inputs.songs(spark, data_dir)
    points = songs.where(F.col("polarity").isNotNull() & F.col("subjectivity").isNotNull())
    model, centres = fit_moods(points, k=k, seed=seed)
    if model is None:
        return spark.createDataFrame([], FIT_SCHEMA)
    save_moods(model, centres, run_folder(spark, "mood-model"))
    cluster, _ = nearest_centre(centres)
    sizes = points.select(cluster.alias("cluster")).groupBy("cluster").agg(F.count(F.lit(1)).alias("songs"))
    table = spark.createDataFrame([(c, p, s) for c, p, s in centres],
                                  "cluster int, polarity double, subjectivity double")
    return (table.join(sizes, "cluster", "left")
            .select("cluster", "polarity", "subjectivity",
                    F.coalesce("songs", F.lit(0)).cast("long").alias("songs")))


def mood_transitions_by_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each artist's next release moves from one mood cluster to another, or stays.

    Songs are in order of their earliest event time, those without one last, then by title.
    """
    songs = with_title_keys(inputs.songs(spark, data_dir).select("title", "cluster")).where("valid and cluster is not null")
    released = (inputs.lyrics(spark, data_dir).where(F.col("title").isNotNull())
                .groupBy("title").agg(F.min("event_at").alias("released_at")))
    in_order = Window.partitionBy("artist_key").orderBy(F.asc_nulls_last("released_at"), "title")
    moves = (songs.join(released, "title").select(
        "artist_key", F.col("cluster").alias("from_cluster"), F.lead("cluster").over(in_order).alias("to_cluster"))
        .where(F.col("to_cluster").isNotNull()))
    return moves.groupBy("artist_key", "from_cluster", "to_cluster").agg(F.count(F.lit(1)).alias("moves"))


def genre_signature_words(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Per genre tag, the ``n`` words whose share of songs is furthest above their share of all other songs."""
    songs = inputs.song_rows(spark, data_dir, ["genre", "lyrics"]).where("lyrics is not null")
    # A null tag stands for all songs and a null word for any word, so one count gives shares and totals.
    any_one = F.array(F.lit(None).cast("string"))
    pairs = (songs.select(F.concat(any_one, F.coalesce(split_tags("genre"), F.array())).alias("tags"),
                          F.concat(any_one, F.array_distinct(tokens("lyrics"))).alias("words"))
             .select(F.explode("tags").alias("tag"), "words").select("tag", F.explode("words").alias("word")))
    path = run_folder(spark, "tag-words")
    pairs.groupBy("tag", "word").agg(F.count(F.lit(1)).alias("songs")).write.parquet(path)
    counts = spark.read.parquet(path)
    all_songs = counts.where("tag is null and word is null").select(F.col("songs").alias("all_songs"))
    with_word = counts.where("tag is null and word is not null").select("word", F.col("songs").alias("with_word"))
    with_tag = counts.where("tag is not null and word is null").select("tag", F.col("songs").alias("with_tag"))
    held = (counts.where("tag is not null and word is not null").join(with_word, "word").join(with_tag, "tag")
            .withColumn("all_songs", all_songs.scalar()))
    elsewhere = (F.col("with_word") - F.col("songs")) / F.nullif(F.col("all_songs") - F.col("with_tag"), F.lit(0))
    excess = F.round(F.col("songs") / F.col("with_tag") - F.coalesce(elsewhere, F.lit(0.0)), 9)
    best = Window.partitionBy("tag").orderBy(F.desc("excess"), "word")
    return (held.withColumn("excess", excess).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
            .select("tag", "rank", "word", "songs", "excess"))
