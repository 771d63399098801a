"""Explicit schemas used at every boundary."""

from pyspark.sql import types as T

S = T.StringType()

# Keys of a message on the release topic.  "Genere" is the live topic's own spelling.
RELEASE_KEYS = ["Genere", "Country", "artists_songs", "@timestamp"]

# Keys of a message on the lyrics topic.
LYRICS_KEYS = RELEASE_KEYS + ["Lyrics"]

# Keys of an archived release file, which spells its keys differently.
ARCHIVE_KEYS = ["Genre", "Country", "Artists_songs", "Timestamp"]

# Raw topic rows, as a broker (or a folder standing in for one) hands them out.
TOPIC = T.StructType([
    T.StructField("msg_id", T.LongType()), T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()), T.StructField("sent_at", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

LISTING_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("url", S),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("status", T.IntegerType()),
    T.StructField("html", S),
])

ARCHIVE_FILES = T.StructType([
    T.StructField("file_name", S), T.StructField("body", S),
    T.StructField("modified_at", T.TimestampType()),
])

LYRICS_CATALOG = T.StructType([
    T.StructField("track_id", T.LongType()), T.StructField("artist", S),
    T.StructField("song", S), T.StructField("lyrics", S),
    T.StructField("added_at", T.TimestampType()),
])

SENTIMENT_LEXICON = T.StructType([
    T.StructField("word", S), T.StructField("polarity", T.DoubleType()),
    T.StructField("subjectivity", T.DoubleType()), T.StructField("intensity", T.DoubleType()),
])

MOOD_CENTRES = T.StructType([
    T.StructField("cluster", T.IntegerType()), T.StructField("polarity", T.DoubleType()),
    T.StructField("subjectivity", T.DoubleType()),
])

# The stored, scored and mood-labelled songs, one row per title.
STORED_SONG = T.StructType([
    T.StructField("title", S), T.StructField("genre", S), T.StructField("country", S),
    T.StructField("lyrics", S), T.StructField("polarity", T.DoubleType()),
    T.StructField("subjectivity", T.DoubleType()), T.StructField("cluster", T.IntegerType()),
    T.StructField("processed_at", T.TimestampType()),
])

TABLES = {
    "listing_pages": LISTING_PAGES,
    "archive_files": ARCHIVE_FILES,
    "release_messages": TOPIC,
    "lyrics_messages": TOPIC,
    "lyrics_catalog": LYRICS_CATALOG,
    "sentiment_lexicon": SENTIMENT_LEXICON,
    "mood_centres": MOOD_CENTRES,
}
