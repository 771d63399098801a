"""moodflow: mood-of-lyrics analytics for music releases on Apache Spark.

The package follows new releases from listing pages and message topics,
looks their lyrics up in a catalog, cleans and scores the lyrics, groups
songs into moods and answers dashboard questions over the stored songs.

Layout:

* ``functions``  -- column expressions (titles, lyrics cleaning, tokens, HTML).
* ``sources``    -- readers and writers for tables, topics and archive files.
* ``operators``  -- DataFrame -> DataFrame building blocks.
* ``streaming``  -- Structured Streaming jobs with durable, replay-safe state.
* ``plans``      -- ready-made jobs that take ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
