"""Ready-made jobs.  Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``.  Jobs that keep
state (stores, queues, stream checkpoints) put it in a fresh folder under
the session's ``spark.checkpoint.dir``.
"""
