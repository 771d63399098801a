"""Operators that prepare text, pages and vectors for training language models.

Each module holds one operator with its general interface and one ready-made
job that takes ``(spark, data_dir)`` and applies it to a whole table.
"""
