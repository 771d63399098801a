"""Global ranks without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row into one task.
Here rows are range-partitioned on the sort keys and sorted inside each
partition; the partition and the place inside it are read off
``monotonically_increasing_id``.  The numbered rows are checkpointed so
both uses below see the very same partitioning, then each row is shifted
by the sizes of the partitions before it.  Only one count per partition
crosses partitions, and that tiny table is what gets broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodflow.session import state_root

_LOW_BITS = (1 << 33) - 1


def global_rank(df: DataFrame, order: list[str], name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add a 1-based ``name`` column numbering rows by ``order``.

    ``order`` should make rows unique for a repeatable numbering.
    """
    spark = df.sparkSession
    state_root(spark)  # makes sure a checkpoint folder is known
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                .withColumn("_mid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    numbered = (numbered.withColumn("_part", F.shiftright("_mid", 33))
                .withColumn("_local", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + 1))
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part", F.coalesce(F.sum("_n").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    return (numbered.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_mid", "_part", "_local", "_offset"))
