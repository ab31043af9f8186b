"""Global 1-based positions in sort order, without funnelling rows into one task.

``row_number()`` over an un-partitioned window moves every row into a single
task.  Instead the rows are range-partitioned on the sort key and sorted inside
each partition; a row's position is then the number of rows in earlier ranges
plus its place inside its own range.  The per-range counts form a frame with one
row per partition, so broadcasting it is bounded by the partition count, not by
the data.

Range bounds come from a sample, so two runs of the same range shuffle may cut the rows
differently.  The ranged rows are therefore written once, with their range and place, and
both the sizes and the positions are taken from that copy.  Pass a narrow frame (paths, not
file bodies).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.session import cut_lineage

# monotonically_increasing_id() keeps the partition index above bit 33.
_PARTITION_SHIFT = 33


def with_ordinal(
    df: DataFrame,
    key: str,
    name: str = "ordinal",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the rank of ``key`` in ascending order, 1..count, no gaps.

    ``key`` should be unique (file paths are); ties get distinct, arbitrary ranks.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, F.col(key))
        .sortWithinPartitions(key)
        .withColumn("_range", F.spark_partition_id())
        .withColumn("_place", F.monotonically_increasing_id() - F.shiftleft(F.col("_range").cast("long"), _PARTITION_SHIFT))
    )
    ranged = cut_lineage(ranged)
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (
        ranged.join(F.broadcast(offsets), "_range")
        .withColumn(name, (F.col("_offset") + F.col("_place") + 1).cast("long"))
        .drop("_range", "_place", "_offset")
    )


def batch_number(ordinal: str, batch_size: int):
    """``(ordinal - 1) div batch_size`` as a column."""
    return F.floor((F.col(ordinal) - 1) / F.lit(batch_size)).cast("long")
