"""Catalog tables in partitions, of which a write replaces only those that it touches.

Spark writes the new partitions beside the old ones and exchanges them when all are
complete.  Readers that start in between may see some partitions old and some new.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.sinks.tables import quote_name

_MODE = "spark.sql.sources.partitionOverwriteMode"
BUCKET = "bucket"
#: Partitions of a table that is cut by a hash of its keys.
BUCKETS = 64


@contextmanager
def _only_written_partitions(spark: SparkSession) -> Iterator[None]:
    before = spark.conf.get(_MODE)
    spark.conf.set(_MODE, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(_MODE, before)


def create_partitioned(rows: DataFrame, table: str, by: str) -> None:
    """Replace ``table`` by ``rows``, with a partition for each value of ``by``."""
    rows.write.mode("overwrite").partitionBy(by).saveAsTable(table)


def replace_partitions(rows: DataFrame, table: str, by: str, emptied: Iterable[object] = ()) -> None:
    """Replace the partitions that ``rows`` belong to, and drop those named in ``emptied``.

    ``rows`` may be read from the table itself.
    """
    spark = rows.sparkSession
    with _only_written_partitions(spark):
        rows.select(*spark.table(table).columns).write.mode("overwrite").insertInto(table)
    for value in emptied:
        literal = str(value).replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {quote_name(table)} DROP IF EXISTS PARTITION (`{by}` = '{literal}')")
    spark.catalog.refreshTable(table)


def bucket_of(keys: list[str], buckets: int = BUCKETS) -> Column:
    """The partition of a row in a table that is cut by a hash of ``keys``."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int").alias(BUCKET)


def upsert(
    changed: DataFrame, table: str, keys: list[str], merge: Callable[[DataFrame, DataFrame], DataFrame]
) -> None:
    """Bring a table of one row per ``keys`` up to date.

    ``merge(old, changed)`` gets the table's rows from the partitions that ``changed`` touches
    and returns what these shall hold; it must give the same rows if the same change comes
    twice.  ``changed`` is read three times, so persist what is costly.  Each partition is written
    by one task, as one file: otherwise every task would add a file to every partition.  The
    partitions are dealt to as many tasks as there are cores, however small they are.
    """
    spark = changed.sparkSession
    writers = min(BUCKETS, spark.sparkContext.defaultParallelism)
    changed = changed.withColumn(BUCKET, bucket_of(keys))
    if not spark.catalog.tableExists(table):
        create_partitioned(merge(changed.limit(0), changed).repartition(writers, BUCKET), table, BUCKET)
        return
    # At most one value per partition of the table.
    touched = [r[0] for r in changed.select(BUCKET).distinct().collect()]
    if touched:
        old = spark.table(table).where(F.col(BUCKET).isin(touched))
        replace_partitions(merge(old, changed).repartition(writers, BUCKET), table, BUCKET)
