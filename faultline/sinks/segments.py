"""A dataset of many commits whose small files can be merged while it is being read.

Every file is a partition of a catalog table, its *segment*, and readers use a view that can
leave segments out.  A merge writes new segments that the view hides, then changes the view
once, so that it shows them instead of the old ones, and only then drops the old ones.  Where
a merge was stopped, the segments that the view hides are just those to drop.

A query that is already running when its files are dropped fails, and finds all rows if repeated.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.sinks.tables import quote_name, table_location
from faultline.sources.files import list_files

SEGMENT = "segment"
TARGET_BYTES = 256 * 1024 * 1024
#: Files merged between two changes of the view, which has to name them.
STEP = 5000


def files_table(view: str) -> str:
    """The catalog table that holds the files of ``view``."""
    return f"{view}_files"


def append_commits(
    rows: DataFrame, view: str, commit: Column, format: str = "parquet", compression: str = "snappy"
) -> None:
    """Append rows, with a file for each ``commit`` in every task; creates the dataset if needed.

    ``commit`` is text of letters, digits and hyphens.  An existing dataset keeps its format
    and compression.
    """
    spark, table = rows.sparkSession, files_table(view)
    named = rows.withColumn(SEGMENT, F.concat_ws("-", commit, F.spark_partition_id()))
    if spark.catalog.tableExists(table):
        named.select(*spark.table(table).columns).write.insertInto(table)
    else:
        named.write.format(format).option("compression", compression).partitionBy(SEGMENT).saveAsTable(table)
    if not spark.catalog.tableExists(view):
        spark.sql(f"CREATE VIEW {quote_name(view)} AS {_rows_without(spark, table, [])}")


def _rows_without(spark: SparkSession, table: str, hidden: list[str]) -> str:
    columns = ", ".join(f"`{c}`" for c in spark.table(table).columns if c != SEGMENT)
    names = ", ".join(f"'{name}'" for name in hidden)
    return f"SELECT {columns} FROM {quote_name(table)}" + (f" WHERE {SEGMENT} NOT IN ({names})" if hidden else "")


def _hide(spark: SparkSession, view: str, segments: list[str]) -> None:
    """Let the view show all segments but these, in one change of the catalog."""
    spark.sql(f"ALTER VIEW {quote_name(view)} AS {_rows_without(spark, files_table(view), segments)}")


def _hidden(spark: SparkSession, view: str) -> list[str]:
    about = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(view)}").where("col_name = 'View Text'")
    return re.findall("'([^']+)'", about.first()["data_type"])


def _drop_hidden(spark: SparkSession, view: str) -> None:
    if hidden := _hidden(spark, view):
        partitions = ", ".join(f"PARTITION ({SEGMENT} = '{name}')" for name in hidden)
        spark.sql(f"ALTER TABLE {quote_name(files_table(view))} DROP IF EXISTS {partitions}")
        _hide(spark, view, [])


def segment_sizes(spark: SparkSession, view: str) -> DataFrame:
    """``segment, bytes`` of every segment, from the listing of its files."""
    table = files_table(view)
    files = list_files(spark, table_location(spark, table), glob=None)
    sizes = files.groupBy(F.regexp_extract("file_path", f"{SEGMENT}=([^/]+)/", 1).alias(SEGMENT))
    # Files of a write that was stopped may lie there without being part of the table.
    known = spark.sql(f"SHOW PARTITIONS {quote_name(table)}").select(F.substring_index("partition", "=", -1).alias(SEGMENT))
    return sizes.agg(F.sum("size_bytes").alias("bytes")).join(known, SEGMENT, "left_semi")


def plan_merges(sizes: list[tuple[str, int]], target_bytes: int) -> dict[str, int]:
    """The number of the new file for each small one; new files stay within ``target_bytes``.

    Each size is below half the target, so any two fit together.  A file left alone is not merged.
    """
    places: dict[str, int] = {}
    number, filled = 0, 0
    for name, size in sizes:
        if filled + size > target_bytes:
            number, filled = number + 1, 0
        places[name] = number
        filled += size
    alone = [name for name, place in places.items() if place == number]
    if len(alone) == 1:
        del places[alone[0]]
    return places


def compact(spark: SparkSession, view: str, target_bytes: int = TARGET_BYTES) -> int:
    """Merge small files until at most one has less than half of ``target_bytes``.

    Larger files are not touched.  Returns how many files were merged, 0 right after a finished
    run.  It can be stopped at any point and run again.
    """
    _drop_hidden(spark, view)
    merged = 0
    while True:
        small = segment_sizes(spark, view).where(F.col("bytes") * 2 < target_bytes).orderBy(SEGMENT).limit(STEP)
        places = plan_merges([tuple(r) for r in small.collect()], target_bytes)
        if not places:
            return merged
        _merge(spark, view, places)
        merged += len(places)


def _merge(spark: SparkSession, view: str, places: dict[str, int]) -> None:
    table, run = files_table(view), f"merged-{uuid.uuid4().hex[:12]}"
    count = max(places.values()) + 1
    _hide(spark, view, [f"{run}-{n}" for n in range(count)])
    old = spark.table(table).where(F.col(SEGMENT).isin(list(places)))
    numbers = spark.createDataFrame(list(places.items()), f"{SEGMENT} string, number int")  # up to STEP rows
    moved = old.join(F.broadcast(numbers), SEGMENT).repartitionById(count, "number")
    moved = moved.withColumn(SEGMENT, F.concat_ws("-", F.lit(run), "number"))
    moved.select(*old.columns).write.insertInto(table)
    _hide(spark, view, list(places))
    _drop_hidden(spark, view)
