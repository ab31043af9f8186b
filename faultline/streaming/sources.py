"""Streaming sources: a folder of exported error files, a folder of fetch records."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# The fixed schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"

# Files are never skipped for their age: back-dated exports must still land.
NEVER_TOO_OLD = "36500d"


def relative_path(uri, folder: str):
    """Path of a file below ``folder``, from the URI Spark reports for it."""
    marker = re.escape(folder.rstrip("/").split("://")[-1].lstrip("/")) + "/"
    return F.regexp_replace(uri, r"^.*?" + marker, "")


_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_OPEN_COST = "spark.sql.files.openCostInBytes"


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """Let Spark list and read small files in a few tasks for each core.

    By default it lists up to 10,000 files in a task each, once per micro-batch, and reads at most 32
    in a task.  A stream follows its session's settings while it runs, so stay inside until it ends.
    """
    tasks = min(int(spark.conf.get(_LISTING_TASKS)), 4 * spark.sparkContext.defaultParallelism)
    settings = {_LISTING_TASKS: str(tasks), _OPEN_COST: "64k"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def error_file_stream(
    spark: SparkSession,
    folder: str,
    max_files_per_trigger: int | None = 5000,
    glob: str = "*.json",
) -> DataFrame:
    """Arriving files under ``folder`` as a streaming files frame, oldest first.

    Columns: ``file_path`` (relative to ``folder``), ``modified_at``, ``size_bytes``
    and ``content`` (the whole file decoded as UTF-8).  Spark's file readers
    skip zero-byte files, so empty exports never appear in this stream; use
    :func:`landed_file_stream` where they must be quarantined.  Run large
    micro-batches inside :func:`many_small_files`.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .option("maxFileAge", NEVER_TOO_OLD)
        .option("latestFirst", "false")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.load(folder)
    return raw.select(
        relative_path(F.col("_metadata.file_path"), folder).alias("file_path"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length").alias("size_bytes"),
        F.decode("content", "UTF-8").alias("content"),
    )


LANDED_FILES_SCHEMA = "path string, length long, modified_at timestamp, content string"


def landed_file_stream(spark: SparkSession, folder: str, max_chunks_per_trigger: int | None = 1) -> DataFrame:
    """Arriving chunks of the landed raw zone (see :func:`faultline.sources.files.land_files`).

    Each Parquet chunk holds many exported files as rows, so zero-byte files -
    which Spark's file readers skip - still arrive and can be quarantined.  A
    lander writing chunks of at most N files bounds each micro-batch to
    ``N * max_chunks_per_trigger`` files.
    """
    raw = record_stream(spark, folder, LANDED_FILES_SCHEMA, max_chunks_per_trigger)
    return raw.select(
        F.col("path").alias("file_path"),
        "modified_at",
        F.col("length").alias("size_bytes"),
        "content",
    )


def record_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    max_files_per_trigger: int | None = None,
    format: str = "parquet",
) -> DataFrame:
    """Arriving record files (e.g. crawler fetch logs) under ``folder`` as a stream."""
    reader = spark.readStream.format(format).schema(schema).option("maxFileAge", NEVER_TOO_OLD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)
