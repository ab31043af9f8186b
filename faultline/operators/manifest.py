"""Manifests of files to ingest: path order, positions and batches.

Files are identified by path, never by listing position alone, so a restarted
or re-listed run can tell exactly which files it has already staged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.operators.documents import json_files
from faultline.operators.ordinals import batch_number, with_ordinal

DEFAULT_BATCH_SIZE = 5000


def file_manifest(files: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """``path, size_bytes, modified_at, ordinal, batch_no`` of the ``.json`` files.

    ``ordinal`` is the 1-based rank of the path in byte order (Spark compares
    strings as UTF-8 bytes); ``batch_no = (ordinal - 1) div batch_size``.
    """
    listed = json_files(files).select(F.col("file_path").alias("path"), "size_bytes", "modified_at")
    return with_ordinal(listed, "path").withColumn("batch_no", batch_number("ordinal", batch_size))


def from_position(manifest: DataFrame, start: int | None) -> DataFrame:
    """Files at 1-based position ``start`` and after; ``start <= 0`` or None keeps all."""
    if start is None or start <= 0:
        return manifest
    return manifest.where(F.col("ordinal") >= start)


def batch_plan(manifest: DataFrame) -> DataFrame:
    """One row per batch: first and last path, file count and bytes."""
    return manifest.groupBy("batch_no").agg(
        F.min("path").alias("first_path"),
        F.max("path").alias("last_path"),
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("long").alias("bytes"),
    )


def staged_paths(staged: DataFrame, column: str = "source_file") -> DataFrame:
    """Distinct staged source files (aggregated before any join, so repeats never shuffle)."""
    return staged.select(F.col(column).alias("path")).distinct()


def pending(manifest: DataFrame, staged: DataFrame) -> DataFrame:
    """Listed files with no staged row (exact path match)."""
    return manifest.join(staged_paths(staged), "path", "left_anti")


def progress(manifest: DataFrame, staged: DataFrame) -> DataFrame:
    """One row: listed, staged and pending files, staged rows and orphaned staged files."""
    paths = staged_paths(staged).withColumn("_staged", F.lit(True))
    listed = manifest.select("path").withColumn("_listed", F.lit(True))
    both = listed.join(paths, "path", "full_outer")
    files = both.agg(
        F.count_if(F.col("_listed")).alias("listed_files"),
        F.count_if(F.col("_listed") & F.col("_staged")).alias("staged_files"),
        F.count_if(F.col("_staged") & F.col("_listed").isNull()).alias("orphan_files"),
    )
    rows = staged.agg(F.count(F.lit(1)).alias("staged_rows"))
    return files.crossJoin(rows).select(
        "listed_files",
        "staged_files",
        (F.col("listed_files") - F.col("staged_files")).alias("pending_files"),
        "staged_rows",
        "orphan_files",
    )
