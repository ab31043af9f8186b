"""Raw files: from a folder of exported files, or from an already landed table.

A *files* frame has ``file_path, modified_at, size_bytes, content``.  Reading a
folder uses Spark's ``binaryFile`` source (listing and reading are distributed;
the file's bytes are decoded as UTF-8 text).  Landing writes such a frame as one
compact Parquet table, which replaces millions of small objects with a few
large files.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_raw_files(spark: SparkSession, folder: str, glob: str | None = None, recursive: bool = True) -> DataFrame:
    """Files under ``folder`` as a files frame; ``file_path`` is relative to ``folder``."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    raw = reader.load(folder)
    prefix = F.regexp_replace(F.col("path"), r"^.*?" + _folder_marker(folder), "")
    return raw.select(
        prefix.alias("file_path"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length").alias("size_bytes"),
        F.decode("content", "UTF-8").alias("content"),
    )


def _folder_marker(folder: str) -> str:
    return re.escape(folder.rstrip("/").split("://")[-1]) + "/"


def land_files(files: DataFrame, dest: str) -> None:
    """Write a files frame as one compact Parquet table ``path, length, modified_at, content``.

    ``length`` is the UTF-8 byte length of the content; the text is unchanged.
    """
    files.select(
        F.col("file_path").alias("path"),
        F.octet_length("content").cast("long").alias("length"),
        "modified_at",
        "content",
    ).write.mode("overwrite").parquet(dest)


def land_raw_folder(spark: SparkSession, folder: str, dest: str, glob: str | None = None) -> DataFrame:
    """Land a folder of raw files into a compact table; returns the table."""
    land_files(read_raw_files(spark, folder, glob), dest)
    return spark.read.parquet(dest)


def list_files(spark: SparkSession, folder: str, glob: str | None = "*.json", recursive: bool = True) -> DataFrame:
    """Listing of the files under ``folder``: ``file_path, size_bytes, modified_at``.

    Uses the ``binaryFile`` source without its ``content`` column, so no file
    body is read.  Spark does not list zero-byte files or names starting with
    ``_`` or ``.``.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    raw = reader.load(folder)
    return raw.select(
        F.regexp_replace(F.col("path"), r"^.*?" + _folder_marker(folder), "").alias("file_path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )


def read_documents(spark: SparkSession, paths: str | list[str], schema=None) -> DataFrame:
    """One row per pretty-printed JSON document file (``multiLine``), with ``source_file``.

    With a declared ``schema`` no inference pass runs; a top-level array file
    gives a row per element.  Prefer :func:`faultline.operators.documents.documents`
    over raw file text when files may be malformed: it quarantines instead.
    """
    reader = spark.read.option("multiLine", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(paths).withColumn("source_file", F.col("_metadata.file_path"))


def read_json_lines(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Single-line JSON records (one per line), schema declared or inferred."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
