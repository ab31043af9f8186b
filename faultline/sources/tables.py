"""Lake tables as DataFrames.  Paths always come from the caller."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultline.session import load_table

ERROR_FILES = "error_files"
STAGED_ERRORS = "staged_errors"
STORAGE_OBJECTS = "storage_objects"
ENTITY_INDEX = "entity_index"
ENTITY_DOCS = "entity_docs"

LAKE_TABLES = (ERROR_FILES, STAGED_ERRORS, STORAGE_OBJECTS, ENTITY_INDEX, ENTITY_DOCS)


def error_files(spark: SparkSession, root: str) -> DataFrame:
    """Raw exported error files: ``file_path, modified_at, size_bytes, content``."""
    return load_table(spark, root, ERROR_FILES)


def staged_errors(spark: SparkSession, root: str) -> DataFrame:
    """Staging rows: ``source_file, RequestIpAddress, batch_no, staged_at``."""
    return load_table(spark, root, STAGED_ERRORS)


def storage_objects(spark: SparkSession, root: str) -> DataFrame:
    """Object store listing: ``object_key, size_bytes, modified_at, etag, storage_class``."""
    return load_table(spark, root, STORAGE_OBJECTS)


def entity_index(spark: SparkSession, root: str) -> DataFrame:
    """Collection index pages: ``page_url, collection, fetched_at, results``."""
    return load_table(spark, root, ENTITY_INDEX)


def entity_docs(spark: SparkSession, root: str) -> DataFrame:
    """Fetched entity documents: ``url, collection, fetched_at, http_status, body``."""
    return load_table(spark, root, ENTITY_DOCS)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table by name (``database.table``)."""
    return spark.table(name)
