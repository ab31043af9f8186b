"""The error table in partitions by incident day, brought up to date with new and late files.

A run writes only the days that gain documents.  The files that the table holds are kept in a
table of their own, written last: a run that is stopped is done again from its start, and
replaces what it had written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.timestamps import local_date
from faultline.operators.documents import documents, json_files
from faultline.plans.curated import TYPED_FIELDS, typed_documents
from faultline.schemas import ERROR_DOCUMENT, prune
from faultline.session import cut_lineage, scratch_path
from faultline.sinks.partitions import create_partitioned, replace_partitions
from faultline.sinks.tables import ensure_database
from faultline.sources.tables import error_files, staged_errors

DAY = "incident_date"


def day_rows(files: DataFrame) -> DataFrame:
    """Typed documents of error files, with the day on which the error occurred."""
    typed = typed_documents(documents(files, prune(ERROR_DOCUMENT, TYPED_FIELDS), exact_numbers=True))
    return typed.withColumn(DAY, local_date(F.col("OccurredOn")))


def files_of(table: str) -> str:
    """The table that lists the files held by ``table``."""
    return f"{table}_files"


def _in_days(days: list) -> Column:
    dated = F.col(DAY).isin([d for d in days if d is not None])
    return F.coalesce(dated, F.lit(None in days))


def create_day_table(files: DataFrame, table: str) -> None:
    """Write the documents of ``files`` to the new table ``table``."""
    # Spark cuts the rows so that a busy day gets several files and quiet ones a single one.
    create_partitioned(day_rows(files).hint("rebalance", F.col(DAY)), table, DAY)
    json_files(files).select("file_path").write.saveAsTable(files_of(table))


def add_new_files(files: DataFrame, table: str) -> DataFrame:
    """Add the documents of files that ``table`` does not hold yet.

    Returns ``incident_date, documents_before, documents_added, documents_after`` for each day
    that gains documents; documents without a valid time have a null day.
    """
    spark = files.sparkSession
    new = json_files(files).join(spark.table(files_of(table)), "file_path", "left_anti")
    names = cut_lineage(new.select("file_path"))
    added = cut_lineage(day_rows(new))
    days = [r[0] for r in added.select(DAY).distinct().collect()]  # one value per partition
    # A run that was stopped may have left documents of the new files.
    held = spark.table(table).where(_in_days(days))
    held = held.join(names.withColumnRenamed("file_path", "source_file"), "source_file", "left_anti")
    flags = held.select(DAY, F.lit(0).alias("new")).unionByName(added.select(DAY, F.lit(1).alias("new")))
    report = cut_lineage(
        flags.groupBy(DAY).agg(
            F.count_if(F.col("new") == 0).alias("documents_before"),
            F.count_if(F.col("new") == 1).alias("documents_added"),
            F.count("*").alias("documents_after"),
        )
    )
    if days:
        replace_partitions(held.unionByName(added).hint("rebalance", F.col(DAY)), table, DAY)
    names.write.insertInto(files_of(table))
    return report


def error_day_partitions(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Add all files that were never staged to a table of those that were, by incident day.

    The table is ``errors`` in ``database``, a new one by default.
    """
    folder = scratch_path(spark, "days")
    if database is None:
        database = folder.rsplit("/", 1)[-1].replace("-", "_")
    ensure_database(spark, database, folder)
    files = error_files(spark, root)
    staged = staged_errors(spark, root).select(F.col("source_file").alias("file_path"))
    create_day_table(files.join(staged, "file_path", "left_semi"), f"{database}.errors")
    return add_new_files(files, f"{database}.errors")
