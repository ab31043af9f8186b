"""Merge the small files that batch commits leave in the staging dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.session import scratch_path
from faultline.sinks.segments import TARGET_BYTES, append_commits, compact
from faultline.sinks.tables import ensure_database
from faultline.sources.tables import staged_errors


def staging_compaction(
    spark: SparkSession, root: str, target_bytes: int = TARGET_BYTES, database: str | None = None
) -> DataFrame:
    """Copy the staging rows with separate files for each batch, merge these, and return all rows.

    The copy is the view ``staged_rows`` of ``database``, a new one by default.
    """
    folder = scratch_path(spark, "compaction")
    if database is None:
        database = folder.rsplit("/", 1)[-1].replace("-", "_")
    ensure_database(spark, database, folder)
    view = f"{database}.staged_rows"
    batch = F.concat_ws("-", F.lit("batch"), "batch_no")
    append_commits(staged_errors(spark, root).repartition("batch_no"), view, batch)
    compact(spark, view, target_bytes)
    return spark.table(view)
