"""Erase one account's error documents from the raw exports and the staging dataset.

Both are catalog tables: raw files in a partition per export folder, staged rows in one per
batch.  Only partitions that hold a touched file are written again.  Staged rows go first, so
a run that is stopped finds the documents again in the raw files and can be repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions import json as J
from faultline.operators.documents import json_files, parse_files
from faultline.operators.staging import DEFAULT_ALIAS, DEFAULT_ATTRIBUTE, parse_for_staging, staging_rows
from faultline.schemas import StringType, struct_of
from faultline.session import cut_lineage, scratch_path
from faultline.sinks.partitions import create_partitioned, replace_partitions
from faultline.sinks.tables import ensure_database
from faultline.sources.tables import error_files, staged_errors

FOLDER, BATCH = "folder", "batch_no"
DELETE, REWRITE, REVIEW = "delete", "rewrite", "review"
_CODE_FIELD = struct_of(Request=struct_of(QueryString=struct_of(lac=StringType())))


def export_folder(path: Column) -> Column:
    """The folder of a file, its path up to the last ``/``; ``.`` without one."""
    return F.coalesce(F.nullif(F.regexp_extract(path, "^(.*)/", 1), F.lit("")), F.lit("."))


def _is_of_account(code: Column, account_code: str) -> Column:
    return F.coalesce(J.spelled(code) == account_code, F.lit(False))


def _possible(content: Column, account_code: str) -> Column:
    """False only if no field can hold the code: it is neither written out nor escaped."""
    return content.contains(account_code) | content.contains("\\")


def touched_files(files: DataFrame, account_code: str) -> DataFrame:
    """``file_path, folder, action, documents_removed, documents_left`` of the files to change.

    Files that are no JSON but hold the code in their text need a review; they count no
    documents.  Files without the code, or any escape, are not parsed.
    """
    mentioned = F.col("content").contains(account_code)
    possible = json_files(files).where(_possible(F.col("content"), account_code)).withColumn("mentioned", mentioned)
    parsed = parse_files(possible, _CODE_FIELD, keep=(FOLDER, "mentioned"), exact_numbers=True)
    removed = F.size(F.filter("docs", lambda d: _is_of_account(d["Request"]["QueryString"]["lac"], account_code)))
    counted = parsed.select(
        "file_path", FOLDER, removed.cast("long").alias("removed"), F.size("docs").cast("long").alias("documents"),
        ((F.col("kind") == J.MALFORMED) & F.col("mentioned")).alias("unreadable"),
    )
    left = F.col("documents") - F.col("removed")
    return counted.where("removed > 0 or unreadable").select(
        "file_path",
        FOLDER,
        F.when(F.col("unreadable"), REVIEW).when(left == 0, DELETE).otherwise(REWRITE).alias("action"),
        F.col("removed").alias("documents_removed"),
        left.alias("documents_left"),
    )


def without_account(content: Column, account_code: str) -> Column:
    """The text of an array's other documents, as an array; elements that are no documents go."""
    marked = J.object_elements(J.mark_numbers(content))

    def is_other(document: Column) -> Column:
        fields = F.from_json(document, _CODE_FIELD, J.STRICT)
        return ~_is_of_account(fields["Request"]["QueryString"]["lac"], account_code)

    others = F.filter(marked, is_other)
    return F.concat(F.lit("["), F.array_join(F.transform(others, J.spelled), ","), F.lit("]"))


def erase_account(spark: SparkSession, raw: str, staging: str, account_code: str) -> DataFrame:
    """Erase an account from the tables ``raw`` and ``staging``; one row per file touched.

    ``raw`` has error files with their ``folder``, ``staging`` staged rows; see
    :func:`open_for_erasure`.  Repeated, a finished run finds only files to review.
    """
    touched = cut_lineage(touched_files(spark.table(raw), account_code))
    changed = touched.where(F.col("action") != REVIEW)
    staged = spark.table(staging)
    counts = staged.join(touched, F.col("source_file") == F.col("file_path"), "left_semi").groupBy("source_file", BATCH)
    counts = cut_lineage(counts.agg(F.count("*").alias("rows"), F.max("staged_at").alias("staged_at")))
    report = cut_lineage(
        touched.withColumnRenamed("file_path", "source_file")
        .join(counts.groupBy("source_file").agg(F.sum("rows").alias("staged_rows")), "source_file", "left")
        .select(
            "source_file", "action", "documents_removed", "documents_left",
            F.coalesce("staged_rows", F.lit(0).cast("long")).alias("staged_rows"),
        )
    )

    # One value per partition; folders and batches, not files.
    folders = [r[0] for r in changed.select(FOLDER).distinct().collect()]
    files = spark.table(raw).where(F.col(FOLDER).isin(folders))
    rewritten = files.join(changed.where(F.col("action") == REWRITE).select("file_path"), "file_path", "left_semi")
    rewritten = rewritten.withColumn("content", without_account(F.col("content"), account_code))
    rewritten = cut_lineage(rewritten.withColumn("size_bytes", F.octet_length("content").cast("long")))

    in_staging = counts.join(changed, F.col("source_file") == F.col("file_path"), "left_semi")
    batches = [r[0] for r in in_staging.select(BATCH).distinct().collect()]
    others = staged.where(F.col(BATCH).isin(batches)).join(
        changed.select(F.col("file_path").alias("source_file")), "source_file", "left_anti"
    )
    # A file keeps its batch; one that was staged twice is staged once.
    places = in_staging.groupBy("source_file").agg(F.max(F.struct(BATCH, "staged_at")).alias("place"))
    again = staging_rows(parse_for_staging(rewritten.select("file_path", "content"), DEFAULT_ATTRIBUTE))
    again = again.join(places, "source_file").select("source_file", DEFAULT_ALIAS, f"place.{BATCH}", "place.staged_at")
    _replace(others.unionByName(again), staging, BATCH, batches)

    kept = files.join(changed.select("file_path"), "file_path", "left_anti")
    _replace(kept.unionByName(rewritten), raw, FOLDER, folders)
    return report


def _replace(rows: DataFrame, table: str, by: str, partitions: list) -> None:
    """Let the given partitions hold just ``rows``."""
    if partitions:
        rows = cut_lineage(rows)
        left = {r[0] for r in rows.select(by).distinct().collect()}
        replace_partitions(rows, table, by, [p for p in partitions if p not in left])


def open_for_erasure(spark: SparkSession, files: DataFrame, staged: DataFrame, raw: str, staging: str) -> None:
    """Write error files and staged rows to the tables ``raw`` and ``staging``, in partitions."""
    create_partitioned(files.withColumn(FOLDER, export_folder(F.col("file_path"))), raw, FOLDER)
    create_partitioned(staged.select("source_file", DEFAULT_ALIAS, "staged_at", BATCH), staging, BATCH)


def account_erasure(
    spark: SparkSession, root: str, account_code: str = "ACC-1007", database: str | None = None
) -> DataFrame:
    """Erase an account from copies of the lake's raw files and staging rows.

    The copies are the tables ``raw_files`` and ``staged_rows`` of ``database``, a new one by
    default.
    """
    folder = scratch_path(spark, "erasure")
    if database is None:
        database = folder.rsplit("/", 1)[-1].replace("-", "_")
    ensure_database(spark, database, folder)
    raw, staging = f"{database}.raw_files", f"{database}.staged_rows"
    open_for_erasure(spark, error_files(spark, root), staged_errors(spark, root), raw, staging)
    return erase_account(spark, raw, staging, account_code)
