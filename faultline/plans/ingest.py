"""Batched, resumable ingestion of raw error files into a Parquet staging dataset.

Files are read in batches of ``batch_size`` in path order; every staged row carries its
``batch_no``.  A commit takes one batch or more, so an interrupted run keeps its finished
batches and the next one stages the rest; however many there are, the files are scanned once.  Staged rows carry ``staged_at``, the run's start
time, which identifies the rows a run appended.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.operators import manifest as M
from faultline.operators.staging import (
    DEFAULT_ALIAS,
    DEFAULT_ATTRIBUTE,
    parse_for_staging,
    persist_parsed,
    quarantine_rows,
    staging_rows,
)
from faultline.session import cut_lineage, scratch_path
from faultline.sinks.files import append_staged, read_staged, read_written, replace_staged
from faultline.sources.tables import error_files, staged_errors

STAGING_COLUMNS = ("source_file", DEFAULT_ALIAS, "batch_no", "staged_at")


def run_timestamp() -> dt.datetime:
    """Start time of a run, in UTC, microsecond precision."""
    return dt.datetime.now(dt.timezone.utc)


#: Commits of one run.  Each has a fixed cost, so the batches of long runs share them.
MOST_COMMITS = 32

QUARANTINE = "file_path string, reason string, batch_no long, staged_at timestamp"
REPORT = "batch_no long, files long, rows long, quarantined long, staged_at timestamp"


def quarantine_of(staging: str) -> str:
    """Where the unreadable files of a staging dataset are listed."""
    return f"{staging.rstrip('/')}_quarantine"


def _chosen(files: DataFrame, listed: DataFrame) -> DataFrame:
    """``file_path, content, ordinal, batch_no`` of the listed files; ``listed`` is materialised.

    The range of paths reaches the scan, which skips row groups outside of it.
    """
    low, high = listed.agg(F.min("file_path"), F.max("file_path")).first()
    inside = F.col("file_path").between(low, high) if low is not None else F.lit(False)
    return files.where(inside).select("file_path", "content").join(listed, "file_path")


def _by_commit(chosen: DataFrame, partitions: int | None) -> DataFrame:
    """Copy files in one pass to a folder per commit, so that each commit reads only its own."""
    if partitions:
        chosen = chosen.repartitionByRange(partitions, "ordinal")
    folder = scratch_path(chosen.sparkSession, "files-by-commit")
    chosen.write.partitionBy("commit_no").parquet(folder)
    return chosen.sparkSession.read.parquet(folder)


def ingest(
    files: DataFrame,
    manifest: DataFrame,
    staging: str,
    quarantine: str,
    *,
    attribute: str | None = DEFAULT_ATTRIBUTE,
    alias: str = DEFAULT_ALIAS,
    replace: bool = False,
    batches_per_commit: int | None = None,
    staged_at: dt.datetime | None = None,
    report: str | None = None,
    format: str = "parquet",
    compression: str = "snappy",
    parse_partitions: int | None = None,
) -> DataFrame:
    """Stage the documents of the files listed in ``manifest``.

    ``files`` supplies ``file_path, content``; ``manifest`` (see
    :func:`faultline.operators.manifest.file_manifest`) chooses the files and
    their ``ordinal``/``batch_no``.  Documents are appended to ``staging`` (or
    replace it with ``replace=True``) with one field, or whole as ``document``
    if ``attribute`` is None.  Unreadable files go to ``quarantine`` with a
    reason, each once however often it is met.  Returns one report row per batch
    (files, rows, quarantined), also appended to ``report`` when given.

    With ``batches_per_commit`` so many batches are parsed and appended at a time, and an
    interrupted run keeps what it finished; without it all files are one commit.  Runs that
    would need more than ``MOST_COMMITS`` commits take more batches at a time, so an
    interruption costs at most that share of the work.  For several
    commits the files are first copied to a folder for each, so their number does not change
    how often ``files`` is scanned.  ``parse_partitions`` spreads files over so many tasks,
    which helps when they are stored in few row groups.
    """
    spark = files.sparkSession
    stamp = F.lit(staged_at or run_timestamp()).cast("timestamp")
    alias = alias if attribute else "document"
    report = report or scratch_path(spark, "ingest-report")
    # The chosen listing is narrow; materialising it once keeps its ordinals
    # fixed and cuts the lineage back to the listing.
    listed = cut_lineage(manifest.select(F.col("path").alias("file_path"), "ordinal", "batch_no"))
    commit = F.lit(0)
    if batches_per_commit:
        first, last = listed.agg(F.min("batch_no"), F.max("batch_no")).first()
        batches = last - first + 1 if last is not None else 0
        commit = F.floor((F.col("batch_no") - F.lit(first)) / max(batches_per_commit, -(-batches // MOST_COMMITS)))
    listed = listed.withColumn("commit_no", commit.cast("long"))
    commits = sorted(r[0] for r in listed.select("commit_no").distinct().collect()) or [0]
    chosen = _chosen(files, listed)
    if len(commits) > 1:
        chosen, parse_partitions = _by_commit(chosen, parse_partitions), None
    for number in commits:
        bodies = chosen.where(F.col("commit_no") == number)
        parsed = parse_for_staging(bodies, attribute, keep=("ordinal", "batch_no"), parse_partitions=parse_partitions)
        parsed = persist_parsed(parsed)
        try:
            bad = quarantine_rows(parsed, keep=("batch_no",)).withColumn("staged_at", stamp)
            rows = staging_rows(parsed, attribute, alias, keep=("ordinal", "batch_no"))
            rows = rows.select("source_file", "doc_index", alias, "batch_no", stamp.alias("staged_at"), "ordinal")
            if replace and number == commits[0]:
                replace_staged(bad, quarantine)
                replace_staged(rows, staging, format, compression)
            else:
                known = read_written(spark, quarantine, QUARANTINE).select("file_path")
                append_staged(bad.join(known, "file_path", "left_anti"), quarantine)
                append_staged(rows, staging, format, compression)
            per_batch = parsed.groupBy("batch_no").agg(
                F.count(F.lit(1)).alias("files"),
                F.sum(F.size("docs")).cast("long").alias("rows"),
                F.count_if(F.col("reason").isNotNull()).alias("quarantined"),
            )
            append_staged(per_batch.withColumn("staged_at", stamp), report)
        finally:
            parsed.unpersist()
    return read_written(spark, report, REPORT).where(F.col("staged_at") == stamp)


def rows_of_run(spark: SparkSession, staging: str, staged_at: dt.datetime, format: str = "parquet") -> DataFrame:
    """The staging rows appended by the run that started at ``staged_at``."""
    return read_staged(spark, staging, format).where(F.col("staged_at") == F.lit(staged_at).cast("timestamp"))


def seed_staging(spark: SparkSession, root: str, staging: str) -> None:
    """Copy the lake's current staging rows into a writable staging location."""
    replace_staged(staged_errors(spark, root).select(*STAGING_COLUMNS), staging)


def error_file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """``.json`` files with size, landing time and 1-based position in path order."""
    return M.file_manifest(error_files(spark, root)).select("path", "size_bytes", "modified_at", "ordinal")


def ingest_batch_plan(spark: SparkSession, root: str, batch_size: int = M.DEFAULT_BATCH_SIZE) -> DataFrame:
    """First and last file, file count and bytes of every ingest batch."""
    return M.batch_plan(M.file_manifest(error_files(spark, root), batch_size))


def error_pending_files(spark: SparkSession, root: str) -> DataFrame:
    """Listed files without staged rows, with their position in the full listing."""
    manifest = M.file_manifest(error_files(spark, root))
    return M.pending(manifest, staged_errors(spark, root)).select(
        F.col("path").alias("file_path"), "ordinal", "size_bytes", "modified_at"
    )


def error_ingest_progress(spark: SparkSession, root: str) -> DataFrame:
    """Files listed, staged and pending, staged rows and orphaned staged files."""
    return M.progress(M.file_manifest(error_files(spark, root)), staged_errors(spark, root))


def error_batch_ingest(
    spark: SparkSession,
    root: str,
    batch_size: int = M.DEFAULT_BATCH_SIZE,
    max_batches: int | None = None,
    staging: str | None = None,
    batches_per_commit: int | None = 1,
    format: str = "parquet",
    compression: str = "snappy",
    parse_partitions: int | None = None,
) -> DataFrame:
    """Stage every listed file's documents in path-ordered batches; returns the staged rows."""
    base = scratch_path(spark, "batch-ingest")
    staging = staging or f"{base}/staging"
    files = error_files(spark, root)
    manifest = M.file_manifest(files, batch_size)
    if max_batches is not None:
        manifest = manifest.where(F.col("batch_no") < max_batches)
    started = run_timestamp()
    ingest(
        files,
        manifest,
        staging,
        quarantine_of(staging),
        staged_at=started,
        batches_per_commit=batches_per_commit,
        report=f"{base}/reports",
        format=format,
        compression=compression,
        parse_partitions=parse_partitions,
    )
    return rows_of_run(spark, staging, started, format).select("source_file", DEFAULT_ALIAS, "batch_no")


def error_ingest_from_position(
    spark: SparkSession,
    root: str,
    start: int | None = 101,
    staging: str | None = None,
) -> DataFrame:
    """Stage the listed files from 1-based position ``start`` on (inclusive)."""
    base = scratch_path(spark, "ingest-from")
    staging = staging or f"{base}/staging"
    files = error_files(spark, root)
    manifest = M.from_position(M.file_manifest(files), start)
    started = run_timestamp()
    ingest(files, manifest, staging, quarantine_of(staging), staged_at=started, report=f"{base}/reports")
    return rows_of_run(spark, staging, started).select("source_file", "ordinal", DEFAULT_ALIAS)


def resume_ingest(spark: SparkSession, files: DataFrame, staging: str, quarantine: str) -> DataFrame:
    """Stage exactly the listed files that ``staging`` holds no row for; returns the new rows.

    Files that an earlier run found unreadable are left out too, so a finished run parses
    nothing when it is repeated.
    """
    manifest = M.pending(M.file_manifest(files), read_staged(spark, staging))
    unreadable = read_written(spark, quarantine, QUARANTINE).select(F.col("file_path").alias("path"))
    empty = read_written(spark, f"{quarantine}_none", "path string")
    manifest = cut_lineage(manifest.join(unreadable, "path", "left_anti").join(empty, "path", "left_anti"))
    started = run_timestamp()
    ingest(files, manifest, staging, quarantine, staged_at=started)
    new = rows_of_run(spark, staging, started)
    # Readable files without a document, such as an empty array, leave no row to know them by.
    known = new.select(F.col("source_file").alias("path")).distinct()
    refused = read_written(spark, quarantine, QUARANTINE).select(F.col("file_path").alias("path"))
    append_staged(manifest.select("path").join(known, "path", "left_anti").join(refused, "path", "left_anti"), f"{quarantine}_none")
    return new


def error_ingest_resume(spark: SparkSession, root: str, staging: str | None = None) -> DataFrame:
    """Resume an interrupted run: stage only files the staging dataset lacks.

    Without ``staging``, works on a copy of the lake's staging rows.
    """
    base = scratch_path(spark, "ingest-resume")
    if staging is None:
        staging = f"{base}/staging"
        seed_staging(spark, root, staging)
    rows = resume_ingest(spark, error_files(spark, root), staging, quarantine_of(staging))
    return rows.select("source_file", DEFAULT_ALIAS)


def reingest(spark: SparkSession, files: DataFrame, staging: str, quarantine: str) -> DataFrame:
    """Rebuild ``staging`` from scratch with every listed file; returns the whole dataset."""
    ingest(files, M.file_manifest(files), staging, quarantine, replace=True)
    return read_staged(spark, staging)


def error_reingest(spark: SparkSession, root: str, staging: str | None = None) -> DataFrame:
    """Replace the staging dataset (repeats of earlier runs included) with a fresh ingest."""
    base = scratch_path(spark, "reingest")
    if staging is None:
        staging = f"{base}/staging"
        seed_staging(spark, root, staging)
    return reingest(spark, error_files(spark, root), staging, quarantine_of(staging)).select(
        "source_file", DEFAULT_ALIAS, "batch_no"
    )


def merge_by_file(spark: SparkSession, files: DataFrame, staging: str, quarantine: str) -> DataFrame:
    """Replace every listed file's staged rows with its current rows; keep unlisted files' rows.

    The merged dataset is complete in shared storage before it overwrites ``staging``,
    so a run that fails while overwriting can be repeated.
    """
    manifest = M.file_manifest(files)
    started = run_timestamp()
    fresh_base = f"{staging}_merge_{started.strftime('%Y%m%d%H%M%S%f')}"
    ingest(files, manifest, f"{fresh_base}/rows", quarantine, staged_at=started, replace=True)
    current = read_staged(spark, staging)
    kept = current.join(manifest.select(F.col("path").alias("source_file")), "source_file", "left_anti")
    fresh = read_staged(spark, f"{fresh_base}/rows")
    merged = cut_lineage(kept.unionByName(fresh, allowMissingColumns=True))
    replace_staged(merged, staging)
    return read_staged(spark, staging)


def staging_merge_by_file(spark: SparkSession, root: str, staging: str | None = None) -> DataFrame:
    """Merge the current listing into the staging dataset keyed by source file."""
    base = scratch_path(spark, "staging-merge")
    if staging is None:
        staging = f"{base}/staging"
        seed_staging(spark, root, staging)
    return merge_by_file(spark, error_files(spark, root), staging, quarantine_of(staging)).select(
        "source_file", DEFAULT_ALIAS
    )


# Reference SQL (DuckDB) over the lake tables registered as views by name.
ERROR_FILE_MANIFEST_SQL = """
SELECT file_path AS path, size_bytes, modified_at, row_number() OVER (ORDER BY file_path) AS ordinal
FROM error_files WHERE suffix(file_path, '.json')
"""

INGEST_BATCH_PLAN_SQL = """
SELECT batch_no, min(path) AS first_path, max(path) AS last_path, count(*) AS files, sum(size_bytes) AS bytes
FROM (SELECT file_path AS path, size_bytes, (row_number() OVER (ORDER BY file_path) - 1) // 5000 AS batch_no
      FROM error_files WHERE suffix(file_path, '.json'))
GROUP BY batch_no
"""

ERROR_PENDING_FILES_SQL = """
SELECT file_path, ordinal, size_bytes, modified_at FROM (
    SELECT file_path, size_bytes, modified_at, row_number() OVER (ORDER BY file_path) AS ordinal
    FROM error_files WHERE suffix(file_path, '.json'))
WHERE file_path NOT IN (SELECT source_file FROM staged_errors WHERE source_file IS NOT NULL)
"""

ERROR_INGEST_PROGRESS_SQL = """
WITH listed AS (SELECT file_path FROM error_files WHERE suffix(file_path, '.json')),
staged AS (SELECT DISTINCT source_file FROM staged_errors)
SELECT (SELECT count(*) FROM listed) AS listed_files,
       (SELECT count(*) FROM listed WHERE file_path IN (SELECT source_file FROM staged)) AS staged_files,
       (SELECT count(*) FROM listed WHERE file_path NOT IN (SELECT source_file FROM staged)) AS pending_files,
       (SELECT count(*) FROM staged_errors) AS staged_rows,
       (SELECT count(*) FROM staged WHERE source_file NOT IN (SELECT file_path FROM listed)) AS orphan_files
"""
