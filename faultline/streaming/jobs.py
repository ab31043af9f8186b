"""Streaming jobs over arriving files.  Each returns a started ``StreamingQuery``.

By default the queries run with ``trigger(availableNow=True)``: they take every
file present, in micro-batches, and stop; started again on the same checkpoint
they continue with the files that arrived since.  Pass ``processing_time`` for
a continuously running query instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faultline.operators import incidents as I
from faultline.operators.aggregates import ip_summary
from faultline.operators.documents import classify_files, documents, explode_documents, json_files
from faultline.operators.entities import latest_good, latest_per_url
from faultline.operators.staging import parse_for_staging, quarantine_rows, staging_rows
from faultline.functions.json import spelled
from faultline.functions.timestamps import instant_micros, is_valid_instant
from faultline.plans.curated import TYPED_FIELDS, typed_documents
from faultline.schemas import ERROR_DOCUMENT, prune
from faultline.sinks.files import read_written
from faultline.sinks.partitions import BUCKET, upsert
from faultline.streaming.sinks import changed_rows_win, counts_add_up, write_batch


def _start(df: DataFrame, each, checkpoint: str, processing_time: str | None, mode: str = "append") -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def _start_with_few_partitions(
    df: DataFrame, each, checkpoint: str, processing_time: str | None, mode: str = "append"
) -> StreamingQuery:
    """Start a query whose shuffles and state have no more partitions than the cluster has cores.

    Micro-batches run a task for each partition, and write files for each one's state, however
    little changed.  Spark keeps the number in the checkpoint: a restarted query goes on with it.
    """
    spark = df.sparkSession
    before = spark.conf.get(_SHUFFLE_PARTITIONS)
    spark.conf.set(_SHUFFLE_PARTITIONS, min(int(before), spark.sparkContext.defaultParallelism))
    try:
        return _start(df, each, checkpoint, processing_time, mode)
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS, before)


def stream_ingest(
    files: DataFrame,
    staging: str,
    quarantine: str,
    checkpoint: str,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Stage every arriving file's documents (``source_file, RequestIpAddress``) exactly once.

    The parse belongs to the stream's own plan, so that small micro-batches don't build it anew.
    """

    def each(parsed: DataFrame, batch_id: int) -> None:
        parsed.persist()
        try:
            write_batch(staging_rows(parsed), staging, batch_id)
            write_batch(quarantine_rows(parsed), quarantine, batch_id)
        finally:
            parsed.unpersist()

    return _start(parse_for_staging(json_files(files)), each, checkpoint, processing_time)


def stream_quarantine(
    files: DataFrame,
    good: str,
    quarantine: str,
    checkpoint: str,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Route arriving files into typed good documents and quarantined files (with reasons)."""

    def each(batch: DataFrame, batch_id: int) -> None:
        classified = classify_files(batch, prune(ERROR_DOCUMENT, TYPED_FIELDS), exact_numbers=True).persist()
        try:
            docs = explode_documents(classified.where(F.col("reason").isNull()))
            write_batch(typed_documents(docs), good, batch_id)
            write_batch(classified.where(F.col("reason").isNotNull()).select("file_path", "reason"), quarantine, batch_id)
        finally:
            classified.unpersist()

    return _start(files, each, checkpoint, processing_time)


def stream_ip_counts(files: DataFrame, table: str, checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
    """Running documents per request IP (state kept by Spark), kept current in the catalog table ``table``."""
    parsed = parse_for_staging(json_files(files))
    counts = ip_summary(staging_rows(parsed))

    def each(batch: DataFrame, batch_id: int) -> None:
        changed = batch.persist()  # publishing reads it twice, and its state must be updated once
        try:
            upsert(changed, table, ["RequestIpAddress"], changed_rows_win(["RequestIpAddress"]))
        finally:
            changed.unpersist()

    return _start_with_few_partitions(counts, each, checkpoint, processing_time, mode="update")


def stream_account_daily_counts(
    files: DataFrame,
    table: str,
    quarantine: str,
    checkpoint: str,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Incidents per (account, day) for every account, kept current as files arrive.

    Each micro-batch counts its own incidents and adds them to the catalog table
    ``table``; unreadable files and bad timestamps go to
    ``quarantine``.  No file is dropped for arriving late.
    """
    keys = ["account_code", "date"]

    def each(batch: DataFrame, batch_id: int) -> None:
        fields = I.incident_fields(batch).persist()
        try:
            write_batch(
                fields.where(F.col("reason").isNotNull()).select(F.col("source_file").alias("file_path"), "reason"),
                quarantine,
                batch_id,
            )
            counts = I.all_accounts_daily(fields).withColumn("batch_id", F.lit(batch_id).cast("long"))
            counts = counts.withColumn("before", F.lit(0).cast("long"))
            upsert(counts, table, keys, counts_add_up(keys, "error_count"))
        finally:
            fields.unpersist()

    return _start_with_few_partitions(files, each, checkpoint, processing_time)


def stream_hourly_counts(
    files: DataFrame,
    output: str,
    checkpoint: str,
    watermark: str = "1 day",
    processing_time: str | None = None,
) -> StreamingQuery:
    """Documents per UTC hour of occurrence, emitted once the watermark closes the hour.

    The watermark trails the latest occurrence seen by ``watermark``.  An hour
    is emitted (append mode) in the first batch after the watermark passes its
    end; a file for an already emitted hour is dropped.  As in Spark's event
    time handling, a file arriving in the very batch that closes its hour is
    still counted.
    """
    schema = prune(ERROR_DOCUMENT, ["OccurredOn"])
    docs = explode_documents(classify_files(files, schema, check_timestamp=False))
    occurred = F.col("doc.OccurredOn")
    timed = docs.where(is_valid_instant(occurred)).select(F.timestamp_micros(instant_micros(occurred)).alias("occurred_at"))
    hourly = (
        timed.withWatermark("occurred_at", watermark)
        .groupBy(F.window("occurred_at", "1 hour"))
        .agg(F.count(F.lit(1)).alias("documents"))
        .select(F.col("window.start").alias("hour_start"), "documents")
    )

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, output, batch_id)

    return _start_with_few_partitions(hourly, each, checkpoint, processing_time, mode="append")


def stream_entity_upsert(
    fetches: DataFrame,
    table: str,
    checkpoint: str,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Merge arriving fetches into the catalog table ``table`` of each entity's latest good document."""

    def latest(old: DataFrame, changed: DataFrame) -> DataFrame:
        return latest_per_url(old.unionByName(changed), "url", "fetched_at", "collection", "body", BUCKET)

    def each(batch: DataFrame, batch_id: int) -> None:
        good = latest_good(batch).persist()
        try:
            upsert(good, table, ["url"], latest)
        finally:
            good.unpersist()

    return _start(fetches, each, checkpoint, processing_time)


ALERTS = "error_class string, first_file string, first_seen timestamp"


def stream_new_classes(files: DataFrame, alerts: str, checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
    """Append an alert to the dataset ``alerts`` when an exception class arrives for the first time.

    It names the first file with that class, by landing time and then path.  Files must reach
    the stream in that order; within a micro-batch any order will do.  A repeated micro-batch
    adds only alerts that are missing, so one that was written stays as it is.
    """
    schema = prune(ERROR_DOCUMENT, ["Error.ClassName"])

    def each(batch: DataFrame, batch_id: int) -> None:
        docs = documents(batch, schema, keep=("modified_at",), exact_numbers=True)
        named = docs.select(spelled(F.col("doc.Error.ClassName")).alias("error_class"), "modified_at", "source_file")
        first = named.where(F.col("error_class").isNotNull()).groupBy("error_class").agg(
            F.min(F.struct("modified_at", "source_file")).alias("first")
        )
        known = read_written(batch.sparkSession, alerts, ALERTS).select("error_class")
        new = first.join(known, "error_class", "left_anti").select(
            "error_class", F.col("first.source_file").alias("first_file"), F.col("first.modified_at").alias("first_seen")
        )
        new.write.mode("append").parquet(alerts)

    return _start(files, each, checkpoint, processing_time)
