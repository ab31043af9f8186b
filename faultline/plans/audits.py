"""Jobs that hold the lake's parts against each other, and the cleaned silver table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, VariantType

from faultline.functions.json import spelled
from faultline.functions.timestamps import instant_micros, local_date, utc_instant
from faultline.operators import entities as E
from faultline.operators.documents import explode_documents, json_files, parse_files, quarantine_reason
from faultline.operators.manifest import DEFAULT_BATCH_SIZE, file_manifest
from faultline.operators.staging import persist_parsed
from faultline.plans.error_reports import error_documents, request_ips
from faultline.plans.ingest import ingest, quarantine_of
from faultline.schemas import ERROR_DOCUMENT, prune, struct_of
from faultline.session import cut_lineage, load_table, scratch_path
from faultline.sinks.files import read_staged, replace_staged
from faultline.sinks.tables import ensure_database, replace_table
from faultline.sources.tables import entity_docs, error_files, staged_errors


def error_file_listing(spark: SparkSession, root: str) -> DataFrame:
    """Compare the folder of raw exports with the object store's own listing, path by path.

    Only names, sizes and times are read.  ``status`` is ``missing`` without an object,
    ``extra`` without a file, then ``size_differs``, ``stale`` (the object is older than
    the file) or ``same``.
    """
    files = error_files(spark, root).select(
        F.col("file_path").alias("path"), F.col("size_bytes").alias("file_size"), F.col("modified_at").alias("file_modified_at")
    )
    objects = (
        load_table(spark, root, "raw_listing")
        .where(~F.col("object_key").endswith("/"))
        .select(
            F.col("object_key").alias("path"),
            F.col("size_bytes").alias("object_size"),
            F.col("last_modified").alias("object_modified_at"),
        )
    )
    status = (
        F.when(F.col("object_modified_at").isNull(), "missing")
        .when(F.col("file_modified_at").isNull(), "extra")
        .when(F.col("file_size") != F.col("object_size"), "size_differs")
        .when(F.col("object_modified_at") < F.col("file_modified_at"), "stale")
        .otherwise("same")
    )
    return files.join(objects, "path", "full_outer").withColumn("status", status)


def error_export_day_counts(spark: SparkSession, root: str) -> DataFrame:
    """Files and documents per day of the export folder and day of occurrence.

    Files without a document count under a null ``occurred_day``.
    """
    parsed = parse_files(json_files(error_files(spark, root)), prune(ERROR_DOCUMENT, ["OccurredOn"]))
    folder = F.regexp_extract("file_path", r"([^/]*)/[^/]*\z", 1)
    export_day = F.when(folder.rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.try_to_date(folder, "yyyy-MM-dd"))
    each = parsed.select("file_path", export_day.alias("export_day"), F.posexplode_outer("docs").alias("at", "doc"))
    per_file = each.groupBy("file_path", "export_day", local_date(F.col("doc.OccurredOn")).alias("occurred_day")).agg(
        F.count("at").alias("documents")
    )
    return (
        per_file.groupBy("export_day", "occurred_day")
        .agg(F.count("*").alias("files"), F.sum("documents").alias("documents"))
        .withColumn("days_apart", F.datediff("export_day", "occurred_day"))
    )


def bursts(events: DataFrame, quiet_minutes: int = 30) -> DataFrame:
    """Group ``ip, at, class`` (``at`` in microseconds) into bursts separated by quiet time.

    Events of one slot as long as the quiet time always share a burst, so they are counted
    together before any shuffle.  The window then runs over an address's slots, at most 48 a
    day for half an hour, however many errors the address has.
    """
    quiet = quiet_minutes * 60_000_000
    slot = F.floor(F.col("at") / max(quiet, 1)).alias("slot")
    counted = events.groupBy("ip", slot, "class").agg(
        F.min("at").alias("start"), F.max("at").alias("end"), F.count("*").alias("documents")
    )
    # Both the slots and the result read it; the events are parsed once.
    counted = cut_lineage(counted)
    slots = counted.groupBy("ip", "slot").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    in_time = Window.partitionBy("ip").orderBy("slot")
    last = F.lag("end").over(in_time)
    opens = slots.withColumn("opens", F.when(last.isNull() | (F.col("start") - last > quiet), F.col("start")))
    numbered = opens.select("ip", "slot", F.max("opens").over(in_time).alias("opened"))
    return (
        counted.join(numbered, ["ip", "slot"])
        .groupBy("ip", "opened")
        .agg(
            F.min("start").alias("burst"),
            F.max("end").alias("end"),
            F.sum("documents").alias("documents"),
            F.countDistinct("class").alias("error_classes"),
        )
        .drop("opened")
    )


def ip_error_bursts(spark: SparkSession, root: str, quiet_minutes: int = 30) -> DataFrame:
    """Each client IP address's errors in bursts, to tell steady failures from short storms."""
    docs = error_documents(spark, root, "Request.IpAddress", "OccurredOn", "Error.ClassName")
    events = docs.select(
        F.col("doc.Request.IpAddress").alias("ip"),
        instant_micros(F.col("doc.OccurredOn")).alias("at"),
        F.col("doc.Error.ClassName").alias("class"),
    ).where("ip is not null and at is not null")
    return bursts(events, quiet_minutes).select(
        F.col("ip").alias("RequestIpAddress"),
        F.timestamp_micros("burst").alias("burst_start"),
        F.timestamp_micros("end").alias("burst_end"),
        "documents",
        "error_classes",
    )


def creature_element_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Elements that each creature's techniques are strong against."""
    latest = E.latest_good(entity_docs(spark, root)).select("url", "body", "collection")
    text = struct_of(name=StringType(), strong_against=ArrayType(StringType()))
    elements = latest.select(
        F.col("url").alias("element_url"), F.explode(E.parse_object(F.col("body"), text)["strong_against"]).alias("strong_against")
    ).distinct()
    technique = E.parse_object(F.col("body"), E.TECHNIQUE)
    techniques = latest.select(
        F.col("url").alias("move_url"), technique["element"]["url"].alias("element_url"), technique["power"].alias("power")
    )
    learned = (
        E.creatures(entity_docs(spark, root))
        .select(F.col("url").alias("creature_url"), F.col("doc.name").alias("creature_name"), F.explode("doc.moves.url").alias("move_url"))
        .distinct()
    )
    return (
        learned.join(techniques, "move_url")
        .join(elements, "element_url")
        .groupBy("creature_url", "creature_name", "strong_against")
        .agg(F.count("*").alias("techniques"), F.max("power").alias("best_power"))
    )


def staging_audit(spark: SparkSession, root: str) -> DataFrame:
    """Files whose staged rows are missing, repeated, wrong or left over.

    Rows of a file pair off by equal address, null with null; no rows come back exactly if
    the staging dataset equals a fresh ingest.
    """
    expected = request_ips(spark, root).select("source_file", "RequestIpAddress", F.lit(1).alias("e"), F.lit(0).alias("s"))
    staged = staged_errors(spark, root).select("source_file", "RequestIpAddress", F.lit(0).alias("e"), F.lit(1).alias("s"))
    pairs = expected.unionByName(staged).groupBy("source_file", "RequestIpAddress").agg(F.sum("e").alias("e"), F.sum("s").alias("s"))
    files = pairs.groupBy("source_file").agg(
        F.sum("e").alias("expected_rows"),
        F.sum("s").alias("staged_rows"),
        F.sum(F.greatest(F.col("e") - F.col("s"), F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(F.col("s") - F.col("e"), F.lit(0))).alias("surplus_rows"),
    )
    listed = json_files(error_files(spark, root)).select(F.col("file_path").alias("source_file"), F.lit(True).alias("listed"))
    wrong = files.where("missing_rows > 0 or surplus_rows > 0").join(listed, "source_file", "left")
    return wrong.select(
        "source_file", F.coalesce("listed", F.lit(False)).alias("listed"), "expected_rows", "staged_rows", "missing_rows", "surplus_rows"
    )


def error_documents_staged(
    spark: SparkSession,
    root: str,
    batch_size: int = DEFAULT_BATCH_SIZE,
    staging: str | None = None,
    format: str = "parquet",
    compression: str = "snappy",
) -> DataFrame:
    """Stage whole error documents as JSON text, batch by batch, for jobs that come later.

    An interrupted run keeps its finished batches.
    """
    staging = staging or scratch_path(spark, "documents-staged")
    files = error_files(spark, root)
    ingest(
        files, file_manifest(files, batch_size), staging, quarantine_of(staging),
        attribute=None, batches_per_commit=1, format=format, compression=compression,
    )
    return read_staged(spark, staging, format).select("source_file", "doc_index", (F.col("batch_no") + 1).alias("batch"), "document")


SILVER_FIELDS = struct_of(
    Error=struct_of(ClassName=VariantType(), Message=VariantType()),
    MachineName=VariantType(),
    Request=struct_of(HttpMethod=VariantType(), IpAddress=VariantType(), QueryString=struct_of(lac=VariantType())),
    UserCustomData=struct_of(tableName=VariantType()),
    OccurredOn=StringType(),
)


def _clean(field: str) -> Column:
    """Text or number of a field without surrounding spaces; null if nothing is left."""
    value = F.col(f"doc.{field}")
    plain = F.schema_of_variant(value).rlike("^(STRING|BIGINT|DECIMAL|DOUBLE|FLOAT)")
    return F.nullif(F.trim(spelled(F.when(plain, value.cast("string")))), F.lit(""))


def error_silver_table(
    spark: SparkSession, root: str, table: str = "silver.errors", path: str | None = None
) -> DataFrame:
    """Build the table of cleaned errors: typed, normalised, repeated exports dropped.

    Of files with equal content the one with the smallest path counts; contents are
    compared by SHA-256.  Unreadable files are listed beside the table with a reason.
    """
    path = path or scratch_path(spark, "silver-errors")
    files = json_files(error_files(spark, root)).select("file_path", "content")
    firsts = files.groupBy(F.sha2("content", 256).alias("digest")).agg(F.min("file_path").alias("file_path"))
    parsed = persist_parsed(parse_files(files.join(firsts.select("file_path"), "file_path", "left_semi"), SILVER_FIELDS, exact_numbers=True))
    try:
        reason = F.when(F.col("kind") != "array", quarantine_reason(F.col("kind"), None))
        replace_staged(parsed.select("file_path", reason.alias("reason")).where("reason is not null"), quarantine_of(path))
        ip = F.nullif(F.trim(F.substring_index(_clean("Request.IpAddress"), ",", 1)), F.lit(""))
        occurred = F.col("doc.OccurredOn")
        rows = explode_documents(parsed).select(
            "source_file",
            "doc_index",
            utc_instant(occurred).alias("occurred_at"),
            local_date(occurred).alias("incident_date"),
            _clean("Error.ClassName").alias("error_class"),
            _clean("Error.Message").alias("error_message"),
            _clean("MachineName").alias("machine_name"),
            F.upper(_clean("Request.HttpMethod")).alias("http_method"),
            F.nullif(ip, F.lit("unknown")).alias("ip_address"),
            F.upper(_clean("Request.QueryString.lac")).alias("account_code"),
            F.lower(_clean("UserCustomData.tableName")).alias("table_name"),
        )
        ensure_database(spark, table.split(".")[0], f"{path}_db")
        replace_table(rows, table, path)
    finally:
        parsed.unpersist()
    return spark.table(table)


# Reference SQL (DuckDB) over the lake tables registered as views by name.
ERROR_FILE_LISTING_SQL = """
SELECT coalesce(file_path, object_key) AS path, f.size_bytes AS file_size, modified_at AS file_modified_at,
       o.size_bytes AS object_size, last_modified AS object_modified_at,
       CASE WHEN object_key IS NULL THEN 'missing' WHEN file_path IS NULL THEN 'extra'
            WHEN f.size_bytes <> o.size_bytes THEN 'size_differs' WHEN last_modified < modified_at THEN 'stale'
            ELSE 'same' END AS status
FROM error_files f FULL JOIN (FROM raw_listing WHERE NOT suffix(object_key, '/')) o ON file_path = object_key
"""
