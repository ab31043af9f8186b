"""Lake-level jobs: raw landing, quarantine, zones, catalog, SQL export, storage reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.operators.aggregates import ip_summary, top_by_count
from faultline.operators.documents import classify_files, document_texts, explode_documents, quarantined
from faultline.operators.manifest import file_manifest
from faultline.operators.schema_discovery import discover_schema
from faultline.operators.staging import persist_parsed
from faultline.plans.curated import TYPED_FIELDS, typed_documents
from faultline.plans.error_reports import request_ips
from faultline.plans.ingest import ingest
from faultline.schemas import ERROR_DOCUMENT, prune
from faultline.session import scratch_path, table_path
from faultline.sinks.files import export_csv, nested_as_json, read_csv_report, replace_staged
from faultline.sinks.tables import ensure_database, quote_name, replace_table
from faultline.sources.files import land_files
from faultline.sources.tables import LAKE_TABLES, error_files, storage_objects


def raw_file_landing(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Land every raw file unchanged into one compact Parquet table; returns it read back."""
    dest = dest or scratch_path(spark, "raw-landing")
    land_files(error_files(spark, root), dest)
    return spark.read.parquet(dest)


def route_documents(files: DataFrame, good: str, quarantine: str) -> None:
    """Write readable documents (typed) and quarantined files to separate outputs, from one parse."""
    classified = persist_parsed(classify_files(files, prune(ERROR_DOCUMENT, TYPED_FIELDS)))
    try:
        replace_staged(quarantined(classified), quarantine)
        docs = explode_documents(classified.where(F.col("reason").isNull()))
        replace_staged(typed_documents(docs), good)
    finally:
        classified.unpersist()


def error_quarantine(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Quarantined ``.json`` files with their first reason; good documents go to ``output/good``."""
    output = output or scratch_path(spark, "quarantine")
    route_documents(error_files(spark, root), f"{output}/good", f"{output}/quarantine")
    return spark.read.parquet(f"{output}/quarantine")


def document_schema_discovery(spark: SparkSession, root: str) -> DataFrame:
    """Every field path of the error documents, the JSON kinds seen there and how many documents have it."""
    return discover_schema(document_texts(error_files(spark, root)))


ZONES = ("bronze", "silver", "gold")
BRONZE_TABLE = "bronze.error_staging"
SILVER_TABLE = "silver.error_traces"
GOLD_TABLE = "gold.ip_summary"


def prepare_zones(spark: SparkSession, location: str) -> None:
    """One database per zone, each with its own folder under ``location``."""
    for zone in ZONES:
        ensure_database(spark, zone, f"{location}/{zone}.db")


def stage_bronze(spark: SparkSession, files: DataFrame, location: str, batch_size: int = 5000) -> DataFrame:
    """Bronze: the documents of every listed file, replaced per run in batches, registered as a table."""
    path = f"{location}/bronze/error_staging"
    quarantine = f"{location}/bronze/quarantine"
    ingest(files, file_manifest(files, batch_size), path, quarantine, replace=True, batches_per_commit=1)
    spark.sql(f"DROP TABLE IF EXISTS {quote_name(BRONZE_TABLE)}")
    spark.sql(f"CREATE TABLE {quote_name(BRONZE_TABLE)} USING parquet OPTIONS (mergeSchema 'true') LOCATION '{path}'")
    return spark.table(BRONZE_TABLE)


def build_silver(spark: SparkSession, location: str) -> DataFrame:
    """Silver: the curated narrow table, replaced from bronze."""
    replace_table(spark.table(BRONZE_TABLE).select("RequestIpAddress"), SILVER_TABLE, f"{location}/silver/error_traces")
    return spark.table(SILVER_TABLE)


def build_gold(spark: SparkSession, location: str) -> DataFrame:
    """Gold: rows per request IP, replaced from silver."""
    replace_table(ip_summary(spark.table(SILVER_TABLE)), GOLD_TABLE, f"{location}/gold/ip_summary")
    return spark.table(GOLD_TABLE)


def export_gold(spark: SparkSession, output: str) -> DataFrame:
    """The gold summary, most frequent first, as one CSV file with a header."""
    export_csv(top_by_count(spark.table(GOLD_TABLE)), output)
    return read_csv_report(spark, output, "RequestIpAddress STRING, IpCount BIGINT")


def error_zone_run(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Raw files to bronze staging, silver table, gold summary and CSV; returns gold, ordered."""
    location = location or scratch_path(spark, "zones")
    prepare_zones(spark, location)
    stage_bronze(spark, error_files(spark, root), location)
    build_silver(spark, location)
    build_gold(spark, location)
    export_gold(spark, f"{location}/reports/ip_summary")
    return top_by_count(spark.table(GOLD_TABLE))


RAW_DATABASE = "raw"


def register_lake(spark: SparkSession, root: str, database: str = RAW_DATABASE) -> list[str]:
    """Register the lake's tables as external catalog tables of ``database``.

    Tables of another lake under the same names are registered anew; their files stay.
    """
    ensure_database(spark, database, scratch_path(spark, f"{database}-db"))
    names = []
    for name in LAKE_TABLES:
        full = f"{database}.{name}"
        spark.sql(f"DROP TABLE IF EXISTS {quote_name(full)}")
        spark.sql(f"CREATE TABLE {quote_name(full)} USING parquet LOCATION '{table_path(root, name)}'")
        names.append(full)
    return names


def catalog_inventory(spark: SparkSession, root: str) -> DataFrame:
    """``database, table_name, row_count`` for every table of every database.

    Listing the catalog happens on the driver (metadata only); each count is a
    Spark job that Parquet answers from file footers.
    """
    register_lake(spark, root)
    counts = []
    for db in spark.catalog.listDatabases():
        for table in spark.catalog.listTables(db.name):
            if table.isTemporary:
                continue
            full = f"{db.name}.{table.name}"
            counts.append(
                spark.table(full).agg(F.count(F.lit(1)).alias("row_count")).select(
                    F.lit(db.name).alias("database"), F.lit(table.name).alias("table_name"), "row_count"
                )
            )
    if not counts:
        return spark.createDataFrame([], "database string, table_name string, row_count long")
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return out


DEFAULT_SQL = (
    "SELECT RequestIpAddress, COUNT(*) AS IpCount FROM error_traces "
    "GROUP BY RequestIpAddress ORDER BY IpCount DESC, RequestIpAddress ASC NULLS LAST"
)


def register_views(spark: SparkSession, root: str) -> None:
    """Temp views of the lake tables plus ``error_traces`` (the narrow table) for ad-hoc SQL."""
    for name in LAKE_TABLES:
        spark.read.parquet(table_path(root, name)).createOrReplaceTempView(name)
    request_ips(spark, root).select("source_file", "RequestIpAddress").createOrReplaceTempView("error_traces")


def run_sql(spark: SparkSession, sql: str, output: str) -> DataFrame:
    """Run ``sql`` and export the result as one CSV file (nested columns as JSON text)."""
    result = spark.sql(sql)
    export_csv(result, output)
    return read_csv_report(spark, output, nested_as_json(result).schema)


def sql_csv_export(spark: SparkSession, root: str, sql: str = DEFAULT_SQL, output: str | None = None) -> DataFrame:
    """Any SQL over the registered lake tables, exported as one CSV; returns the CSV read back."""
    register_views(spark, root)
    return run_sql(spark, sql, output or scratch_path(spark, "sql-export"))


def storage_zone_stats(spark: SparkSession, root: str) -> DataFrame:
    """Objects, bytes, empty objects and latest change per first key segment (zone)."""
    objects = storage_objects(spark, root)
    return objects.groupBy(F.substring_index("object_key", "/", 1).alias("zone")).agg(
        F.count(F.lit(1)).alias("objects"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("long").alias("total_bytes"),
        F.count_if(F.col("size_bytes") == 0).alias("empty_objects"),
        F.max("modified_at").alias("latest_modified"),
    )


def storage_duplicate_objects(spark: SparkSession, root: str) -> DataFrame:
    """Non-empty objects sharing an etag: copies, their bytes and sorted keys."""
    objects = storage_objects(spark, root).where(F.col("size_bytes") != 0)
    return (
        objects.groupBy("etag")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.sum("size_bytes").cast("long").alias("total_bytes"),
            F.sort_array(F.collect_list("object_key")).alias("keys"),
        )
        .where(F.col("copies") >= 2)
    )


# Reference SQL (DuckDB) over the lake tables registered as views by name.
STORAGE_ZONE_STATS_SQL = """
SELECT split_part(object_key, '/', 1) AS zone, count(*) AS objects, sum(size_bytes) AS total_bytes,
       count(*) FILTER (WHERE size_bytes = 0) AS empty_objects, max(modified_at) AS latest_modified
FROM storage_objects GROUP BY 1
"""

STORAGE_DUPLICATE_OBJECTS_SQL = """
SELECT etag, count(*) AS copies, sum(size_bytes) AS total_bytes, list_sort(list(object_key)) AS keys
FROM storage_objects WHERE size_bytes <> 0 GROUP BY etag HAVING count(*) >= 2
"""
