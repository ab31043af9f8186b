"""The account incident report and its parts, over the lake's raw error files.

The report's extraction (parse, validate, match the account) runs once; the
daily series, per-table counts, range, totals and statistics are small
aggregations on top of it.  ``account_report`` persists the extraction because
five outputs read it; the single-output jobs stay lazy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.operators import incidents as I
from faultline.session import scratch_path
from faultline.sinks.files import replace_staged
from faultline.sources.tables import error_files
from faultline.plans.error_reports import VALID_INSTANT_SQL

EXAMPLE_ACCOUNT = "ACC-1007"


def _fields(spark: SparkSession, root: str) -> DataFrame:
    return I.incident_fields(error_files(spark, root))


def incident_fields(spark: SparkSession, root: str) -> DataFrame:
    """Occurrence text, incident date, table name and account code per object file."""
    return (
        _fields(spark, root)
        .where(F.col("kind") == "object")
        .select("source_file", "occurred_on", "date", "table_name", "lac")
    )


def account_incidents(spark: SparkSession, root: str, account_code: str | None = EXAMPLE_ACCOUNT) -> DataFrame:
    """One account's incidents as ``(source_file, date, table_name)``."""
    return I.incidents(_fields(spark, root), account_code)


def account_daily_counts(spark: SparkSession, root: str, account_code: str | None = EXAMPLE_ACCOUNT) -> DataFrame:
    """Incidents per day for one account, latest day first."""
    return I.latest_days_first(I.daily_counts(account_incidents(spark, root, account_code)))


def account_table_counts(spark: SparkSession, root: str, account_code: str | None = EXAMPLE_ACCOUNT) -> DataFrame:
    """Incidents per table name for one account, ascending, unnamed ones left out."""
    return I.table_counts(account_incidents(spark, root, account_code))


def account_date_range(spark: SparkSession, root: str, account_code: str | None = EXAMPLE_ACCOUNT) -> DataFrame:
    """Earliest and latest incident date of one account."""
    return I.date_range(account_incidents(spark, root, account_code))


def account_total_incidents(spark: SparkSession, root: str, account_code: str | None = EXAMPLE_ACCOUNT) -> DataFrame:
    """One account's incident total: the sum of its daily counts, 0 when none."""
    daily = I.daily_counts(account_incidents(spark, root, account_code))
    return daily.agg(F.coalesce(F.sum("error_count"), F.lit(0)).cast("long").alias("total_errors")).select(
        F.lit(account_code).cast("string").alias("account_code"), "total_errors"
    )


def account_extraction_counters(spark: SparkSession, root: str, account_code: str | None = EXAMPLE_ACCOUNT) -> DataFrame:
    """Files processed, files quarantined and records extracted for one account."""
    return I.extraction_counters(_fields(spark, root), account_code)


def account_daily_stats(spark: SparkSession, root: str, account_code: str | None = EXAMPLE_ACCOUNT) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of one account's daily counts."""
    return I.describe_counts(I.daily_counts(account_incidents(spark, root, account_code)))


def all_accounts_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Incidents per account code and day, for every account at once."""
    return I.all_accounts_daily(_fields(spark, root))


def account_table_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Incidents per account code, table name and day, for every account at once."""
    return I.all_accounts_table_daily(_fields(spark, root))


def account_report(
    spark: SparkSession,
    root: str,
    account_code: str | None = EXAMPLE_ACCOUNT,
    output: str | None = None,
) -> DataFrame:
    """The whole incident report of one account, as one summary row.

    Side outputs under ``output``: ``quarantine`` (path, reason), ``daily``
    (latest day first) and ``tables`` (per table name, nulls left out).
    Never fails when nothing matches: counts are 0 and the rest null.
    """
    output = output or scratch_path(spark, "account-report")
    fields = _fields(spark, root).persist()
    try:
        found = I.incidents(fields, account_code)
        daily = I.daily_counts(found)
        replace_staged(fields.where(F.col("reason").isNotNull()).select(F.col("source_file").alias("file_path"), "reason"), f"{output}/quarantine")
        replace_staged(I.latest_days_first(daily).coalesce(1), f"{output}/daily")
        replace_staged(I.table_counts(found).coalesce(1), f"{output}/tables")
        stats = I.describe_counts(daily)
        span = I.date_range(found)
        counters = I.extraction_counters(fields, account_code)
        summary = (
            span.crossJoin(counters)
            .crossJoin(stats)
            .select(
                F.lit(account_code).cast("string").alias("account_code"),
                F.col("min_date").alias("first_date"),
                F.col("max_date").alias("last_date"),
                F.col("count").alias("days"),
                F.col("records_extracted").alias("incidents"),
                "files_processed",
                "quarantined_files",
                "mean",
                "std",
                "min",
                "q25",
                "q50",
                "q75",
                "max",
            )
        )
        replace_staged(summary, f"{output}/summary")
    finally:
        fields.unpersist()
    return spark.read.parquet(f"{output}/summary")


# Reference SQL (DuckDB) for the account report's parts, for account 'ACC-1007'.
_INCIDENTS_SQL = """
WITH files AS (
    SELECT file_path, content FROM error_files
    WHERE suffix(file_path, '.json') AND json_valid(content) AND json_type(content) = 'OBJECT'
),
fields AS (
    SELECT file_path AS source_file,
           json_extract_string(content, '$.OccurredOn') AS o,
           CASE WHEN json_type(content, '$.UserCustomData') = 'OBJECT'
                THEN json_extract_string(content, '$.UserCustomData.tableName') END AS table_name,
           CASE WHEN json_type(content, '$.Request.QueryString') = 'OBJECT'
                THEN json_extract_string(content, '$.Request.QueryString.lac') END AS lac
    FROM files
),
incidents AS (
    SELECT source_file, CAST(substr(o, 1, 10) AS DATE) AS date, table_name, lac FROM fields
    WHERE """ + VALID_INSTANT_SQL + """
)
"""

ACCOUNT_DAILY_COUNTS_SQL = _INCIDENTS_SQL + """
SELECT date, count(*) AS error_count FROM incidents WHERE lac = 'ACC-1007' GROUP BY date ORDER BY date DESC
"""

ACCOUNT_TABLE_COUNTS_SQL = _INCIDENTS_SQL + """
SELECT table_name, count(*) AS error_count FROM incidents
WHERE lac = 'ACC-1007' AND table_name IS NOT NULL GROUP BY table_name ORDER BY table_name
"""

ACCOUNT_DATE_RANGE_SQL = _INCIDENTS_SQL + """
SELECT min(date) AS min_date, max(date) AS max_date FROM incidents WHERE lac = 'ACC-1007'
"""

ACCOUNT_TOTAL_INCIDENTS_SQL = _INCIDENTS_SQL + """
SELECT 'ACC-1007' AS account_code, count(*) AS total_errors FROM incidents WHERE lac = 'ACC-1007'
"""

ACCOUNT_INCIDENTS_SQL = _INCIDENTS_SQL + """
SELECT source_file, date, table_name FROM incidents WHERE lac = 'ACC-1007'
"""

ACCOUNT_DAILY_STATS_SQL = _INCIDENTS_SQL + """,
daily AS (SELECT date, count(*) AS c FROM incidents WHERE lac = 'ACC-1007' GROUP BY date)
SELECT count(c) AS count, avg(c) AS mean, CASE WHEN count(c) > 1 THEN stddev_samp(c) END AS std,
       min(c) AS min, quantile_cont(c, 0.25) AS q25, quantile_cont(c, 0.5) AS q50,
       quantile_cont(c, 0.75) AS q75, max(c) AS max
FROM daily
"""

ALL_ACCOUNTS_DAILY_COUNTS_SQL = _INCIDENTS_SQL + """
SELECT lac AS account_code, date, count(*) AS error_count FROM incidents WHERE lac IS NOT NULL GROUP BY 1, 2
"""

ACCOUNT_TABLE_DAILY_COUNTS_SQL = _INCIDENTS_SQL + """
SELECT lac AS account_code, table_name, date, count(*) AS error_count FROM incidents
WHERE lac IS NOT NULL AND table_name IS NOT NULL GROUP BY 1, 2, 3
"""
