"""Account incidents: the account report's extraction and its summaries.

An incident is an object file whose ``Request.QueryString.lac`` equals the
account code exactly and whose OccurredOn is a valid instant; its date is the
text's own day.  ``lac`` is read as text, so a numeric ``1007`` is ``"1007"``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions import json as J
from faultline.functions.timestamps import is_valid_instant
from faultline.operators.documents import json_files, parse_files, quarantine_reason
from faultline.schemas import INCIDENT_FIELDS


def incident_fields(files: DataFrame) -> DataFrame:
    """Per object file: ``source_file, occurred_on, date, table_name, lac`` and ``reason``.

    ``reason`` is the file's quarantine reason (null when readable and valid); a
    non-object file keeps a row so that counters can see it, with null fields.
    """
    parsed = parse_files(json_files(files), INCIDENT_FIELDS)
    doc = F.when(F.col("kind") == J.OBJECT, F.get(F.col("docs"), 0))
    occurred = doc.getField("OccurredOn")
    return parsed.select(
        F.col("file_path").alias("source_file"),
        "kind",
        occurred.alias("occurred_on"),
        F.when(is_valid_instant(occurred), F.to_date(F.substring(occurred, 1, 10))).alias("date"),
        doc.getField("UserCustomData").getField("tableName").alias("table_name"),
        doc.getField("Request").getField("QueryString").getField("lac").alias("lac"),
        quarantine_reason(F.col("kind"), occurred).alias("reason"),
    )


def account_match(lac: Column, account_code: str | None) -> Column:
    """``lac`` equals the code exactly; a null code selects documents without ``lac``."""
    return lac.eqNullSafe(F.lit(account_code).cast("string"))


def incidents(fields: DataFrame, account_code: str | None) -> DataFrame:
    """``source_file, date, table_name`` of one account's incidents."""
    return fields.where(account_match(F.col("lac"), account_code) & F.col("date").isNotNull()).select(
        "source_file", "date", "table_name"
    )


def daily_counts(incidents_df: DataFrame) -> DataFrame:
    """Incidents per date; days without incidents are absent."""
    return incidents_df.groupBy("date").agg(F.count(F.lit(1)).alias("error_count"))


def latest_days_first(daily: DataFrame) -> DataFrame:
    return daily.orderBy(F.desc("date"))


def table_counts(incidents_df: DataFrame) -> DataFrame:
    """Incidents per table name, ascending; incidents without a name are left out."""
    return (
        incidents_df.where(F.col("table_name").isNotNull())
        .groupBy("table_name")
        .agg(F.count(F.lit(1)).alias("error_count"))
        .orderBy("table_name")
    )


def date_range(incidents_df: DataFrame) -> DataFrame:
    """One row: earliest and latest incident date (nulls when there are none)."""
    return incidents_df.agg(F.min("date").alias("min_date"), F.max("date").alias("max_date"))


def describe_counts(daily: DataFrame, column: str = "error_count") -> DataFrame:
    """One row describing a count column like pandas ``describe()``.

    Quartiles interpolate linearly between closest ranks (``percentile``), the
    deviation is the sample one; an empty input gives count 0 and nulls.
    """
    c = F.col(column)
    return daily.agg(
        F.count(c).alias("count"),
        F.avg(c).alias("mean"),
        F.stddev_samp(c).alias("std"),
        F.min(c).cast("long").alias("min"),
        F.percentile(c, 0.25).alias("q25"),
        F.percentile(c, 0.5).alias("q50"),
        F.percentile(c, 0.75).alias("q75"),
        F.max(c).cast("long").alias("max"),
    ).select(
        "count",
        "mean",
        F.when(F.col("count") > 1, F.col("std")).alias("std"),
        "min",
        "q25",
        "q50",
        "q75",
        "max",
    )


def extraction_counters(fields: DataFrame, account_code: str | None) -> DataFrame:
    """One row: ``.json`` files processed, files quarantined, incidents extracted."""
    matched = account_match(F.col("lac"), account_code) & F.col("date").isNotNull()
    return fields.agg(
        F.count(F.lit(1)).alias("files_processed"),
        F.count_if(F.col("reason").isNotNull()).alias("quarantined_files"),
        F.count_if(matched).alias("records_extracted"),
    )


def all_accounts_daily(fields: DataFrame) -> DataFrame:
    """Incidents per (account code, date) for every account with a code."""
    return (
        fields.where(F.col("lac").isNotNull() & F.col("date").isNotNull())
        .groupBy(F.col("lac").alias("account_code"), "date")
        .agg(F.count(F.lit(1)).alias("error_count"))
    )


def all_accounts_table_daily(fields: DataFrame) -> DataFrame:
    """Incidents per (account code, table name, date); unnamed tables are left out."""
    return (
        fields.where(F.col("lac").isNotNull() & F.col("date").isNotNull() & F.col("table_name").isNotNull())
        .groupBy(F.col("lac").alias("account_code"), "table_name", "date")
        .agg(F.count(F.lit(1)).alias("error_count"))
    )
