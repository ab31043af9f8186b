"""Gold table behind an error dashboard: documents, addresses and accounts with every subtotal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.json import spelled
from faultline.functions.timestamps import local_date
from faultline.operators.documents import documents
from faultline.schemas import StringType, struct_of
from faultline.session import scratch_path
from faultline.sinks.tables import ensure_database, replace_table
from faultline.sources.tables import error_files

GOLD = "gold"
CUBE_TABLE = f"{GOLD}.error_dashboard"
DIMENSIONS = {"by_date": "incident_date", "by_class": "error_class", "by_host": "host_name"}

_text = StringType()
_FIELDS = struct_of(
    OccurredOn=_text,
    Error=struct_of(ClassName=_text),
    Request=struct_of(HostName=_text, IpAddress=_text, QueryString=struct_of(lac=_text)),
)


def dashboard_cube(docs: DataFrame) -> DataFrame:
    """Counts for each combination of day, exception class and host, and for all subtotals.

    ``docs`` are parsed with ``exact_numbers``.  The ``by_`` columns tell a subtotal from a
    value that is null.  Documents that agree in all that is counted are added up first, so the
    cube multiplies those groups and not the documents.
    """
    request = F.col("doc.Request")
    facts = docs.select(
        local_date(F.col("doc.OccurredOn")).alias("incident_date"),
        spelled(F.col("doc.Error.ClassName")).alias("error_class"),
        spelled(request.HostName).alias("host_name"),
        spelled(request.IpAddress).alias("ip"),
        spelled(request.QueryString.lac).alias("account"),
    )
    groups = facts.groupBy(*facts.columns).agg(F.count("*").alias("n"))
    cube = groups.cube(*DIMENSIONS.values()).agg(
        *((F.grouping(column) == 0).alias(flag) for flag, column in DIMENSIONS.items()),
        F.sum("n").alias("documents"),
        F.count_distinct("ip").alias("ip_addresses"),
        F.count_distinct("account").alias("accounts"),
    )
    return cube.select(*DIMENSIONS, *DIMENSIONS.values(), "documents", "ip_addresses", "accounts")


def error_dashboard_cube(
    spark: SparkSession, root: str, table: str = CUBE_TABLE, path: str | None = None
) -> DataFrame:
    """Replace the dashboard's gold table from all documents; returns its rows."""
    base = scratch_path(spark, "dashboard")
    ensure_database(spark, table.split(".")[0], f"{base}/gold.db")
    cube = dashboard_cube(documents(error_files(spark, root), _FIELDS, exact_numbers=True))
    replace_table(cube, table, path or f"{base}/table")
    return spark.table(table)


# Reference SQL (DuckDB) over ``documents``: one row per document, with the cube's five inputs.
DASHBOARD_CUBE_SQL = """
SELECT grouping(incident_date) = 0 AS by_date, grouping(error_class) = 0 AS by_class, grouping(host_name) = 0 AS by_host,
       incident_date, error_class, host_name, count(*) AS documents,
       count(DISTINCT ip) AS ip_addresses, count(DISTINCT account) AS accounts
FROM documents GROUP BY CUBE (incident_date, error_class, host_name)
"""
