"""Catalog tables: create, replace, append in splits, schema changes, write history.

Tables are Parquet catalog tables registered at a caller-given path.  Every
write through these functions can append one row to an audit dataset kept
apart from the table (its ``history`` path): table name, time, operation, rows
written and the table's column count afterwards.  This is an audit trail, not
a transaction log: there is no atomic commit or time travel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

HISTORY_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("written_at", TimestampType()),
        StructField("operation", StringType()),
        StructField("rows_written", LongType()),
        StructField("column_count", IntegerType()),
        StructField("schema", StringType()),
    ]
)


class TableExistsError(RuntimeError):
    """Raised by :func:`create_table` when the table is already registered."""


def quote_name(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """``CREATE DATABASE IF NOT EXISTS``, at ``location`` when given."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{where}")


def record_write(spark: SparkSession, history: str | None, table: str, operation: str, rows: int) -> None:
    """Append one audit row for a write of ``rows`` rows to ``table``."""
    if history is None:
        return
    schema = spark.table(table).schema
    row = spark.createDataFrame(
        [(table, operation, int(rows), len(schema.fields), schema.json())],
        "table_name string, operation string, rows_written long, column_count int, schema string",
    )
    row.select(
        "table_name",
        F.current_timestamp().alias("written_at"),
        "operation",
        "rows_written",
        "column_count",
        "schema",
    ).write.mode("append").parquet(history)


def _count(df: DataFrame) -> int:
    return df.count()


def create_table(
    df: DataFrame, name: str, path: str, history: str | None = None, format: str = "parquet"
) -> int:
    """Register a new table at ``path``; fails, writing nothing, if ``name`` exists."""
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        raise TableExistsError(f"table {name} already exists")
    df.write.format(format).mode("errorifexists").option("path", path).saveAsTable(name)
    rows = _count(spark.table(name))
    record_write(spark, history, name, "CREATE", rows)
    return rows


def replace_table(
    df: DataFrame, name: str, path: str | None = None, history: str | None = None, format: str = "parquet"
) -> int:
    """Replace a table's rows and schema (Spark's overwrite; no directory is deleted by hand)."""
    spark = df.sparkSession
    writer = df.write.format(format).mode("overwrite")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    rows = _count(spark.table(name))
    record_write(spark, history, name, "OVERWRITE", rows)
    return rows


def append_merging_schema(df: DataFrame, name: str, history: str | None = None) -> int:
    """Append rows that may carry new columns; earlier rows read them as null.

    The columns are added before the rows, so readers find the table at any time.
    """
    spark = df.sparkSession
    before = _count(spark.table(name))
    known = {c.lower() for c in spark.table(name).columns}
    new = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name.lower() not in known]
    if new:
        spark.sql(f"ALTER TABLE {quote_name(name)} ADD COLUMNS ({', '.join(new)})")
    df.write.mode("append").parquet(table_location(spark, name))
    spark.catalog.refreshTable(name)
    rows = _count(spark.table(name)) - before
    record_write(spark, history, name, "APPEND", rows)
    return rows


def table_location(spark: SparkSession, name: str) -> str:
    """Storage location of a catalog table."""
    detail = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(name)}").where(F.col("col_name") == "Location")
    return detail.first()["data_type"]


def split_column(df: DataFrame, seed: int, n: int = 10) -> Column:
    """Split number ``0..n-1`` of a row: a seeded hash of all its columns.

    It depends on the row alone, not on how the input is partitioned.
    """
    return F.pmod(F.xxhash64(F.lit(seed), *df.columns), F.lit(n)).cast("int")


def append_table_in_splits(
    df: DataFrame,
    name: str,
    n: int = 10,
    seed: int = 42,
    path: str | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """Replace ``name`` by writing ``df`` as ``n`` disjoint random splits, one commit each.

    All columns of ``df`` decide a row's split, ``columns`` are written.  Returns
    ``(split, rows)`` per split and a last row with a null split and the table's row count.
    """
    spark = df.sparkSession
    tagged = df.select(*(columns or df.columns), split_column(df, seed, n).alias("_split")).persist()
    try:
        sizes = {r["_split"]: r["rows"] for r in tagged.groupBy("_split").agg(F.count(F.lit(1)).alias("rows")).collect()}
        for i in range(n):
            part = tagged.where(F.col("_split") == i).drop("_split")
            writer = part.write.mode("overwrite" if i == 0 else "append")
            if path and i == 0:
                writer = writer.option("path", path)
            writer.saveAsTable(name)
    finally:
        tagged.unpersist()
    counts = [(i, int(sizes.get(i, 0))) for i in range(n)]
    return spark.createDataFrame([*counts, (None, _count(spark.table(name)))], "split int, rows long")


def table_history(spark: SparkSession, history: str, name: str | None = None) -> DataFrame:
    """Writes of a table in order, numbered from 1 (``version``)."""
    audit = spark.read.schema(HISTORY_SCHEMA).parquet(history)
    if name is not None:
        audit = audit.where(F.col("table_name") == name)
    order = Window.partitionBy("table_name").orderBy("written_at")
    return audit.withColumn("version", F.row_number().over(order).cast("long"))
