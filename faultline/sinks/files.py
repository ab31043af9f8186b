"""File sinks: staging datasets and single-file CSV reports."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

# CSV settings that keep text exactly as written: no trimming, '' apart from null.
_CSV_EXACT = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escapeQuotes": "true",
}


def append_staged(df: DataFrame, path: str, format: str = "parquet", compression: str = "snappy") -> None:
    """Append rows to a staging dataset in the given format and codec."""
    df.write.mode("append").format(format).option("compression", compression).save(path)


def replace_staged(df: DataFrame, path: str, format: str = "parquet", compression: str = "snappy") -> None:
    """Replace a staging dataset with ``df`` (Spark's overwrite; nothing deleted by hand)."""
    df.write.mode("overwrite").format(format).option("compression", compression).save(path)


def read_staged(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Reload a staging dataset, merging schemas that differ between appends."""
    return spark.read.format(format).option("mergeSchema", "true").load(path)


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The dataset at ``path`` with ``schema``, empty if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def nested_as_json(df: DataFrame) -> DataFrame:
    """Turn struct, array and map columns into JSON text so CSV can hold them."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (StructType, ArrayType, MapType)):
            cols.append(F.to_json(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def export_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one CSV file with a header, rows in ``df``'s order.

    Meant for reports: the single file is written by one task.
    """
    nested_as_json(df).coalesce(1).write.mode("overwrite").options(**_CSV_EXACT).csv(path)


def read_csv_report(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a report written by :func:`export_csv` back with its schema."""
    return spark.read.options(**_CSV_EXACT).option("multiLine", "true").schema(schema).csv(path)
