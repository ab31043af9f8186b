"""Every version of each crawled entity document, with the time span in which it was valid.

A version begins with a fetch whose body differs from that of the fetch before it.  Fetches
can arrive late and split a span in two, so beside the versions a narrow log keeps the time
and the body's digest of every good fetch.  Both tables are cut by a hash of the url, and a
merge writes only the partitions of the urls it brings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultline.operators.entities import good_fetches
from faultline.session import cut_lineage, scratch_path
from faultline.sinks.partitions import BUCKET, bucket_of, create_partitioned, replace_partitions
from faultline.sinks.tables import ensure_database
from faultline.sources.tables import entity_docs

LOG = "url string, fetched_at timestamp, collection string, digest string, bucket int"
VERSIONS = (
    "url string, version int, collection string, body string, valid_from timestamp, valid_to timestamp, "
    "fetches bigint, digest string, bucket int"
)


def version_spans(log: DataFrame) -> DataFrame:
    """``url, version, collection, digest, valid_from, valid_to, fetches`` from a log of fetches."""
    by_time = Window.partitionBy("url").orderBy("fetched_at")
    changed = ~F.col("digest").eqNullSafe(F.lag("digest").over(by_time))
    numbered = log.withColumn("changed", changed.cast("int")).withColumn("version", F.sum("changed").over(by_time))
    spans = numbered.groupBy("url", "version").agg(
        F.min(F.struct("fetched_at", "collection", "digest")).alias("first"), F.count("*").alias("fetches")
    )
    following = Window.partitionBy("url").orderBy("version")
    return spans.select(
        "url",
        F.col("version").cast("int").alias("version"),
        "first.collection",
        "first.digest",
        F.col("first.fetched_at").alias("valid_from"),
        F.lead("first.fetched_at").over(following).alias("valid_to"),
        "fetches",
    )


def _one_body_each(rows: DataFrame, key: str) -> DataFrame:
    """``url, digest, body`` of one row per url and digest; ``key`` tells a url's rows apart.

    The row is chosen without its body, which is neither sorted nor aggregated.
    """
    chosen = rows.groupBy("url", "digest").agg(F.min(key).alias(key)).select("url", key)
    return rows.join(chosen.hint("shuffle_hash"), ["url", key]).select("url", "digest", "body")


def merge_versions(fetches: DataFrame, versions: str, log: str) -> None:
    """Merge fetches into the tables ``versions`` and ``log``, which are made if need be.

    Fetches may come in any order and batches, and again; the tables end up the same.  A
    merge that was stopped is complete once it is repeated.  Failed fetches are ignored; rows
    with equal url and time are one fetch.
    """
    spark = fetches.sparkSession
    for table, schema in ((versions, VERSIONS), (log, LOG)):
        if not spark.catalog.tableExists(table):
            create_partitioned(spark.createDataFrame([], schema), table, BUCKET)
    good = good_fetches(fetches).select(
        "url", "fetched_at", "collection", "body", F.sha2("body", 256).alias("digest"), bucket_of(["url"]),
        F.monotonically_increasing_id().alias("row"),
    )
    good = cut_lineage(good)
    # At most one value per partition.
    touched = [r[0] for r in good.select(BUCKET).distinct().collect()]
    if not touched:
        return
    seen, kept = (spark.table(t).where(F.col(BUCKET).isin(touched)) for t in (log, versions))
    new = seen.unionByName(good.select(seen.columns))
    new = new.groupBy("url", "fetched_at", BUCKET).agg(F.min(F.struct("collection", "digest")).alias("f"))
    new = cut_lineage(new.select("url", "fetched_at", "f.collection", "f.digest", BUCKET))
    known = _one_body_each(kept, "version")
    fresh = _one_body_each(good, "row").join(known.select("url", "digest"), ["url", "digest"], "left_anti")
    spans = version_spans(new).withColumn(BUCKET, bucket_of(["url"]))
    merged = spans.hint("shuffle_hash").join(known.unionByName(fresh), ["url", "digest"])
    # The log follows last: what it holds always has its body among the versions.
    replace_partitions(merged, versions, BUCKET)
    replace_partitions(new, log, BUCKET)


def entity_version_history(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """All versions of all entities, merged from the earlier and then the later half of the crawl.

    The tables ``entity_versions`` and ``entity_fetch_log`` are kept in ``database``, a new one
    by default.
    """
    folder = scratch_path(spark, "entity_history")
    database = database or folder.rsplit("/", 1)[-1].replace("-", "_")
    ensure_database(spark, database, folder)
    fetches = entity_docs(spark, root)
    middle = fetches.agg(F.percentile_approx("fetched_at", 0.5)).first()[0]
    early = F.coalesce(F.col("fetched_at") <= F.lit(middle), F.lit(True))
    versions = f"{database}.entity_versions"
    for part in (fetches.where(early), fetches.where(~early)):
        merge_versions(part, versions, f"{database}.entity_fetch_log")
    return spark.table(versions).select(
        "url", "version", "collection", "body", "valid_from", "valid_to", "fetches"
    )
