"""Entity collections crawled from a REST API: index pages and fetched documents.

A *good fetch* has HTTP status 200 and a body that is one JSON object.  The
latest fetch of a url is chosen with ``max(struct(fetched_at, ...))``, an
aggregate that combines partially per task, so a url fetched very often never
gathers all its fetches into one task the way a window would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from faultline.functions.json import parse_object, texts_under
from faultline.schemas import struct_of

MOVE = struct_of(name=StringType(), url=StringType(), learned_at_level=LongType(), method=StringType())
KIND = struct_of(slot=LongType(), element=struct_of(name=StringType(), url=StringType()))

CREATURE = StructType(
    [
        StructField("id", LongType()),
        StructField("name", StringType()),
        StructField("order", LongType()),
        StructField("height", LongType()),
        StructField("weight", DoubleType()),
        StructField("base_experience", LongType()),
        StructField("habitat", StringType()),
        StructField("kinds", ArrayType(KIND)),
        StructField("moves", ArrayType(MOVE)),
    ]
)

TECHNIQUE = struct_of(
    id=LongType(), name=StringType(), power=LongType(), accuracy=LongType(),
    element=struct_of(name=StringType(), url=StringType()), effect_text=StringType(),
)

NAME_ONLY = struct_of(name=StringType())


def is_good(status: Column, body: Column) -> Column:
    """HTTP 200 and a body that is exactly one JSON object."""
    return (status == 200) & parse_object(body, NAME_ONLY).isNotNull()


def good_fetches(docs: DataFrame) -> DataFrame:
    """Fetches with status 200 and a JSON-object body."""
    return docs.where(F.coalesce(is_good(F.col("http_status"), F.col("body")), F.lit(False)))


def latest_per_url(fetches: DataFrame, *columns: str) -> DataFrame:
    """Per url, the row with the greatest ``fetched_at`` (ties broken by the other columns)."""
    cols = [c for c in columns if c not in ("url", "fetched_at")]
    latest = fetches.groupBy("url").agg(F.max(F.struct("fetched_at", *cols)).alias("_l"))
    return latest.select("url", "_l.fetched_at", *[F.col(f"_l.{c}").alias(c) for c in cols])


def latest_good(docs: DataFrame, collection: str | None = None) -> DataFrame:
    """Latest good fetch per url: ``url, fetched_at, collection, body``."""
    good = good_fetches(docs)
    if collection is not None:
        good = good.where(F.col("collection") == collection)
    return latest_per_url(good, "url", "fetched_at", "collection", "body")


def index_entries(index: DataFrame) -> DataFrame:
    """Every listed entity: ``collection, name, url`` (null urls dropped)."""
    entries = index.select("collection", F.inline("results"))
    return entries.where(F.col("url").isNotNull())


def distinct_entries(index: DataFrame) -> DataFrame:
    """One row per listed ``(collection, url)``, named by its smallest listed name."""
    return index_entries(index).groupBy("collection", "url").agg(F.min("name").alias("name"))


def expand_collection(index: DataFrame, docs: DataFrame) -> DataFrame:
    """Listed entities joined to their latest good document, when there is one."""
    entries = distinct_entries(index)
    landed = latest_good(docs).select("url", "fetched_at", "body")
    return entries.join(landed, "url", "left").select(
        "collection",
        "url",
        "name",
        F.col("body").isNotNull().alias("has_document"),
        "fetched_at",
        "body",
    )


def dangling_references(index: DataFrame, docs: DataFrame) -> DataFrame:
    """Urls that latest good documents refer to, under a key ``url``, but that have none themselves.

    Columns: ``url``; ``referrers``, the documents that refer to it; ``listed``, whether an index
    page has it; ``failed_fetches``.  References are read before the latest fetch is chosen, so
    no document is shuffled.
    """
    references = F.array_distinct(texts_under(F.col("body"), "url")).alias("references")
    latest = latest_per_url(good_fetches(docs).select("url", "fetched_at", references), "references")
    referred = latest.select(F.explode("references").alias("url")).groupBy("url").agg(F.count("*").alias("referrers"))
    missing = referred.where(F.col("url").isNotNull()).join(latest.select("url"), "url", "left_anti")
    listed = index_entries(index).select("url", F.lit(True).alias("listed")).distinct()
    fetches = docs.select("url", "fetched_at").distinct().groupBy("url").agg(F.count("*").alias("fetches"))
    return missing.join(listed, "url", "left").join(fetches, "url", "left").select(
        "url",
        "referrers",
        F.coalesce("listed", F.lit(False)).alias("listed"),
        F.coalesce("fetches", F.lit(0).cast("long")).alias("failed_fetches"),
    )


def creatures(docs: DataFrame, latest: bool = True) -> DataFrame:
    """Creature documents parsed with :data:`CREATURE`: ``url, fetched_at, doc``."""
    rows = latest_good(docs, "creature") if latest else good_fetches(docs).where(F.col("collection") == "creature")
    # The parse ends in a generator, so fields read later do not repeat it.
    parsed = F.struct("url", "fetched_at", parse_object(F.col("body"), CREATURE).alias("doc"))
    return rows.select(F.inline_outer(F.array(parsed)))


def fetch_coverage(index: DataFrame, docs: DataFrame) -> DataFrame:
    """Per collection: listed, fetched_ok, failed_only, never_fetched and unlisted urls."""
    listed = index_entries(index).select("collection", "url").distinct().withColumn("listed", F.lit(True))
    fetched = docs.groupBy("url", "collection").agg(
        F.max(F.coalesce(is_good(F.col("http_status"), F.col("body")), F.lit(False)).cast("int")).alias("good")
    )
    by_url = fetched.groupBy("url").agg(F.max("good").alias("any_good"))
    listed_status = listed.join(by_url, "url", "left")
    per_listed = listed_status.groupBy("collection").agg(
        F.count(F.lit(1)).alias("listed"),
        F.count_if(F.col("any_good") == 1).alias("fetched_ok"),
        F.count_if(F.col("any_good") == 0).alias("failed_only"),
        F.count_if(F.col("any_good").isNull()).alias("never_fetched"),
    )
    good_urls = fetched.where(F.col("good") == 1).select("collection", "url").distinct()
    unlisted = (
        good_urls.join(listed.select("url").distinct(), "url", "left_anti")
        .groupBy("collection")
        .agg(F.count(F.lit(1)).alias("unlisted"))
    )
    zero = F.lit(0).cast("long")
    every = index.select("collection").unionByName(docs.select("collection")).distinct()
    return every.join(per_listed, "collection", "left").join(unlisted, "collection", "left").select(
        "collection",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("listed", "fetched_ok", "failed_only", "never_fetched", "unlisted")],
    )


def merge_latest(target: DataFrame | None, fetches: DataFrame) -> DataFrame:
    """Upsert fetches into a url-keyed table of latest good documents.

    A good fetch replaces the stored row only when it is later; failed fetches
    change nothing but the fetch count.  A url without a good fetch so far is stored
    with a null body, so that its fetches are counted whenever a good one comes;
    :func:`with_document` leaves such rows out.  Merging in any order or batches gives
    the same table.  Columns: ``url, collection, fetched_at, body, fetch_count``.
    """
    counts = fetches.groupBy("url").agg(F.count(F.lit(1)).alias("fetches"))
    best = latest_good(fetches)
    update = counts.join(best, "url", "left")
    if target is None:
        return update.select(
            "url", "collection", "fetched_at", "body", F.col("fetches").alias("fetch_count")
        )
    t = target.alias("t")
    u = update.alias("u")
    joined = t.join(u, F.col("t.url") == F.col("u.url"), "full_outer")
    newer = F.col("u.body").isNotNull() & (F.col("t.body").isNull() | (F.col("u.fetched_at") > F.col("t.fetched_at")))

    def pick(c: str) -> Column:
        return F.when(newer, F.col(f"u.{c}")).otherwise(F.col(f"t.{c}"))

    merged = joined.select(
        F.coalesce(F.col("t.url"), F.col("u.url")).alias("url"),
        pick("collection").alias("collection"),
        pick("fetched_at").alias("fetched_at"),
        pick("body").alias("body"),
        (F.coalesce(F.col("t.fetch_count"), F.lit(0)) + F.coalesce(F.col("u.fetches"), F.lit(0))).alias("fetch_count"),
    )
    return merged


def with_document(entities: DataFrame) -> DataFrame:
    """The rows of a merged table that have had a good fetch."""
    return entities.where(F.col("body").isNotNull())
