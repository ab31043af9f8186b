"""Reports whose output is a judgement rather than a fixed count.

* ``error_spike_days``: days on which an account's incidents jump far above
  its own trailing baseline (a z-score over the previous four weeks).
* ``error_volume_forecast``: next-week daily incidents per account, from all its
  past days with recent ones weighing more, and its weekday pattern.
* ``stack_trace_clusters``: documents whose stack traces are similar, so that one
  underlying fault is reviewed once.

All three first aggregate to small per-account or per-trace rows; windows and joins
then run over those, never over raw documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultline.operators import incidents as I
from faultline.operators.components import components
from faultline.operators.documents import documents
from faultline.schemas import ERROR_DOCUMENT, prune
from faultline.session import cut_lineage, load_table
from faultline.sources.tables import error_files


def _daily(spark: SparkSession, root: str) -> DataFrame:
    """Incidents per account and day."""
    return I.all_accounts_daily(I.incident_fields(error_files(spark, root)))


def spike_days(
    daily: DataFrame,
    baseline_days: int = 28,
    min_history: int = 7,
    threshold: float = 3.0,
    min_count: int = 5,
) -> DataFrame:
    """Account-days whose incidents exceed the trailing mean by ``threshold`` deviations.

    ``daily`` has one row per ``account_code`` and ``date`` with incidents.  Days without
    any count as zero from the account's first day on; they are counted, not generated,
    so a date far off costs nothing.
    """
    series = daily.select("account_code", "date", "error_count", F.unix_date("date").alias("day"))
    account = Window.partitionBy("account_code").orderBy("day")
    trailing = account.rangeBetween(-baseline_days, -1)
    total = F.coalesce(F.sum("error_count").over(trailing), F.lit(0))
    squares = F.coalesce(F.sum(F.col("error_count") * F.col("error_count")).over(trailing), F.lit(0))
    history = F.least(F.lit(baseline_days), F.col("day") - F.min("day").over(account))
    stats = series.select(
        "account_code", "date", "error_count", total.alias("total"), squares.alias("squares"), history.alias("days")
    ).where((F.col("days") >= max(2, min_history)) & (F.col("error_count") >= min_count))
    mean = F.col("total") / F.col("days")
    deviation = F.sqrt(F.greatest(F.col("squares") - F.col("total") * mean, F.lit(0.0)) / (F.col("days") - 1))
    return (
        stats.withColumn("baseline_mean", mean)
        .withColumn("baseline_std", deviation)
        .withColumn(
            "z_score", (F.col("error_count") - F.col("baseline_mean")) / F.greatest("baseline_std", F.lit(1.0))
        )
        .where(F.col("z_score") >= threshold)
        .select("account_code", "date", "error_count", "baseline_mean", "baseline_std", "z_score")
    )


def error_spike_days(spark: SparkSession, root: str) -> DataFrame:
    """Days on which an account's incidents are abnormal against its own last four weeks."""
    return spike_days(_daily(spark, root))


def _decayed_days(age: Column, step: int, half_life: int) -> Column:
    """Sum of the weights of all days from ``age`` days ago to now, ``step`` days apart."""
    ratio = 0.5 ** (step / half_life)
    return (1 - F.pow(F.lit(ratio), F.floor(age / step) + 1)) / (1 - ratio)


def forecast(daily: DataFrame, today: DataFrame, horizon: int = 7, half_life: int = 14) -> DataFrame:
    """Expected incidents per account for the ``horizon`` days after ``today``.

    ``today`` is one row with a column ``today``; later dates in ``daily`` are ignored.
    The forecast is half the account's mean and half its mean on the same weekday, both
    over its whole history with weights that halve every ``half_life`` days, days without
    incidents included.
    """
    known = daily.crossJoin(F.broadcast(today)).where(F.col("date") <= F.col("today"))
    ages = known.select("account_code", "today", "error_count", F.datediff("today", "date").alias("age"))
    weight = F.pow(F.lit(0.5), F.col("age") / half_life)
    sums = [F.sum(F.when(F.col("age") % 7 == k, F.col("error_count") * weight)).alias(f"sum_{k}") for k in range(7)]
    accounts = ages.groupBy("account_code", "today").agg(F.max("age").alias("oldest"), *sums)
    weekday_sums = F.array(*(F.coalesce(f"sum_{k}", F.lit(0.0)) for k in range(7)))
    days = accounts.select(
        "account_code",
        "today",
        "oldest",
        weekday_sums.alias("sums"),
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("ahead"),
    )
    # A day this many days ahead has the weekday of the days 7k + since days ago.
    since = F.pmod(-F.col("ahead"), F.lit(7))
    level = F.aggregate("sums", F.lit(0.0), lambda a, b: a + b) / _decayed_days(F.col("oldest"), 1, half_life)
    same_day = F.get("sums", since) / (
        F.pow(F.lit(0.5), since / half_life) * _decayed_days(F.col("oldest") - since, 7, half_life)
    )
    return days.select(
        "account_code",
        F.date_add("today", F.col("ahead")).alias("date"),
        (0.5 * level + 0.5 * F.when(F.col("oldest") >= since, same_day).otherwise(level)).alias("forecast"),
    )


def error_volume_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next week's daily incidents per account, after the last day on which files landed."""
    today = error_files(spark, root).agg(F.to_date(F.max("modified_at")).alias("today"))
    return forecast(_daily(spark, root), today)


def trace_fingerprints(docs: DataFrame, *measures: Column) -> DataFrame:
    """Distinct exception classes with their sets of (class, method) pairs over all frames.

    Columns ``class, pairs, documents``, ``first``, the smallest document that has them, and
    ``measures``, aggregates over the documents.
    """
    frames = F.coalesce("doc.Error.StackTrace", F.array())
    pairs = F.transform(frames, lambda f: F.struct(f["ClassName"].alias("c"), f["MethodName"].alias("m")))
    return (
        docs.select(
            F.col("doc.Error.ClassName").alias("class"),
            F.array_sort(F.array_distinct(pairs)).alias("pairs"),
            F.struct(F.col("source_file").alias("file"), F.col("doc_index").alias("index")).alias("document"),
            "doc",
        )
        .groupBy("class", "pairs")
        .agg(F.count("*").alias("documents"), F.min("document").alias("first"), *measures)
    )


def rare_pairs(prints: DataFrame, similarity: float) -> DataFrame:
    """``key, first, n``: the rarest pairs of each fingerprint, as hashes, and its size.

    Two sets that share this part of their pairs must share one of the first ``n - ceil(n *
    similarity) + 1`` of ``n``, so only those need to be joined on.
    """
    each = prints.select("first", "class", F.size("pairs").alias("n"), F.explode("pairs").alias("pair"))
    each = each.select("first", "n", F.xxhash64("class", F.col("pair.c").isNull(), "pair.c", "pair.m").alias("key"))
    common = each.groupBy("key").agg(F.count("*").alias("uses"))
    rarest = F.array_sort(F.collect_list(F.struct("uses", "key")))
    length = F.col("n") - F.ceil(F.col("n") * similarity - 1e-9) + 1
    return (
        each.join(common, "key")
        .groupBy("first", "n")
        .agg(rarest.alias("keys"))
        .select("first", "n", F.explode(F.slice("keys", F.lit(1), length.cast("int"))).alias("k"))
        .select("k.key", "first", "n")
    )


def similar_pairs(candidates: DataFrame, prints: DataFrame, similarity: float) -> DataFrame:
    """The candidates ``a, b`` of one class that share at least this part of all their pairs."""
    one = prints.select(F.col("first").alias("a"), F.col("class").alias("class_a"), F.col("pairs").alias("pairs_a"))
    two = prints.select(F.col("first").alias("b"), F.col("class").alias("class_b"), F.col("pairs").alias("pairs_b"))
    shared = F.size(F.array_intersect("pairs_a", "pairs_b"))
    alike = shared / (F.size("pairs_a") + F.size("pairs_b") - shared) >= similarity
    compared = candidates.distinct().join(one, "a").join(two, "b")
    return compared.where(F.col("class_a").eqNullSafe(F.col("class_b")) & alike).select("a", "b")


def cluster_fingerprints(prints: DataFrame, min_similarity: float) -> DataFrame:
    """Fingerprints with ``root``, the smallest document that chains of similar ones lead to.

    Fingerprints are first compared with one representative of each rare pair they have, which
    joins most of a dense cluster.  Only those that share a pair but are not joined by then
    are compared with each other, so the pairs inside such a cluster are never made.
    """
    prints = cut_lineage(prints)
    keys = cut_lineage(rare_pairs(prints, min_similarity))
    leaders = keys.groupBy("key").agg(F.min("first").alias("b"))
    to_leaders = keys.join(leaders, "key").where(F.col("first") != F.col("b")).select(F.col("first").alias("a"), "b")
    links = cut_lineage(similar_pairs(to_leaders, prints, min_similarity))
    roots = components(links)

    joined = keys.join(roots, keys["first"] == roots["node"], "left").select(*keys.columns, F.coalesce("root", "first").alias("root"))
    open_keys = joined.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    apart = cut_lineage(joined.join(open_keys, "key", "left_semi"))
    left, right = apart.alias("l"), apart.alias("r")
    near = (F.col("l.n") >= F.col("r.n") * min_similarity - 1e-9) & (F.col("r.n") >= F.col("l.n") * min_similarity - 1e-9)
    pairs = left.join(right, (F.col("l.key") == F.col("r.key")) & (F.col("l.root") < F.col("r.root")) & near)
    pairs = pairs.select(F.col("l.first").alias("a"), F.col("r.first").alias("b"))
    roots = components(links.unionByName(similar_pairs(pairs, prints, min_similarity)))
    found = prints.join(roots, prints["first"] == roots["node"], "left")
    return found.select(*prints.columns, F.coalesce("root", "first").alias("root"))


def trace_clusters(docs: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Clusters of documents joined by chains of similar stack traces.

    One row per cluster: its smallest document, exception class, documents and distinct
    fingerprints.  Frame order, repeats, lines and file names do not matter.
    """
    return (
        cluster_fingerprints(trace_fingerprints(docs), min_similarity)
        .groupBy("root", F.col("class").alias("ErrorClassName"))
        .agg(F.sum("documents").alias("documents"), F.count("*").alias("variants"))
        .select(
            F.col("root.file").alias("first_file"),
            F.col("root.index").alias("first_doc_index"),
            "ErrorClassName",
            "documents",
            "variants",
        )
    )


def stack_trace_clusters(spark: SparkSession, root: str, min_similarity: float = 0.8) -> DataFrame:
    """Clusters of the exported error groups by similarity of their stack traces."""
    schema = prune(ERROR_DOCUMENT, ["Error.ClassName", "Error.StackTrace"])
    return trace_clusters(documents(load_table(spark, root, "group_exports"), schema), min_similarity)
