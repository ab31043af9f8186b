"""Stack traces of the exported error groups: their call tree, and the releases of each fault."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.json import spelled
from faultline.operators.documents import documents
from faultline.plans.open_reports import cluster_fingerprints, trace_fingerprints
from faultline.schemas import ERROR_DOCUMENT, prune
from faultline.session import cut_lineage, load_table

RELEASE_FOLDER = "/releases/r([0-9]+)(?=/)"


def _calls(frames: Column) -> Column:
    """Frames from the outermost to the innermost call, as (class, method)."""

    def call(frame: Column) -> Column:
        return F.struct(*(spelled(frame[c]).alias(c) for c in ("ClassName", "MethodName")))

    return F.transform(F.reverse(frames), call)


def _path_keys(calls: Column) -> Column:
    """A digest for each beginning of ``calls``, made from the one before it and the next call."""

    def extend(keys: Column, call: Column) -> Column:
        return F.concat(keys, F.array(F.sha2(F.concat(F.coalesce(F.element_at(keys, -1), F.lit("")), F.to_json(call)), 256)))

    # element_at fails on an empty array, so the keys begin with that of the empty path.
    return F.slice(F.aggregate(calls, F.array(F.lit("")), extend), F.lit(2), F.size(calls))


def call_tree(docs: DataFrame) -> DataFrame:
    """Nodes of the merged call tree: ``path, depth, documents, raised``.

    Equal traces are counted first.  Nodes are then added up by a digest of their path; the
    path itself is read from one trace per node at the end, so the shuffled rows stay narrow
    however deep the traces are.
    """
    calls = docs.select(_calls(F.col("doc.Error.StackTrace")).alias("calls")).where(F.size("calls") > 0)
    traces = calls.groupBy("calls").agg(F.count("*").alias("documents"))
    traces = cut_lineage(traces.select("calls", "documents", _path_keys(F.col("calls")).alias("keys")))
    trace = F.element_at("keys", -1).alias("trace")
    steps = traces.select("documents", F.size("keys").alias("length"), trace, F.posexplode("keys").alias("pos", "key"))
    nodes = steps.groupBy("key").agg(
        F.min(F.struct("trace", (F.col("pos") + 1).alias("depth"))).alias("place"),
        F.sum("documents").alias("documents"),
        F.sum(F.when(F.col("pos") + 1 == F.col("length"), F.col("documents")).otherwise(0)).alias("raised"),
    )
    nodes = nodes.select("place.trace", "place.depth", "documents", "raised")
    return nodes.join(traces.select("calls", trace), "trace").select(
        F.slice("calls", F.lit(1), F.col("depth")).alias("path"), "depth", "documents", "raised"
    )


def stack_call_tree(spark: SparkSession, root: str) -> DataFrame:
    """The call tree of the exported error groups, with documents per node."""
    schema = prune(ERROR_DOCUMENT, ["Error.StackTrace"])
    return call_tree(documents(load_table(spark, root, "group_exports"), schema, exact_numbers=True))


def _releases(frames: Column) -> Column:
    """Numbers of the release folders in the frames' file names."""
    numbers = F.transform(frames, lambda f: F.regexp_extract_all(F.coalesce(f["FileName"], F.lit("")), F.lit(RELEASE_FOLDER)))
    return F.transform(F.flatten(numbers), lambda n: n.try_cast("long"))


def cluster_releases(docs: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """First and last release of each cluster of similar traces, and its smallest document."""
    releases = _releases(F.col("doc.Error.StackTrace"))
    prints = trace_fingerprints(
        docs, F.min(F.array_min(releases)).alias("first_release"), F.max(F.array_max(releases)).alias("last_release")
    )
    clusters = cluster_fingerprints(prints, min_similarity).groupBy("root").agg(
        F.min("first_release").alias("first_release"),
        F.max("last_release").alias("last_release"),
        F.sum("documents").alias("documents"),
    )
    return clusters.select(
        F.col("root.file").alias("first_file"),
        F.col("root.index").alias("first_doc_index"),
        "first_release",
        "last_release",
        "documents",
    )


def error_first_release(spark: SparkSession, root: str, min_similarity: float = 0.8) -> DataFrame:
    """The releases in which each fault of the exported error groups was first and last seen."""
    schema = prune(ERROR_DOCUMENT, ["Error.ClassName", "Error.StackTrace"])
    return cluster_releases(documents(load_table(spark, root, "group_exports"), schema), min_similarity)
