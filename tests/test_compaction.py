"""Merging small files keeps every row, wherever it is stopped."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from faultline.plans.compaction import staging_compaction
from faultline.sinks import segments
from faultline.sinks.tables import ensure_database
from faultline.sources.tables import staged_errors


def bag(df):
    return Counter(map(tuple, df.collect()))


def sizes(spark, view):
    return dict(map(tuple, segments.segment_sizes(spark, view).collect()))


def small_commits(spark, view, folder):
    """Thirty small commits of rows that repeat, and one large one."""
    ensure_database(spark, view.split(".")[0], folder)
    rows = spark.range(600).select((F.col("id") % 200).alias("n"), F.when(F.col("id") % 7 > 0, F.lit(" Text ")).alias("t"))
    rows = rows.withColumn("batch", F.col("n") % 30).repartition("batch")
    segments.append_commits(rows, view, F.concat_ws("-", F.lit("b"), "batch"), compression="zstd")
    large = spark.range(20_000).select("id", F.sha2(F.col("id").cast("string"), 256), F.lit(99)).toDF("n", "t", "batch")
    segments.append_commits(large.coalesce(1), view, F.lit("large"))
    return bag(spark.table(view))


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_staging_rows_stay_as_they_are(spark, request, table):
    root = request.getfixturevalue(table)
    assert bag(staging_compaction(spark, root)) == bag(staged_errors(spark, root))


def test_few_files_remain_and_large_ones_are_untouched(spark, tmp_path):
    view = "few_files.rows"
    before = small_commits(spark, view, str(tmp_path))
    many = sizes(spark, view)
    target = 8 * max(size for name, size in many.items() if name.startswith("b-"))
    assert segments.compact(spark, view, target) >= 30
    few = sizes(spark, view)
    assert len(many) == 31 and len(few) <= 6
    assert few["large-0"] == many["large-0"] > target
    assert sum(2 * size < target for size in few.values()) <= 1
    assert bag(spark.table(view)) == before
    codecs = {pq.ParquetFile(p).metadata.row_group(0).column(0).compression for p in tmp_path.rglob("*.parquet")}
    assert codecs == {"ZSTD"}
    files = sorted(tmp_path.rglob("*.parquet"))
    assert segments.compact(spark, view, target) == 0
    assert sorted(tmp_path.rglob("*.parquet")) == files


def test_a_stopped_run_neither_loses_nor_doubles_rows(spark, tmp_path, monkeypatch):
    view = "stopped.rows"
    before = small_commits(spark, view, str(tmp_path))
    real = segments._hide, segments._drop_hidden
    for calls in range(4):
        left = [calls]

        def step(action, left=left):
            def run(*args):
                if left[0] == 0:
                    raise KeyboardInterrupt
                left[0] -= 1
                return action(*args)

            return run

        monkeypatch.setattr(segments, "_hide", step(real[0]))
        monkeypatch.setattr(segments, "_drop_hidden", step(real[1]))
        with pytest.raises(KeyboardInterrupt):
            segments.compact(spark, view, 1 << 20)
        assert bag(spark.table(view)) == before
    monkeypatch.undo()
    segments.compact(spark, view, 1 << 20)
    assert bag(spark.table(view)) == before
    assert len(sizes(spark, view)) <= 2


def test_plans_leave_no_file_alone():
    assert segments.plan_merges([("a", 1)], 10) == {}
    assert segments.plan_merges([("a", 4), ("b", 4), ("c", 4)], 10) == {"a": 0, "b": 0}
    assert segments.plan_merges([("a", 4), ("b", 4), ("c", 4), ("d", 1)], 10) == {"a": 0, "b": 0, "c": 1, "d": 1}
