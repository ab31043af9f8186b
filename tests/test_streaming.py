"""Streaming jobs on small hand-built landings; all file contents are made up for the test."""

import datetime as dt
import json
import time


from faultline.streaming import jobs
from faultline.sinks.tables import ensure_database
from faultline.streaming.sources import LANDED_FILES_SCHEMA, landed_file_stream


def doc(ip, occurred):
    return json.dumps({"Request": {"IpAddress": ip}, "OccurredOn": occurred}, indent=2)


def land(spark, folder, rows):
    """Append one landed chunk: rows of (path, content)."""
    now = dt.datetime(2024, 7, 1)
    data = [(p, len(c.encode()), now, c) for p, c in rows]
    spark.createDataFrame(data, LANDED_FILES_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    time.sleep(1.1)  # distinct modification times, so chunks arrive in order


def test_each_new_exception_class_gives_one_alert(spark, tmp_path):
    folder, out = str(tmp_path / "landing"), str(tmp_path / "out")

    def run():
        jobs.stream_new_classes(landed_file_stream(spark, folder), f"{out}/alerts", f"{out}/ck").awaitTermination()
        return sorted(tuple(r)[:2] for r in spark.read.schema(jobs.ALERTS).parquet(f"{out}/alerts").collect())

    def error(*names):
        return json.dumps([{"Error": {"ClassName": n}} for n in names])

    land(spark, folder, [("b.json", error("A", "B")), ("a.json", error("A", None)), ("a.txt", error("T")), ("c.json", "")])
    first = run()
    assert first == [("A", "a.json"), ("B", "b.json")]
    land(spark, folder, [("0.json", error("A", "a ", 1.50))])
    assert run() == sorted([*first, ("a ", "0.json"), ("1.5", "0.json")])
    assert len(run()) == 4


def test_state_has_no_more_partitions_than_cores(spark, tmp_path):
    folder, out = str(tmp_path / "landing"), str(tmp_path / "out")
    ensure_database(spark, "few_states", out)
    land(spark, folder, [("a.json", doc("1.1.1.1", "2024-05-01T10:00:00Z"))])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    cores = spark.sparkContext.defaultParallelism
    spark.conf.set("spark.sql.shuffle.partitions", 3 * cores)
    try:
        jobs.stream_ip_counts(landed_file_stream(spark, folder), "few_states.ips", f"{out}/ck").awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(3 * cores)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len([p for p in (tmp_path / "out/ck/state/0").iterdir() if p.name.isdigit()]) == cores
