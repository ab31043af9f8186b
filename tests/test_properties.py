"""Properties on generated text: Spark's classification and timestamp checks agree with Python's."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from faultline.functions.timestamps import is_valid_instant, local_date

from faultline.operators.documents import parse_files
from faultline.schemas import ERROR_DOCUMENT, prune

from tests import model as M

json_values = st.recursive(
    st.none() | st.booleans() | st.integers(-10**6, 10**6) | st.text(max_size=5),
    lambda children: st.lists(children, max_size=3) | st.dictionaries(st.text(max_size=4), children, max_size=3),
    max_leaves=8,
)


def mangle(text: str, cut: int, tail: str) -> str:
    return text[: max(0, len(text) - cut)] + tail


file_texts = st.builds(
    mangle,
    json_values.map(lambda v: json.dumps(v, indent=1 if isinstance(v, dict) else None)),
    st.sampled_from([0, 0, 0, 1, 2]),
    st.sampled_from(["", "", " ", "\n", "x", "}", "{}", "]"]),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(file_texts, min_size=20, max_size=60))
def test_kinds_agree_with_python_json(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "file_path int, content string")
    got = {r["file_path"]: r["kind"] for r in parse_files(df, prune(ERROR_DOCUMENT, ["MachineName"])).collect()}
    assert [got[i] for i in range(len(texts))] == [M.classify(t)[0] for t in texts]


timestamps = st.builds(
    lambda y, mo, d, h, mi, s, frac, zone: f"{y:04d}-{mo:02d}-{d:02d}T{h:02d}:{mi:02d}:{s:02d}{frac}{zone}",
    st.integers(1, 2100),
    st.integers(0, 13),
    st.integers(0, 32),
    st.integers(0, 25),
    st.integers(0, 61),
    st.integers(0, 61),
    st.sampled_from(["", ".5", ".1234567", "."]),
    st.sampled_from(["Z", "+05:30", "-05:00", "+24:00", "+23:59", "", "z"]),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(timestamps, min_size=30, max_size=80))
def test_instant_validation_agrees_with_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [(r[0], r[1]) for r in df.select(is_valid_instant(F.col("t")), local_date(F.col("t"))).collect()]
    expected = [(M.valid_instant(t), dt.date.fromisoformat(t[:10]) if M.valid_instant(t) else None) for t in texts]
    assert got == expected
