"""Numbers keep their spelling wherever they come out as text."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from faultline.functions import json as J
from faultline.operators.documents import document_texts
from faultline.plans.audits import error_silver_table

NUMBERS = ["1.50", "1e2", "-0", "0", "12", "-7", "1.23456789012345678901", "12345678901234567890123456789", "-2.0E+10"]


class Number(str):
    """A number as it was spelled."""


def spelled_json(text):
    return json.loads(text, parse_int=Number, parse_float=Number, object_pairs_hook=tuple)


TEXTS = st.text(st.sampled_from('a1. -"\\{}[],:eé\n'), max_size=8)
VALUES = st.recursive(
    st.sampled_from(NUMBERS) | TEXTS.map(json.dumps) | st.sampled_from(["null", "true"]),
    lambda inner: st.lists(inner, max_size=3).map(lambda v: f"[{', '.join(v)}]")
    | st.lists(st.tuples(TEXTS.map(json.dumps), inner), max_size=3).map(
        lambda v: "{" + ",".join(f"{k} : {x}" for k, x in v) + "}"
    ),
    max_leaves=8,
)


@settings(max_examples=15, deadline=None)
@given(st.lists(VALUES, min_size=20, max_size=60))
def test_marked_numbers_come_back_as_written(spark, values):
    frame = spark.createDataFrame([(f"[{v}]",) for v in values], "text string")
    parsed = F.from_json(J.mark_numbers(F.col("text")), "array<variant>")
    rows = frame.select("text", J.spelled(J.mark_numbers(F.col("text"))).alias("back"), F.size(parsed).alias("n"))
    for text, back, size in rows.collect():
        assert back == text
        assert size in (1, None) or size == -1


@pytest.mark.parametrize("broken", ['{"a": 1.2.3}', '{"a": 01.5}', '{"a": 1.5', '{"a": --1.5}', '{"a": 1.5 2.5}', "{1.5: 2}"])
def test_marking_never_mends_broken_text(spark, broken):
    frame = spark.createDataFrame([(broken,)], "text string")
    assert not frame.select(J.is_single_json_value(J.mark_numbers(F.col("text")))).first()[0]


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    """Made-up error files whose fields hold numbers in unusual spellings."""
    fields = ", ".join(f'"n{i}": {n}' for i, n in enumerate(NUMBERS))
    document = (
        '{"Error": {"Message": 2.50, "ClassName": 12345678901234567890123456789012345678901234567890,'
        ' "StackTrace": [{"LineNumber": 12, "ClassName": "v1.50", "MethodName": 3.10}], "InnerError": {"Data": 1.50}},'
        f' "Request": {{"QueryString": {{{fields}, "text": "1.50", "deep": {{"x": [1.50, "1.50"]}}}}}},'
        ' "Environment": {"UtcOffset": -5.50}, "OccurredOn": "2024-05-01T00:00:00Z"}'
    )
    root = str(tmp_path_factory.mktemp("lake"))
    rows = [("Raw/a.json", document), ("Raw/b.json", f"[{document}, 1.5]")]
    frame = spark.createDataFrame(rows, "file_path string, content string")
    frame.selectExpr("*", "timestamp'2024-05-01' modified_at", "length(content) size_bytes").write.parquet(
        f"{root}/error_files.parquet"
    )
    return root, document


def test_documents_from_arrays_keep_all_digits(spark, lake):
    texts = [r["text"] for r in document_texts(spark.read.parquet(f"{lake[0]}/error_files.parquet")).collect()]
    assert [spelled_json(t) for t in texts] == [spelled_json(lake[1])] * 2


def test_cleaned_errors_keep_long_numbers(spark, lake):
    found = {(r["error_class"], r["error_message"]) for r in error_silver_table(spark, lake[0], "silver.exact").collect()}
    assert found == {("1234567890" * 5, "2.50")}
