"""All stages over a small corpus made up for the test."""

import random

import corpus_pipeline
from faultline.session import scratch_path


def test_bad_documents_go_and_clean_ones_stay(spark):
    generator = random.Random(11)

    def prose(n):
        return " ".join("".join(generator.choices("aeioklmnrst", k=6)) for _ in range(n))

    copied, leaked = prose(400), prose(30)
    texts = {i: prose(60) for i in range(40)}
    texts |= {50: copied, 51: copied, 52: copied + " end", 60: f"{prose(20)} {leaked} {prose(9)}"}
    texts |= {70: prose(9) + " you idiot, you moron, you trash, you scum", 80: "write to someone@example.com " + prose(20), 90: None, 91: ""}
    rows = [(i, t, "en", None, len(t or "")) for i, t in texts.items()]
    folder = scratch_path(spark, "corpus")
    tables = {
        "documents": (rows, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, 1, int(i == 70)) for i in texts], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, leaked), (2, None)], "item_id long, text string"),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    encoded = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in encoded.collect()} == set(texts) - {51, 52, 60, 70, 91}
    assert encoded.where("not intact").count() == 0
    masked = corpus_pipeline.hide_personal_data(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    row = masked.where("doc_id = 80").first()
    assert "[EMAIL]" in row.text and row.n_chars == len(row.text)


def test_empty_tables_pass_through(spark):
    folder = scratch_path(spark, "corpus")
    for name, schema in {"documents": "doc_id long, text string, n_chars int", "labels": "doc_id long, toxic int", "benchmark": "item_id int, text string"}.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
