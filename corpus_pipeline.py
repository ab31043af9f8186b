"""Prepare the documents of a lake for language-model training, stage by stage.

Each stage takes all documents that the one before it kept and returns those that it keeps,
with the same columns; the last returns token ids.  Between stages the documents are written
to the shared folder of the session, so a lost executor never sends the work back further
than to the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm.decontamination import benchmark_overlaps
from faultline.llm.personal_data import mask_personal_data
from faultline.llm.piece_scan import default_vocabulary, encode_documents
from faultline.llm.simhash import near_duplicate_groups
from faultline.llm.toxicity import learn, without_toxic
from faultline.session import load_table, scratch_path


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the toxicity grammar rejects; it learns from ``labels``."""
    return without_toxic(docs, learn(docs, load_table(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each SimHash group.

    Rows with the same id stay or go together; rows without an id stay.
    """
    groups = near_duplicate_groups(docs, shingle=4, distance=4)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that repeat passages of ``benchmark``."""
    leaks = benchmark_overlaps(docs, load_table(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data in the texts, and count their characters anew."""
    masked = mask_personal_data(docs)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        masked = masked.withColumn("n_chars", F.length("text").cast(kind))
    return masked


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode_documents(docs, default_vocabulary())


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", hide_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the encoded corpus."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
