"""Distributed schema discovery over JSON documents.

Each task walks its documents with Python's ``json`` module and pre-aggregates
``(path, documents, kinds)`` for its batch, so only one row per distinct path
and task crosses the shuffle; Spark then merges them per path.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The walker runs in Python workers; ship this module's code with the task so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# JSON value kinds, in sorted order; a kind's bit is its position here.
KINDS = ("array", "boolean", "integer", "null", "number", "object", "string")
_BIT = {k: 1 << i for i, k in enumerate(KINDS)}


def json_kind(value) -> str:
    """Kind of a decoded JSON value; integers have no fraction or exponent."""
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int):
        return "integer"
    if isinstance(value, float):
        return "number"
    if isinstance(value, str):
        return "string"
    if isinstance(value, list):
        return "array"
    return "object"


def _walk(value, path: str, seen: dict[str, int]) -> None:
    if isinstance(value, dict):
        for key, child in value.items():
            sub = f"{path}.{key}" if path else key
            seen[sub] = seen.get(sub, 0) | _BIT[json_kind(child)]
            _walk(child, sub, seen)
    elif isinstance(value, list):
        sub = f"{path}[]"
        for child in value:
            seen[sub] = seen.get(sub, 0) | _BIT[json_kind(child)]
            _walk(child, sub, seen)


def field_paths(text: str) -> dict[str, int]:
    """Every field path of one JSON document with a bit mask of the kinds found there."""
    seen: dict[str, int] = {}
    _walk(json.loads(text), "", seen)
    return seen


def _paths_per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        docs: dict[str, int] = {}
        masks: dict[str, int] = {}
        for text in batch["text"]:
            for path, mask in field_paths(text).items():
                docs[path] = docs.get(path, 0) + 1
                masks[path] = masks.get(path, 0) | mask
        yield pd.DataFrame(
            {"path": list(docs), "documents": list(docs.values()), "mask": [masks[p] for p in docs]},
            columns=["path", "documents", "mask"],
        ).astype({"documents": "int64", "mask": "int64"})


def discover_schema(texts: DataFrame) -> DataFrame:
    """``path, kinds, documents`` over a frame of JSON document texts (column ``text``)."""
    partial = texts.select("text").mapInPandas(_paths_per_batch, "path string, documents long, mask long")
    merged = partial.groupBy("path").agg(F.sum("documents").alias("documents"), F.bit_or("mask").alias("mask"))
    names = F.array(*[F.lit(k) for k in KINDS])
    bits = F.array(*[F.lit(1 << i).cast("long") for i in range(len(KINDS))])
    kinds = F.filter(names, lambda k, i: F.col("mask").bitwiseAND(F.get(bits, i)) != 0)
    return merged.select("path", kinds.alias("kinds"), F.col("documents").cast("long"))
