"""From raw file rows to error documents, in one pass over the file text.

A *files* frame has at least ``file_path`` and ``content`` (the file's text), as
in the landed raw zone or as read from a folder by :mod:`faultline.sources.files`.

Every file is classified exactly once:

* ``empty``          - content is empty or white space
* ``malformed_json`` - not exactly one JSON value (truncated, trailing text, ...)
* ``object``         - one JSON object: one document
* ``array``          - a top-level array: one document per object element
* ``scalar``         - a string, number or literal: no document

Objects are parsed as the first element of ``[text,{}]`` read as an array of
the declared struct: a clean file gives exactly two elements, while truncation,
trailing text or concatenated values give a parse failure or another count;
type mismatches inside a document only null the offending field.  So
validation and extraction share a single tokenisation of each file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from faultline.functions import json as J
from faultline.functions.timestamps import is_valid_instant

JSON_SUFFIX = ".json"

# Quarantine reasons, in the order they are checked.
REASON_EMPTY = "empty"
REASON_MALFORMED = "malformed_json"
REASON_NOT_OBJECT = "not_an_object"
REASON_BAD_TIMESTAMP = "bad_timestamp"


def json_files(files: DataFrame, path: str = "file_path") -> DataFrame:
    """Keep files whose name ends in ``.json`` (case-sensitive)."""
    return files.where(F.col(path).endswith(JSON_SUFFIX))


def _with_occurred_on(schema: StructType) -> StructType:
    if "OccurredOn" in schema.fieldNames():
        return schema
    return StructType(schema.fields + [StructField("OccurredOn", StringType())])


def parse_files(
    files: DataFrame,
    schema: StructType | None,
    *,
    path: str = "file_path",
    content: str = "content",
    keep: tuple[str, ...] = (),
    parse_partitions: int | None = None,
    exact_numbers: bool = False,
) -> DataFrame:
    """One row per file: ``file_path``, ``kind`` and ``docs`` (array of ``schema`` structs).

    ``docs`` holds the file's documents in order: one for an object, the object
    elements of a top-level array, and an empty array otherwise.

    Without a schema ``docs`` holds each document's JSON text; a file's single object keeps its
    text exactly.

    With ``exact_numbers``, numbers that land in text fields keep all their digits; they are
    marked, and every text field read must go through :func:`faultline.functions.json.spelled`.

    Files are parsed where they are read; ``parse_partitions`` spreads them over so many
    partitions first, which helps when a large table is stored in a few row groups.
    """
    if parse_partitions:
        files = files.repartition(parse_partitions, path)
    text = F.col(content)
    head = J.first_char(text)
    marked = J.mark_numbers(text)
    if exact_numbers:
        text = marked
    if schema is None:
        whole = F.when(J.is_single_json_value(text), F.array(text, F.lit("{}")))
        kind_of_docs = ArrayType(StringType())
    else:
        kind_of_docs = ArrayType(schema)
        whole = F.from_json(J.with_sentinel(text, "{}"), kind_of_docs, J.STRICT)
    staged = files.select(
        F.col(path).alias("file_path"),
        *keep,
        head.alias("_head"),
        F.when(head == "{", whole).alias("_obj"),
        F.when(head == "[", J.object_elements(marked if schema is None else text)).alias("_arr"),
        F.when((head != "{") & (head != "[") & (head != ""), J.is_single_json_value(text)).alias("_scalar"),
    )
    head = F.col("_head")
    obj = F.when(F.size("_obj") == 2, F.col("_obj"))
    arr = F.col("_arr")
    kind = (
        F.when(head == "", F.lit(J.EMPTY))
        .when(head == "{", F.when(obj.isNull(), F.lit(J.MALFORMED)).otherwise(F.lit(J.OBJECT)))
        .when(head == "[", F.when(arr.isNull(), F.lit(J.MALFORMED)).otherwise(F.lit(J.ARRAY)))
        .when(F.col("_scalar"), F.lit(J.SCALAR))
        .otherwise(F.lit(J.MALFORMED))
    )
    docs = (
        F.when(obj.isNotNull(), F.slice(obj, 1, 1))
        .when(arr.isNotNull(), F.transform(arr, J.spelled if schema is None else lambda e: F.from_json(e, schema, J.STRICT)))
        .otherwise(F.array().cast(kind_of_docs))
    )
    # The parse ends in a generator: predicates and projections on kind/docs
    # stay above it instead of being substituted down into the parse, where
    # they would repeat from_json for every reference.  The outer form avoids
    # the optimizer's inferred size() filter, which would parse again too.
    row = F.struct(F.col("file_path"), *[F.col(k) for k in keep], kind.alias("kind"), docs.alias("docs"))
    return staged.select(F.inline_outer(F.array(row)))


def explode_documents(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: ``source_file``, ``doc_index`` (1-based) and ``doc``."""
    # posexplode_outer plus a filter, not posexplode: for a plain generator the
    # optimizer infers "size(docs) > 0" and pushes it below the generator, which
    # would evaluate (parse) the docs expression a second time.
    return (
        parsed.select(F.col("file_path").alias("source_file"), *keep, F.posexplode_outer("docs").alias("_pos", "doc"))
        .where(F.col("_pos").isNotNull())
        .select("source_file", *keep, (F.col("_pos") + 1).cast("int").alias("doc_index"), "doc")
    )


def documents(
    files: DataFrame,
    schema: StructType | None,
    *,
    json_only: bool = True,
    keep: tuple[str, ...] = (),
    parse_partitions: int | None = None,
    exact_numbers: bool = False,
) -> DataFrame:
    """Error documents of a files frame, one row each, with their source file.

    For the other options see :func:`parse_files`.
    """
    if json_only:
        files = json_files(files)
    return explode_documents(parse_files(files, schema, keep=keep, parse_partitions=parse_partitions, exact_numbers=exact_numbers), keep=keep)


def quarantine_reason(kind: Column, occurred_on: Column | None) -> Column:
    """First matching quarantine reason of a parsed file, null when the file is fine.

    ``occurred_on`` is the object's OccurredOn text; pass None to skip the
    timestamp check.  Arrays and scalars are ``not_an_object``.
    """
    reason = (
        F.when(kind == J.EMPTY, F.lit(REASON_EMPTY))
        .when(kind == J.MALFORMED, F.lit(REASON_MALFORMED))
        .when(kind != J.OBJECT, F.lit(REASON_NOT_OBJECT))
    )
    if occurred_on is not None:
        bad = occurred_on.isNotNull() & (occurred_on != "") & ~is_valid_instant(occurred_on)
        reason = reason.when(bad, F.lit(REASON_BAD_TIMESTAMP))
    return reason


def classify_files(
    files: DataFrame, schema: StructType, *, check_timestamp: bool = True, exact_numbers: bool = False
) -> DataFrame:
    """Parsed files with a ``reason`` column (null for good files).

    With ``check_timestamp`` the object's OccurredOn is validated as well, and the
    schema is widened to carry it.
    """
    if check_timestamp:
        schema = _with_occurred_on(schema)
    parsed = parse_files(json_files(files), schema, exact_numbers=exact_numbers)
    occurred = F.get(F.col("docs"), 0).getField("OccurredOn") if check_timestamp else None
    occurred = F.when(F.col("kind") == J.OBJECT, occurred) if occurred is not None else None
    return parsed.withColumn("reason", quarantine_reason(F.col("kind"), occurred))


def quarantined(classified: DataFrame) -> DataFrame:
    """``(file_path, reason)`` for every quarantined file of :func:`classify_files`."""
    return classified.where(F.col("reason").isNotNull()).select("file_path", "reason")


def document_texts(files: DataFrame, *, json_only: bool = True) -> DataFrame:
    """One row per document with its JSON text: ``source_file, doc_index, text``."""
    return documents(files, None, json_only=json_only).withColumnRenamed("doc", "text")
