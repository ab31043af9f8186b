"""Run a Python function over a frame's rows in Arrow batches, one pass, no shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

#: Rows handed to Python at once; long texts make the batch smaller still.
BATCH_ROWS = 512


def map_columns(
    frame: DataFrame, schema: str | StructType, start: Callable[[], Callable[..., dict]]
) -> DataFrame:
    """Map each batch's columns, given as Python lists, to a dict of output lists.

    ``start`` runs once per task, so that models and automata are built there and
    not per batch.  Batches are cut to ``BATCH_ROWS`` rows to bound the memory of
    the Python lists whatever the session's own batch size is.
    """
    kind = schema if isinstance(schema, StructType) else _parse_datatype_string(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        handle, arrow = start(), to_arrow_schema(kind)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(at, BATCH_ROWS)
                out = handle(*(column.to_pylist() for column in part.columns))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(out[f.name]), f.type) for f in arrow], schema=arrow
                )

    return frame.mapInArrow(run, kind)


def map_texts(
    frame: DataFrame, column: str, start: Callable[[], Callable[[list], tuple[list, list | None]]]
) -> DataFrame:
    """Rewrite one text column and drop rows, leaving all other columns as they are.

    ``start`` runs once per task and returns a function from a list of texts to the new
    texts and, or None for all, which rows to keep.
    """
    place = frame.columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        handle = start()
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(at, BATCH_ROWS)
                texts, keep = handle(part.column(place).to_pylist())
                part = part.set_column(place, column, pa.array(texts, part.column(place).type))
                yield part if keep is None else part.filter(pa.array(keep, pa.bool_()))

    return frame.mapInArrow(run, frame.schema)
