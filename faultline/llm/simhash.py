"""SimHash near-duplicates, found by covering the fingerprint space with anchor points.

A fingerprint of 64 bits is cut into six blocks.  ``TABLES`` lists triples of blocks
such that, however up to four differing bits fall into the blocks, some triple holds
at most one of them.  The 31 bits of a triple are then compared near anchor points:
the 2^26 codewords of the perfect Hamming code of length 31, which lie within one bit
(the covering radius) of every value.  Two values that differ in one bit therefore
share an anchor if one is filed under its own anchor and the other under every anchor
within radius plus threshold, which is two bits.  As such values differ in parity, the
even ones are filed once and the odd ones are replicated.

Only fingerprints filed under the same anchor are compared, and only spanning links
leave that comparison, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm.batches import map_columns
from faultline.operators.components import components
from faultline.session import cut_lineage, load_table

MAX_DISTANCE = 4
#: First bit and width of each block, and the triples of blocks compared together.
BLOCKS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))
TABLES = ((0, 1, 2), (0, 2, 4), (0, 3, 5), (1, 3, 4), (2, 3, 5), (1, 4, 5))
CODE_LENGTH = 31
#: Fingerprints of one anchor compared in one go; larger groups are split into blocks.
GROUP_ROWS = 8192

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the word shingles of one text, as a signed 64-bit integer."""
    import xxhash

    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    if len(words) < shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, 42) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[at : at + 65536].view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(np.int64)[0])


def fingerprints(documents: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id, fingerprint`` (signed integer) per row; a text without words gives 0."""

    def start() -> Callable[[list, list], dict]:
        return lambda ids, texts: {
            "doc_id": ids,
            "fingerprint": [fingerprint(text, shingle) for text in texts],
        }

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_columns(
        documents.select("doc_id", "text"), f"doc_id {kind}, fingerprint bigint", start
    )


def anchors(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All anchors of some fingerprints: positions in ``values`` and anchor numbers."""
    values = values.view(np.uint64)
    every = np.arange(len(values))
    rows, found = [], []
    positions = np.arange(1, CODE_LENGTH + 1, dtype=np.uint64)
    for table, blocks in enumerate(TABLES):
        word, width = np.zeros(len(values), np.uint64), 0
        for first, size in (BLOCKS[b] for b in blocks):
            part = (values >> np.uint64(first)) & np.uint64((1 << size) - 1)
            word |= part << np.uint64(width)
            width += size
        word &= np.uint64((1 << CODE_LENGTH) - 1)
        # The syndrome names the bit whose flip leads to the nearest codeword; 0: none.
        syndrome = np.zeros(len(values), np.uint64)
        for k in range(5):
            mask = sum(1 << int(p - 1) for p in positions if int(p) >> k & 1)
            syndrome |= (np.bitwise_count(word & np.uint64(mask)).astype(np.uint64) & np.uint64(1)) << np.uint64(k)
        base = np.uint64(table << 32)
        flip = (np.uint64(1) << syndrome) >> np.uint64(1)
        rows.append(every)
        found.append(base | (word ^ flip))
        odd = every[np.bitwise_count(word) % 2 == 1]
        for i in positions:
            other = syndrome[odd] ^ i
            pair = other > i
            bits = (np.uint64(1) << (i - np.uint64(1))) | (np.uint64(1) << (other[pair] - np.uint64(1)))
            rows.append(odd[pair])
            found.append(base | (word[odd[pair]] ^ bits))
    return np.concatenate(rows), np.concatenate(found).view(np.int64)


def spanning_links(values: np.ndarray, distance: int) -> tuple[list, list]:
    """Links that join each fingerprint to the first of its group within ``values``."""
    left, root = [], []
    free = np.unique(values).view(np.uint64)  # bits of signed numbers are counted without sign
    while len(free) > 1:
        start, todo, free = free[:1], [free[0]], free[1:]
        while todo and len(free):
            near = np.bitwise_count(free ^ todo.pop()) <= distance
            reached = free[near]
            free = free[~near]
            todo.extend(reached)
            left.extend(reached.view(np.int64).tolist())
            root.extend(start.view(np.int64).tolist() * len(reached))
    return left, root


_LINK = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("anchor", pa.int64()), ("block", pa.int32())])


def _compare(distance: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compare runs of rows with one key; rows are sorted by all columns but the last.

    A group of more than ``2 * GROUP_ROWS`` fingerprints is passed on in numbered blocks.
    """

    def links(group: np.ndarray) -> Iterator[pa.RecordBatch]:
        a, b = spanning_links(group, distance)
        if a:
            none = [None] * len(a)
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip((a, b, none, none), _LINK.types, strict=True)], schema=_LINK)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, blocks = None, [], 0

        def close(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal held, blocks
            size = sum(map(len, held))
            if last and not blocks:
                if size > 1:
                    yield from links(np.concatenate(held))
            elif size and (last or size > 2 * GROUP_ROWS):
                group = np.concatenate(held)
                for at in range(0, size, GROUP_ROWS):
                    part = group[at : at + GROUP_ROWS]
                    fill = [part, part, np.full(len(part), key[0]), np.full(len(part), blocks)]
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(fill, _LINK.types, strict=True)], schema=_LINK)
                    blocks += 1
                held = []

        for batch in batches:
            if not batch.num_rows:
                continue
            *keys, values = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            ends = np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], axis=0)) + 1
            starts, stops = np.r_[0, ends], np.r_[ends, len(values)]
            shared = stops - starts > 1
            shared[[0, -1]] = True  # these may go on in the next batch; others of one row are alone
            for i, j in zip(starts[shared].tolist(), stops[shared].tolist(), strict=True):
                now = tuple(int(k[i]) for k in keys)
                if now != key:
                    yield from close(True)
                    key, held, blocks = now, [], 0
                held.append(values[i:j])
                yield from close(False)
        yield from close(True)

    return run


def fingerprint_links(values: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``distance`` bits of each other.

    ``values`` holds distinct fingerprints.  Fewer links than pairs are returned: they
    span the same groups.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"distance must be 0 to {MAX_DISTANCE}, got {distance}")

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy()
            for at in range(0, len(own), GROUP_ROWS):
                part = own[at : at + GROUP_ROWS]
                rows, found = anchors(part)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found), pa.array(part[rows])], names=["anchor", "value"]
                )

    filed = values.mapInArrow(file, "anchor bigint, value bigint")
    kind = "a bigint, b bigint, anchor bigint, block int"
    compared = cut_lineage(
        filed.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compare(distance), kind)
    )
    # Blocks of a large group meet pairwise, each pair in a task of its own.
    blocks = compared.where("anchor is not null")
    count = blocks.groupBy("anchor").agg((F.max("block") + 1).alias("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    met = (
        blocks.join(count, "anchor")
        .select("anchor", "block", F.col("a").alias("value"), other.alias("other"))
        .select("anchor", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "value")
        .repartition("anchor", "i", "j")
        .sortWithinPartitions("anchor", "i", "j")
        .mapInArrow(_compare(distance), kind)
    )
    return compared.where("anchor is null").unionByName(met).select("a", "b")


def near_duplicate_groups(
    documents: DataFrame, shingle: int = 4, distance: int = MAX_DISTANCE
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``documents``.

    ``fingerprint`` is written as 16 hex digits; ``component_id`` is the smallest
    ``doc_id`` that can be reached over links of at most ``distance`` differing bits.
    Null and blank texts have fingerprint 0 and are linked like any other.  Rows with a
    null ``doc_id`` keep their group's id and never give it one, so a group without any
    id has a null one.  Repeated rows come back repeated.
    """
    marked = cut_lineage(fingerprints(documents, shingle))
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = components(fingerprint_links(distinct.select("fingerprint"), distance))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    rooted = cut_lineage(rooted)
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(groups, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups over all ``documents``: 4-word shingles, 4 differing bits."""
    return near_duplicate_groups(load_table(spark, root, "documents"))
