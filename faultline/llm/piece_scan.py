"""SentencePiece encoding and decoding, with giant texts scanned in parallel.

Under a BPE vocabulary exactly one segmentation of a text has the property that merging
leaves every two neighbouring pieces apart, and that is its encoding.  With weight 0 for
neighbours that stay apart and minus infinity for others, encoding is a best path in the
max-plus algebra, and paths compose: each chunk of a giant text yields a matrix that says
which pieces across its first boundary can be followed by which across its last.  The
product of matrices is associative: blocks of chunks are multiplied apart from each other, the
products settle one piece between blocks, and those settle one piece per boundary inside each
block.  Every chunk is then traced back on its own.  Texts of one chunk need no boundaries and are
encoded directly.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm.batches import map_columns
from faultline.session import cut_lineage, load_table

#: Characters per chunk; longer texts are scanned in parallel.
CHUNK = 65_536
#: Chunks whose matrices are multiplied together; a Spark string has at most 128 such blocks.
BLOCK = 256
_SPACE = "▁"

#: A piece across a boundary: characters before and after it.
State = tuple[int, int]
#: The finite entries of a transfer matrix: states at its first and last boundary.
Matrix = list[tuple[State, State]]


class Pieces:
    """A BPE vocabulary and the rule that tells which of its pieces may stand side by side."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(model_file, "rb") as file:
            model.ParseFromString(file.read())
        if model.trainer_spec.model_type != model.trainer_spec.BPE:
            raise ValueError(f"{model_file} is no BPE vocabulary")
        # The space that opens every text is added here, because only first chunks have it.
        model.normalizer_spec.add_dummy_prefix = False
        self.processor = SentencePieceProcessor(model_proto=model.SerializeToString())
        every = range(self.processor.get_piece_size())
        self.ids = {
            self.processor.id_to_piece(i): i
            for i in every
            if not (self.processor.is_byte(i) or self.processor.is_control(i) or self.processor.is_unknown(i))
        }
        self.longest = max(map(len, self.ids))
        self.apart: dict[tuple[str, str], bool] = {}

    def encode(self, text: str | None) -> list[int]:
        return self.processor.encode(" " + text, num_threads=1) if text else []

    def decode(self, ids: list[int], first: bool = True) -> str:
        """The text of some ids; ``first`` if they begin a text, whose opening space goes."""
        return self.processor.decode(ids)[first:] if ids else ""

    def _stay_apart(self, left: str, right: str) -> bool:
        known = self.apart.get((left, right))
        if known is None:
            one, two = self.ids.get(left), self.ids.get(right)
            whole = (left + right).replace(_SPACE, " ")
            known = one is None or two is None or self.processor.encode(whole) == [one, two]
            if len(self.apart) > 1_000_000:
                self.apart.clear()
            self.apart[left, right] = known
        return known

    def _followers(self, text: str, at: int, end: int) -> Iterator[int]:
        """Ends of the pieces that begin at ``at``; an unknown character is its own piece."""
        for stop in range(at + 1, min(at + self.longest, end) + 1):
            if stop == at + 1 or text[at:stop] in self.ids:
                yield stop

    def scan(self, text: str, begin: int, end: int, entries: list[tuple[int, int]]) -> list[dict]:
        """For each position, the pieces ending there and the set of entries that lead to them.

        ``entries`` are pieces (start, stop) that reach over ``begin``; sets are bit masks.
        Pieces beginning before ``end`` are followed, also over it.
        """
        reach: list[dict[int, int]] = [{} for _ in range(len(text) + 1)]
        for number, (start, stop) in enumerate(entries):
            reach[stop][start] = 1 << number
        for at in range(begin, end):
            before = [(text[start:at], mask) for start, mask in reach[at].items()]
            if before:
                for stop in self._followers(text, at, len(text)):
                    piece, mask = text[at:stop], 0
                    for left, sources in before:
                        if not left or self._stay_apart(left, piece):
                            mask |= sources
                    if mask:
                        reach[stop][at] = mask
        return reach

    def crossing(self, text: str, at: int) -> list[tuple[int, int]]:
        """Pieces that begin before ``at`` and end there or later."""
        return [
            (start, stop)
            for start in range(max(0, at - self.longest), at)
            for stop in self._followers(text, start, len(text))
            if stop >= at
        ]

    def transfer(self, text: str, begin: int, end: int) -> Matrix:
        """The finite entries of a chunk's matrix: pieces over ``begin`` and over ``end``."""
        entries = self.crossing(text, begin) or [(0, 0)]
        reach = self.scan(text, begin, end, entries)
        return [
            ((begin - entries[n][0], entries[n][1] - begin), (end - start, stop - end))
            for stop in range(end, len(text) + 1)
            for start, mask in reach[stop].items()
            for n in range(len(entries))
            if mask >> n & 1
        ]

    def trace(self, text: str, begin: int, end: int, entry: State, leave: State) -> tuple[list[int], str]:
        """Ids of the pieces after ``entry`` up to ``leave``, and the text they cover."""
        first = (begin - entry[0], begin + entry[1])
        reach = self.scan(text, begin, end, [first])
        start, stop = end - leave[0], end + leave[1]
        last, found = stop, []
        while stop > first[1]:
            found.append(text[start:stop])
            here, stop = found[-1], start
            if stop > first[1]:
                start = next(s for s in reach[stop] if self._stay_apart(text[s:stop], here))
        ids = []
        for piece in reversed(found):
            known = self.ids.get(piece)
            ids += self.processor.encode(piece) if known is None else [known]
        return ids, text[first[1] : last].replace(_SPACE, " ")


def combine(left: Matrix, right: Matrix) -> Matrix:
    """The max-plus product of two matrices, whose finite entries are all 0."""
    onward: dict[State, list[State]] = {}
    for entry, leave in right:
        onward.setdefault(entry, []).append(leave)
    return sorted({(entry, leave) for entry, middle in left for leave in onward.get(middle, [])})


def settle(matrices: list[Matrix], way: tuple[State, State] | None = None) -> Matrix:
    """The entry and exit of every matrix on the one path that runs through all of them.

    ``way`` is where the path begins and ends; by default it covers a whole text.
    """
    state, last = way or ((0, 0), None)
    ahead = [{leave for _, leave in matrices[-1] if last in (None, leave)}]
    for matrix in reversed(matrices):
        ahead.append({entry for entry, leave in matrix if leave in ahead[-1]})
    ahead.reverse()
    path = []
    for matrix, good in zip(matrices, ahead[1:], strict=True):
        reached = [leave for entry, leave in matrix if entry == state and leave in good]
        path.append((state, reached[0]))
        state = reached[0]
    return path


def _flat(matrix: Matrix) -> list[list[int]]:
    return [[*entry, *leave] for entry, leave in matrix]


def _states(rows: list[list[int]]) -> Matrix:
    return [((a, b), (c, d)) for a, b, c, d in rows]


def _paths(scanned: DataFrame, block: int) -> DataFrame:
    """One settled way per chunk, ``row, part, path``, from the chunks' matrices."""

    def products() -> Callable[..., dict]:
        def handle(rows: list, blocks: list, chains: list) -> dict:
            found = [_flat(reduce(combine, (_states(m["matrix"]) for m in chain))) for chain in chains]
            return {"row": rows, "part": blocks, "matrix": found}

        return handle

    def ways() -> Callable[..., dict]:
        def handle(rows: list, chains: list) -> dict:
            found = [settle([_states(m["matrix"]) for m in chain]) for chain in chains]
            return {"row": rows, "ways": [_flat(path) for path in found]}

        return handle

    def inside() -> Callable[..., dict]:
        def handle(rows: list, blocks: list, chains: list, ends: list) -> dict:
            found = [
                settle([_states(m["matrix"]) for m in chain], _states([end])[0])
                for chain, end in zip(chains, ends, strict=True)
            ]
            firsts = [chain[0]["part"] for chain in chains]
            return {"row": rows, "first": firsts, "ways": [_flat(path) for path in found]}

        return handle

    ordered = F.array_sort(F.collect_list(F.struct("part", "matrix"))).alias("chain")
    # Used twice, and dear to compute.
    chains = cut_lineage(scanned.groupBy("row", F.floor(F.col("part") / block).cast("int").alias("block")).agg(ordered))
    blocks = map_columns(chains, "row bigint, part int, matrix array<array<int>>", products)
    settled = map_columns(blocks.groupBy("row").agg(ordered), "row bigint, ways array<array<int>>", ways)
    ends = settled.select("row", F.posexplode("ways").alias("block", "ends"))
    found = map_columns(chains.join(ends, ["row", "block"]), "row bigint, first int, ways array<array<int>>", inside)
    each = found.select("row", "first", F.posexplode("ways").alias("at", "path"))
    return each.select("row", (F.col("first") + F.col("at")).alias("part"), "path")


def _giant_pieces(documents: DataFrame, model_file: str, chunk: int, block: int) -> DataFrame:
    """Encode texts longer than a chunk; see the module's description."""
    kind = documents.schema["doc_id"].dataType.simpleString()
    margin = 64  # more than the longest piece

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["row", "doc_id", "part", "text", "begin", "end"]
        for batch in batches:
            for row in batch.to_pylist():
                text = (" " + row["text"]).replace(" ", _SPACE)
                for part, at in enumerate(range(0, len(text), chunk)):
                    low, stop = max(0, at - margin), min(len(text), at + chunk)
                    piece = {
                        "row": row["row"], "doc_id": row["doc_id"], "part": part,
                        "text": text[low : stop + margin], "begin": at - low, "end": stop - low,
                    }
                    yield pa.RecordBatch.from_pylist([piece], pa.schema(list(zip(names, (pa.int64(), batch.schema.field("doc_id").type, pa.int32(), pa.string(), pa.int32(), pa.int32()), strict=True))))

    numbered = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    chunks = numbered.where(F.length("text") >= chunk).mapInArrow(
        cut, f"row bigint, doc_id {kind}, part int, text string, begin int, end int"
    )
    # A given number of partitions is kept: chunks are few bytes but long work.
    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = cut_lineage(chunks.repartition(tasks, "row", "part"))

    def matrices() -> Callable[..., dict]:
        pieces = Pieces(model_file)

        def handle(rows: list, parts: list, *places: list) -> dict:
            found = [_flat(pieces.transfer(*place)) for place in zip(*places, strict=True)]
            return {"row": rows, "part": parts, "matrix": found}

        return handle

    place = ("text", "begin", "end")
    scanned = map_columns(chunks.select("row", "part", *place), "row bigint, part int, matrix array<array<int>>", matrices)
    states = _paths(scanned, block)

    def traces() -> Callable[..., dict]:
        pieces = Pieces(model_file)

        def handle(docs: list, parts: list, ways: list, *places: list) -> dict:
            found = [
                pieces.trace(*place, (w[0], w[1]), (w[2], w[3]))
                for w, place in zip(ways, zip(*places, strict=True), strict=True)
            ]
            return {
                "doc_id": docs,
                "part": parts,
                "token_ids": [ids for ids, _ in found],
                "intact": [pieces.decode(ids, False) == text for ids, text in found],
            }

        return handle

    # By another key than the join's, or Spark leaves the spreading out and merges partitions.
    joined = chunks.join(states, ["row", "part"]).repartition(tasks, F.xxhash64("row", "part"))
    joined = joined.select("doc_id", "part", "path", *place)
    return map_columns(joined, f"doc_id {kind}, part int, token_ids array<int>, intact boolean", traces)


def encode_documents(
    documents: DataFrame, model_file: str, chunk: int = CHUNK, block: int = BLOCK
) -> DataFrame:
    """Encode every row of ``documents``: ``doc_id, part, token_ids, intact``.

    A text shorter than ``chunk`` characters has part 0 only; the ids of a longer one are
    continued in parts 1, 2 and so on.  The ids are those that the vocabulary's own library
    gives.  ``intact`` says whether they decode to exactly the text they were made from; the
    format writes spaces as U+2581, so a text that holds this character does not.  Null and
    empty texts have no ids and are intact.  An empty table gives no rows, repeated rows are
    encoded each, and other columns are ignored.  Parts are put together by ``doc_id``, so give
    texts of several parts ids of their own.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def start() -> Callable[[list, list], dict]:
        pieces = Pieces(model_file)

        def handle(docs: list, texts: list) -> dict:
            ids = [pieces.encode(text) for text in texts]
            return {
                "doc_id": docs,
                "part": [0] * len(docs),
                "token_ids": ids,
                "intact": [pieces.decode(i) == (text or "") for i, text in zip(ids, texts, strict=True)],
            }

        return handle

    short = documents.where(F.coalesce(F.length("text"), F.lit(0)) < chunk).select("doc_id", "text")
    schema = f"doc_id {kind}, part int, token_ids array<int>, intact boolean"
    return map_columns(short, schema, start).unionByName(_giant_pieces(documents, model_file, chunk, block))


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """Turn rows of ``doc_id, part, token_ids`` back into ``doc_id, part, text``."""
    kind = encoded.schema["doc_id"].dataType.simpleString()

    def start() -> Callable[..., dict]:
        pieces = Pieces(model_file)
        return lambda docs, parts, ids: {
            "doc_id": docs,
            "part": parts,
            "text": [pieces.decode(i or [], part == 0) for i, part in zip(ids, parts, strict=True)],
        }

    return map_columns(encoded.select("doc_id", "part", "token_ids"), f"doc_id {kind}, part int, text string", start)


def default_vocabulary() -> str:
    """The 32k-piece vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """All ``documents`` encoded and decoded again."""
    encoded = encode_documents(load_table(spark, root, "documents"), model_file or default_vocabulary())
    return encoded.withColumn("n_tokens", F.size("token_ids"))
