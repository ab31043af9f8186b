"""Parallel scans against the vocabulary's own library, and exact round trips."""

from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from faultline.llm.piece_scan import (
    Pieces,
    combine,
    decode_documents,
    default_vocabulary,
    encode_documents,
    settle,
)

PIECES = Pieces(default_vocabulary())
LIBRARY = SentencePieceProcessor(model_file=default_vocabulary())
WORDS = st.sampled_from(["the", " ", "  ", "\n", "\t", "aaaa", "Straße", "ñandú", "漢字", "🙂", "ing", "er", "x", "12", " of", "�"])


def in_chunks(text, size, block=3):
    """Encode one text chunk by chunk, as the distributed scan does."""
    text = (" " + text).replace(" ", "▁")
    bounds = [(at, min(len(text), at + size)) for at in range(0, len(text), size)]
    matrices = [PIECES.transfer(text, *b) for b in bounds]
    blocks = [matrices[at : at + block] for at in range(0, len(matrices), block)]
    ends = settle([reduce(combine, b) for b in blocks])
    path = [way for b, end in zip(blocks, ends, strict=True) for way in settle(b, end)]
    assert path == settle(matrices)
    return [i for b, (entry, leave) in zip(bounds, path, strict=True) for i in PIECES.trace(text, *b, entry, leave)[0]]


@settings(max_examples=300, deadline=None)
@given(st.lists(WORDS, min_size=1, max_size=40).map("".join), st.integers(17, 60))
def test_chunks_give_the_ids_of_the_library(text, size):
    assert in_chunks(text, size) == LIBRARY.encode(text)


def test_products_of_matrices_are_associative():
    text = "▁the▁giant▁of▁Straße▁" * 12
    one, two, three = (PIECES.transfer(text, at, at + 70) for at in (0, 70, 140))
    assert combine(combine(one, two), three) == combine(one, combine(two, three)) != []


@settings(max_examples=100, deadline=None)
@given(st.text(alphabet="abet rsin", min_size=1, max_size=200))
def test_texts_of_few_letters(text):
    assert in_chunks(text, 20) == LIBRARY.encode(text)


@pytest.mark.parametrize("chunk", [64, 300])
def test_documents_of_all_sizes_round_trip(spark, chunk):
    texts = [None, "", "a", " lead and trail  ", "one two\n" * 100, "x" * 500, "汉" * 299, "giant " * 400, "giant " * 400]
    documents = spark.createDataFrame([(i // 2, t, i) for i, t in enumerate(texts)], "doc_id int, text string, part int")
    encoded = encode_documents(documents, default_vocabulary(), chunk, block=4).cache()
    assert encoded.where("not intact").count() == 0
    ids, back = {}, {}
    for row in encoded.where("doc_id = 2").orderBy("part").collect():
        ids.setdefault(row.doc_id, []).extend(row.token_ids)
    for row in decode_documents(encoded.where("doc_id = 4"), default_vocabulary()).orderBy("part").collect():
        back.setdefault(row.doc_id, []).append(row.text)
    assert sorted(ids[2]) == sorted(LIBRARY.encode(texts[4]) + LIBRARY.encode(texts[5]))
    assert "".join(back[4]) == texts[8]
    assert encode_documents(documents.limit(0), default_vocabulary(), chunk).count() == 0


def test_a_text_with_the_format_s_own_space_is_marked(spark):
    documents = spark.createDataFrame([(1, "a▁b")], "doc_id int, text string")
    assert [r.intact for r in encode_documents(documents, default_vocabulary()).collect()] == [False]
