"""Token ids against the tokenizers' own libraries, and the packing of pieces.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
from array import array

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from coursetrack.llm.packing import WordTokens, pack, plan_sequences, token_pieces
from coursetrack.llm.piece_tokens import PieceEncoder, encode_pieces, tokenizer_file

PARTS = st.sampled_from(["the", " in", " ", "  ", "\n", "é", "ß", "▁", "漢", "😀", "\t", "23", "....", "'s", "\x85", "<s>", "</s>", "<0x0A>", "<|endoftext|>", "\x1c", "　", "Hello"])
TEXTS = st.lists(PARTS | st.text(max_size=4), max_size=12).map("".join)


@pytest.fixture(scope="module")
def pieces():
    path = tokenizer_file("piece_bpe_32k.model")
    return PieceEncoder(path), sentencepiece.SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def words():
    return WordTokens(tokenizer_file("byte_bpe_50k.tiktoken")), Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))


@settings(max_examples=1500, deadline=None)
@given(TEXTS)
def test_pieces_equal_the_library(pieces, text):
    own, library = pieces
    ids = library.encode(text, add_bos=True, add_eos=True)
    assert array("I", own.encode(text)).tolist() == ids
    assert own.decode(array("I", ids).tobytes()) == library.decode(ids)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.integers(0, 31_999), max_size=10))
def test_any_ids_decode(pieces, ids):
    own, _ = pieces
    assert isinstance(own.decode(array("I", ids).tobytes()), str)


@settings(max_examples=1500, deadline=None)
@given(TEXTS)
def test_words_equal_the_library(words, text):
    own, library = words
    assert array("I", own.encode(text)).tolist() == library.encode(text, add_special_tokens=False).ids


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 500)))
def test_plan_places_every_length(counts):
    plan = plan_sequences(counts, 64, groups=8)
    placed = dict.fromkeys(counts, 0)
    for equal, lengths in plan:
        assert equal > 0 and sum(lengths) <= 64
        for length in lengths:
            placed[length] += equal
    assert placed == counts


def test_plan_is_close_to_the_least():
    draw = random.Random(1)
    counts = {length: draw.randint(1, 40) for length in range(1, 2049)}
    sequences = sum(n for n, _ in plan_sequences(counts, 2048))
    assert sequences <= 1.02 * sum(length * n for length, n in counts.items()) / 2048


def test_packing_round_trip(spark):
    texts = {1: "one two three " * 50, 2: None, 3: "", 4: "four", 5: "five six " * 7}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    pieces = token_pieces(docs, tokenizer_file("byte_bpe_50k.tiktoken"), capacity=32)
    found = pack(pieces, capacity=32).collect()
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    for doc_id, text in texts.items():
        own = sorted((r for r in found if r.doc_id == doc_id), key=lambda r: r.piece)
        assert [r.length for r in own[1:]] == [32] * (len(own) - 1)
        assert array("I", b"".join(r.ids for r in own)).tolist() == [*library.encode(text or "").ids, 0]
    for sequence in {r.sequence_id for r in found}:
        end = 0
        for r in sorted((r for r in found if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 32
    assert pack(pieces.limit(0)).count() == 0


def test_packing_looks_up_places_without_the_token_ids(spark):
    pieces = spark.createDataFrame([(1, 0, 3, b"ids")], "doc_id long, piece int, length long, ids binary")
    plan = pack(pieces)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    python = [line for line in plan if "Python" in line or "MapIn" in line]
    assert python and not any("ids#" in line for line in python)


def test_token_ids_are_not_grouped_by_length(spark):
    """Full pieces would otherwise come to a few tasks, with all their token ids."""
    pieces = spark.createDataFrame([(1, 0, 3, b"ids")], "doc_id long, piece int, length long, ids binary")
    plan = pack(pieces)._jdf.queryExecution().executedPlan().toString().splitlines()
    above = plan[: next(i for i, line in enumerate(plan) if "Scan" in line and "ids#" in line)]
    assert any("Join" in line for line in above) and not any("Window" in line or "partitioning(length" in line for line in above)


def test_encoding_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (None, "a"), (2, "")], "doc_id long, text string")
    found = {r.doc_id: (array("I", r.ids).tolist(), r.decoded) for r in encode_pieces(docs, tokenizer_file("piece_bpe_32k.model")).collect()}
    assert found[1] == found[2] == ([1, 2], "") and found[None][1] == "a"


def test_long_words_are_not_remembered(pieces, words):
    """Texts without spaces would otherwise fill the memory of a worker."""
    draw = random.Random(2)
    for own, library in (pieces, words):
        before = sum(map(len, own))
        for _ in range(50):
            text = "".join(chr(draw.randint(0x4E00, 0x9FFF)) for _ in range(2000))
            ids = library.encode(text, add_special_tokens=False).ids if isinstance(library, Tokenizer) else library.encode(text, add_bos=True, add_eos=True)
            assert array("I", own.encode(text)).tolist() == ids
        assert sum(map(len, own)) < before + 1000
    assert max(map(len, pieces[0].runs)) <= 64
