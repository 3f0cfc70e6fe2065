"""Packed sequences hold every document's tokens, in place, with little padding."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelstar.llm import packing


@pytest.fixture(scope="module")
def vocabulary() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def encode(vocabulary: str, text: str | None) -> list[int]:
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def test_sequences_give_back_every_document(spark, vocabulary):
    # Made-up rows: null, empty and repeated ones, a special token's spelling,
    # a text that needs cutting, and columns named like those that are added.
    rows = [(1, "some words", "x"), (1, "some words", "x"), (2, None, "x"), (3, "", None), (None, "no id <|endoftext|>", "x"),
            (4, "long text, in parts " * 300, "x"), *((i, "word " * (i % 90), "x") for i in range(10, 200))]
    documents = spark.createDataFrame(rows, "doc_id long, text string, offset string")
    packed = packing.pack(packing.cut_documents(documents, vocabulary, capacity=64), capacity=64).collect()

    sequences: dict[int, list] = {}
    for piece in packed:
        assert len(piece.ids) == piece.length
        assert piece.ids_crc32 == zlib.crc32(np.array(piece.ids, "<u4").tobytes())
        sequences.setdefault(piece.sequence_id, []).append((piece.offset, piece.length))
    for places in sequences.values():
        ends = [0, *(offset + length for offset, length in sorted(places))]
        assert ends[:-1] == [offset for offset, _ in sorted(places)] and ends[-1] <= 64
    tokens = sum(p.length for p in packed)
    assert len(sequences) <= 1.05 * tokens / 64 + 1

    whole: dict = {}
    for piece in sorted(packed, key=lambda p: p.start):
        whole.setdefault(piece.doc_id, []).append(piece)
    for doc_id, text, _ in rows:
        copies = 2 if doc_id == 1 else 1
        ids = [i for p in whole[doc_id] for i in p.ids]
        assert sorted(ids) == sorted(encode(vocabulary, text) * copies)
        if copies == 1:
            assert ids == encode(vocabulary, text)
            assert all(p.length == 64 for p in whole[doc_id][1:])


def test_no_documents(spark, vocabulary):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(packing.cut_documents(none, vocabulary)).isEmpty()


def test_lengths_out_of_range_are_refused(spark):
    with pytest.raises(ValueError, match="length 9"):
        packing.pack(spark.createDataFrame([(9,)], "length long"), capacity=8)


def test_parts_of_a_text_have_its_tokens(vocabulary):
    text = "It's 3.5  degrees,\n\n and   we've  é words <|endoftext|> here'll be \t more. " * 40
    cut = packing.parts(text, 50)
    assert "".join(cut) == text and len(cut) > 20
    assert [i for part in cut for i in encode(vocabulary, part)[:-1]] == encode(vocabulary, text)[:-1]
    assert packing.parts("x" * 1000, 50) == ["x" * 1000]


@pytest.mark.parametrize("seed", range(5))
def test_plans_use_every_length_as_often_as_it_occurs(seed):
    random = np.random.default_rng(seed)
    lengths = np.minimum(random.lognormal(4 + seed / 3, 1, 5000).astype(int) + 1, 256)
    histogram = np.bincount(lengths, minlength=257)
    plan = packing.plan_sequences(histogram)
    used = np.zeros(257, int)
    for sequence, count in plan:
        assert 0 < sum(sequence) <= 256 and count > 0
        np.add.at(used, sequence, count)
    assert (used == histogram).all()
    # No packing can do with less than the tokens need, or one for each long piece.
    least = max(-(-int(lengths.sum()) // 256), int((lengths > 128).sum()))
    assert sum(count for _, count in plan) <= 1.02 * least + 1


def test_plan_of_nothing():
    assert packing.plan_sequences(np.zeros(17, np.int64)) == []
