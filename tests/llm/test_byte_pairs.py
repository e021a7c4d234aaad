"""Encoding cut at forced boundaries equals encoding whole texts in one library call."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Row
from tokenizers import Tokenizer

from hypemeter.llm.byte_pairs import BytePairs, encode_texts
from hypemeter.llm.words import read_definition, starts

TEXTS = [
    None, "", "  \n", "Thing's İstanbul, 3.14,, DON'T.. !!'s", "<|endoftext|>kept <|ENDOFTEXT|> a<|startoftext|>",
    "É. é́, ß\x1cq\x85w H̱ ẖ", "\x00 a\x00b", "ΣΑΣ 🙂👨‍👩‍👧 日本語 한국어", "same words, same words.", "same words, same words.",
    "a b   c", "x" * 5_000, "long " * 30_000,
]


@pytest.fixture(scope="module")
def plain():
    return Tokenizer.from_str(read_definition(None))


def assert_equal(pairs: BytePairs, plain: Tokenizer, texts: list[str | None]) -> None:
    column = pa.array(texts, pa.string())
    ids, counts = pairs.encode(column)
    assert np.array_equal(counts, pairs.count(column))
    cuts, decoded = starts(counts), pairs.decode(ids, counts).to_pylist()
    for i, text in enumerate(texts):
        whole = plain.encode(text or "", add_special_tokens=False).ids
        assert ids[cuts[i] : cuts[i + 1]].tolist() == whole, text
        assert decoded[i] == plain.decode(whole, skip_special_tokens=False)


@pytest.mark.parametrize("keep", [5, 250_000])
def test_odd_texts(plain, keep):
    pairs = BytePairs(read_definition(None), keep=keep)
    assert_equal(pairs, plain, TEXTS)
    assert_equal(pairs, plain, TEXTS[::-1])


def test_every_letter_before_punctuation_and_random_texts(plain):
    pairs = BytePairs(read_definition(None))
    letters = [chr(c) for c in range(0x3000) if chr(c).isalpha()]
    assert_equal(pairs, plain, [f"{c}, x{c}. {c}'s" for c in letters])
    rng = random.Random(5)
    marks = [*" \n.,'!0", *map(chr, (0x300, 0x301, 0x331, 0xA0, 0x2003, 0x200D))]
    drawn = [chr(rng.choice([rng.randrange(33, 0x250), rng.randrange(0x250, 0xD7FF)])) for _ in range(2_000)] + marks * 30
    assert_equal(pairs, plain, ["".join(rng.choices(drawn, k=rng.randrange(50))) for _ in range(2_000)])


def test_cuts_inside_words():
    pairs = BytePairs(read_definition(None))
    codes = np.frombuffer("qzxjv".encode("utf-32-le"), "<u4")
    assert not pairs.joined[codes[:-1], codes[1:]].all()


def test_table_with_clashing_columns_and_repeats(spark, plain):
    rows = [Row(doc_id=i % 4, text=t, ids="old", codes=None) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, codes int")
    found = encode_texts(docs, decode=True)
    assert found.columns == ["doc_id", "text", "codes", "ids", "decoded"]
    wanted = sorted((t or "", plain.encode(t or "", add_special_tokens=False).ids) for t in TEXTS)
    assert sorted((r.text or "", r.ids) for r in found.collect()) == wanted
    assert encode_texts(docs.limit(0)).count() == 0
