"""Packed token ids against plain lists and against whole-text tokenization."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from hypemeter.llm import token_files
from hypemeter.llm.words import read_definition, starts
from hypemeter.plans.scratch import scratch_path

ODD_TEXTS = [
    None, "", "  \n", "Thing's İstanbul, 3.14,, don't.. x", "<|endoftext|> kept <|ENDOFTEXT|>",
    "É. é́, ß\x1cq\x85w", "same words, same words.", "same words, same words.", "long " * 30_000,
]


@pytest.mark.parametrize("limit", [2, 300, 49_408, 2**31, 2**63])
def test_pack_round_trip(limit):
    rng = np.random.default_rng(3)
    counts = np.array([1, 0, 5, 1024, 1025, 4000, 0])
    ids = rng.integers(0, limit, counts.sum(), dtype=np.uint64)
    ids[::50] = 2**64 - 1
    words, per_run, blocks, per_run_blocks = token_files.pack(ids, counts)
    assert per_run.sum() == len(words)
    base = np.repeat(starts(per_run)[:-1], per_run_blocks)
    assert np.array_equal(token_files.unpack(words, blocks + base), ids)


def test_files_read_back(spark):
    rows = [(i * 7 % 11, text, "x") for i, text in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(3)
    path = scratch_path(spark, "tokens")
    token_files.write_token_files(docs, path)
    found = token_files.token_checksums(token_files.read_token_files(spark, path)).collect()
    plain = Tokenizer.from_str(read_definition(None))
    start = 0
    by_id = {r.doc_id: r for r in found}
    assert len(found) == len(rows)
    for doc_id, text, _ in sorted(rows):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        row = by_id[doc_id]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        start += len(ids)


def test_empty_table(spark):
    path = scratch_path(spark, "tokens")
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), path)
    assert token_files.token_checksums(token_files.read_token_files(spark, path)).count() == 0
