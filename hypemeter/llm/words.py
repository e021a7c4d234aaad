"""Whole Arrow columns of text as numbered words.

Texts repeat their words, so costly per-word work (tokenizing, hashing,
kernel scores) runs once per distinct word of a slice of texts and is then
spread to the occurrences with array indexing.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 16 << 20


class Words(NamedTuple):
    """``counts``: words per text; ``codes``: the word number of each occurrence, text
    after text; ``distinct``: the words by number."""

    counts: np.ndarray
    codes: np.ndarray
    distinct: pa.Array


def slices(
    batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that one slice holds about ``size`` bytes of ``column``.

    A single longer text stays whole in a slice of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(lengths.to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def split_words(texts: pa.Array, lower: bool = True) -> Words:
    """Split at ASCII white space, with A-Z lower-cased first if asked for; a null text has no words."""
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    words = lists.flatten()
    rows = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    kept = pc.greater(pc.binary_length(words), 0)
    encoded = words.filter(kept).dictionary_encode()
    counts = np.bincount(rows[kept.to_numpy(zero_copy_only=False)], minlength=len(texts))
    return Words(counts, encoded.indices.to_numpy(zero_copy_only=False), encoded.dictionary)


def starts(counts: np.ndarray) -> np.ndarray:
    """Offsets of runs with the given lengths, with the total at the end."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def lists_of(values: pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Consecutive runs of ``values`` as lists of the given lengths."""
    return pa.ListArray.from_arrays(pa.array(starts(counts), pa.int32()), values)


def row_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values``; an empty run sums to 0."""
    out = np.zeros((len(counts), *values.shape[1:]), dtype=np.float64)
    full = counts > 0
    if full.any():
        out[full] = np.add.reduceat(values, starts(counts)[:-1][full], axis=0)
    return out


def ragged_take(values: np.ndarray, offsets: np.ndarray, picks: np.ndarray) -> np.ndarray:
    """The concatenated runs ``values[offsets[p]:offsets[p + 1]]`` for each p in ``picks``."""
    lengths = np.diff(offsets)[picks]
    shift = np.repeat(offsets[:-1][picks] - starts(lengths)[:-1], lengths)
    return values[np.arange(len(shift)) + shift]


def read_definition(path: str | None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file's text: ``path``, or the file ``name`` in the folder TOKENIZER_DIR names."""
    import os

    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
