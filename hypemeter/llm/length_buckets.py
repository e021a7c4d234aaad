"""Padded training batches from length buckets with the least padding.

The lengths of all documents are counted on a grid of seven significant
binary digits, so the histogram has a few thousand cells at any corpus size.
Dynamic programming over it picks the bucket boundaries that add the fewest
padding tokens in total.  Inside a bucket, documents fill batches of equal
padded length up to a token budget.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hypemeter.llm.byte_pairs import byte_pairs
from hypemeter.llm.words import read_definition, slices

BUCKETS = 16
BATCH_TOKENS = 65_536
ROWS_PER_SLICE = 50_000
SLICE_BYTES = 4 << 20


def count_tokens(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """``docs`` with ``n_tokens``, the token ids of its ``text`` and a closing one."""
    definition = read_definition(tokenizer_file)

    @F.arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        column = pa.RecordBatch.from_arrays([texts.cast(pa.string())], names=["text"])
        tokenizer = byte_pairs(definition)
        counts = [tokenizer.count(part.column(0)) + 1 for part in slices(iter([column]), "text", SLICE_BYTES)]
        return pa.array(np.concatenate(counts or [np.empty(0, dtype=np.int64)]))

    return docs.withColumn("n_tokens", tokens(F.col("text").cast("string")))


def best_boundaries(largest: np.ndarray, rows: np.ndarray, tokens: np.ndarray, buckets: int) -> list[int]:
    """Upper ends of at most ``buckets`` buckets that together add the least padding.

    ``largest``, ``rows`` and ``tokens`` describe the cells of a histogram in
    ascending order of length: greatest length, documents and summed length.
    """
    cells = len(largest)
    n, total = np.concatenate([[0], np.cumsum(rows)]), np.concatenate([[0], np.cumsum(tokens)])
    # padding of a bucket that holds cells i..j
    first, last = np.arange(cells)[:, None], np.arange(cells)[None, :]
    padding = largest[last] * (n[last + 1] - n[first]) - (total[last + 1] - total[first])
    padding = np.where(first <= last, padding.astype(float), np.inf)
    best, choice = padding[0].copy(), [np.zeros(cells, dtype=int)]
    for _ in range(min(buckets, cells) - 1):
        through = padding.copy()
        through[1:] += best[:-1, None]
        choice.append(through.argmin(axis=0))
        best = through.min(axis=0)
    ends, at = [], cells - 1
    for start in reversed(choice):
        ends.append(int(largest[at]))
        at = start[at] - 1
        if at < 0:
            break
    return ends[::-1]


def length_histogram(docs: DataFrame) -> DataFrame:
    """(cell, largest, rows, tokens) of the lengths in ``n_tokens``."""
    step = F.expr("shiftleft(1L, greatest(0, length(bin(n_tokens)) - 7))")
    return (
        docs.groupBy((F.ceil(F.col("n_tokens") / step) * step).alias("cell"))
        .agg(F.max("n_tokens").alias("largest"), F.count(F.lit(1)).alias("rows"), F.sum("n_tokens").alias("tokens"))
        .orderBy("cell")
    )


def pack_batches(docs: DataFrame, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """``docs`` (doc_id, n_tokens and any others) with ``padded_tokens`` and ``batch``.

    Documents with equal ``padded_tokens`` and ``batch`` form one batch of at
    most ``batch_tokens`` tokens, padding included; a longer document is a
    batch of its own.  Every row, repeated ones too, is in exactly one batch;
    a null length counts as 0.
    """
    spark = docs.sparkSession
    docs = docs.drop("padded_tokens", "batch").withColumn("n_tokens", F.coalesce("n_tokens", F.lit(0)).cast("long"))
    cells = length_histogram(docs).toPandas()  # a few thousand rows at most
    if cells.empty:
        return docs.withColumn("padded_tokens", F.lit(0).cast("long")).withColumn("batch", F.lit(0).cast("long"))
    largest, rows, tokens = (cells[c].to_numpy(dtype=np.int64) for c in ("largest", "rows", "tokens"))
    ends = best_boundaries(largest, rows, tokens, buckets)
    held = np.add.reduceat(rows, np.searchsorted(largest, [-1, *ends[:-1]], side="right"))
    table = [(e, int(-(-n // ROWS_PER_SLICE)), max(1, batch_tokens // max(1, e))) for e, n in zip(ends, held, strict=True)]
    layout = F.broadcast(spark.createDataFrame(table, "padded_tokens long, slices long, room long"))
    fitting = F.filter(F.array(*map(F.lit, ends)), lambda end: end >= F.col("n_tokens"))
    # numbering runs in slices of bounded size, which continue one another
    sliced = (
        docs.select(
            F.struct("*").alias("row"), "doc_id", "n_tokens", F.element_at(fitting, 1).cast("long").alias("padded_tokens")
        )
        .join(layout, "padded_tokens")
        .withColumn("slice", F.pmod(F.xxhash64("doc_id", "n_tokens"), "slices"))
    )
    sizes = sliced.groupBy("padded_tokens", "slice").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("padded_tokens").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("padded_tokens", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("padded_tokens", "slice").orderBy("doc_id", "n_tokens")
    place = F.col("before") + F.row_number().over(within) - 1
    return (
        sliced.join(offsets, ["padded_tokens", "slice"])
        .withColumn("batch", F.floor(place / F.col("room")).cast("long"))
        .select("row.*", "padded_tokens", "batch")
    )
