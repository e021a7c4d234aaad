"""Token ids of a corpus in word-aligned binary form, and back.

Ids are packed by Simple-8b: the top 4 bits of each 64-bit word select how
many ids it holds and how many bits each takes.  Selector 15 is an escape:
the next word holds one id of up to 64 bits as it is.  A document's ids are
cut into blocks of 1,024; the offset of every block's first word is kept, so
all blocks of many documents are packed, or decoded, side by side.

A token folder is a Parquet table with one row per document, in ascending
order of ``doc_id`` over the files: ``shard`` (the sorted part it lies in),
``shard_start`` (ids before it in that part), ``n_tokens``, ``words`` (the
packed words, little-endian) and ``blocks`` (first word of each block, as
little-endian 32-bit numbers).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hypemeter.llm.byte_pairs import byte_pairs
from hypemeter.llm.words import ragged_take, read_definition, slices, starts

BLOCK = 1024
ESCAPE = 15
# ids per word and bits per id, by selector
SELECTOR_IDS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_BITS = 60 // SELECTOR_IDS
END_ID = 1
SLICE_BYTES = 6 << 20

TOKEN_SCHEMA = "doc_id long, n_tokens long, words binary, blocks binary, shard_start long"


def pack(ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pack runs of ids (``counts`` ids each) as (words, words per run, block offsets, blocks per run).

    Every block takes its next word in the same step, so the number of steps
    is that of the longest block, not that of all ids.
    """
    ids = ids.astype(np.uint64)
    blocks_per_run = -(-counts // BLOCK)
    run_start = starts(counts)[:-1]
    block_no = np.arange(blocks_per_run.sum()) - np.repeat(starts(blocks_per_run)[:-1], blocks_per_run)
    begin = np.repeat(run_start, blocks_per_run) + block_no * BLOCK
    end = np.minimum(begin + BLOCK, np.repeat(run_start + counts, blocks_per_run))
    # the selector of a word that starts at each id: the first whose ids all fit
    selector = np.full(len(ids), ESCAPE, dtype=np.int8)
    # the greatest of the next ``reach`` ids; no step more than doubles the reach
    widest, reach = ids.copy(), 1
    for s in range(len(SELECTOR_IDS) - 1, -1, -1):  # more and more ids a word; the last that fits stays
        further = int(SELECTOR_IDS[s]) - reach
        if 0 < further < len(ids):
            widest[:-further] = np.maximum(widest[:-further], widest[further:])
        reach += further
        selector[widest < np.uint64(1) << np.uint64(SELECTOR_BITS[s])] = s
    made, owner, order = [], [], []
    position, active, step = begin.copy(), np.flatnonzero(begin < end), 0
    while len(active):
        at, stop = position[active], end[active]
        chosen = selector[at].astype(np.int64)
        # a word may not reach into the next block: take the widest count that is left
        left = stop - at
        for s in range(len(SELECTOR_IDS)):
            over = (chosen == s) & (SELECTOR_IDS[s] > left)
            chosen[over] = s + 1
        taken = np.where(chosen == ESCAPE, 1, SELECTOR_IDS[np.minimum(chosen, 13)])
        word = chosen.astype(np.uint64) << np.uint64(60)
        for s in np.unique(chosen[chosen != ESCAPE]).tolist():
            mine = np.flatnonzero(chosen == s)
            for k in range(int(SELECTOR_IDS[s])):
                word[mine] |= ids[at[mine] + k] << np.uint64(k * int(SELECTOR_BITS[s]))
        made.append(word)
        owner.append(active)
        order.append(np.full(len(active), 2 * step))
        raw = chosen == ESCAPE
        if raw.any():
            made.append(ids[at[raw]])
            owner.append(active[raw])
            order.append(np.full(raw.sum(), 2 * step + 1))
        position[active] += taken
        active = active[position[active] < end[active]]
        step += 1
    if not made:
        return np.empty(0, np.uint64), np.zeros(len(counts), np.int64), np.empty(0, np.int64), blocks_per_run
    owners = np.concatenate(owner)
    sequence = np.lexsort((np.concatenate(order), owners))
    words_per_block = np.bincount(owners, minlength=len(begin))
    words_per_run = np.zeros(len(counts), dtype=np.int64)
    np.add.at(words_per_run, np.repeat(np.arange(len(counts)), blocks_per_run), words_per_block)
    run_base = np.repeat(starts(words_per_run)[:-1], blocks_per_run)
    offsets = starts(words_per_block)[:-1] - run_base
    return np.concatenate(made)[sequence], words_per_run, offsets, blocks_per_run


def unpack(words: np.ndarray, block_starts: np.ndarray) -> np.ndarray:
    """The ids of packed words, whose blocks start at the given words.

    Escapes are found by walking all blocks together; all words of one
    selector are then decoded at once.
    """
    if not len(words):
        return np.empty(0, dtype=np.uint64)
    selector = (words >> np.uint64(60)).astype(np.int64)
    raw = np.zeros(len(words), dtype=bool)
    if (selector == ESCAPE).any():
        ends = np.append(block_starts[1:], len(words))
        at, ends = block_starts[block_starts < ends], ends[block_starts < ends]
        while len(at):
            escaped = selector[at] == ESCAPE
            raw[at[escaped] + 1] = True
            at = at + 1 + escaped
            at, ends = at[at < ends], ends[at < ends]
    marker = (selector == ESCAPE) & ~raw
    held = np.where(raw, 1, np.where(marker, 0, SELECTOR_IDS[np.minimum(selector, 13)]))
    out = np.empty(held.sum(), dtype=np.uint64)
    first = starts(held)[:-1]
    out[first[raw]] = words[raw]
    for s in np.unique(selector[~raw & ~marker]).tolist():
        mine = np.flatnonzero((selector == s) & ~raw)
        bits = int(SELECTOR_BITS[s])
        mask = np.uint64((1 << bits) - 1)
        for k in range(int(SELECTOR_IDS[s])):
            out[first[mine] + k] = (words[mine] >> np.uint64(k * bits)) & mask
    return out


def _binary(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Runs of a numeric array as one binary value each."""
    offsets = (starts(counts) * values.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(counts), buffers).cast(pa.binary())


def encode_documents(docs: DataFrame, definition: str, end_id: int = END_ID) -> DataFrame:
    """Each document's packed token ids, closed by ``end_id`` (``TOKEN_SCHEMA``).

    ``shard_start`` counts the ids before it in its partition.  A null or
    empty text holds the end id alone.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, done = byte_pairs(definition), 0
        for part in slices(batches, "text", SLICE_BYTES):
            ids, counts = tokenizer.encode(part.column("text"))
            full = np.full(len(ids) + len(counts), end_id, dtype=np.uint64)
            inside = np.ones(len(full), dtype=bool)
            inside[np.cumsum(counts + 1) - 1] = False
            full[inside] = ids
            words, per_doc, blocks, blocks_per_doc = pack(full, counts + 1)
            before = done + starts(counts + 1)
            done = int(before[-1])
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(counts + 1),
                    _binary(words.astype("<u8"), per_doc),
                    _binary(blocks.astype("<u4"), blocks_per_doc),
                    pa.array(before[:-1]),
                ],
                names=["doc_id", "n_tokens", "words", "blocks", "shard_start"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, TOKEN_SCHEMA
    )


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str | None = None) -> None:
    """Encode ``docs`` (doc_id, text; other columns are ignored) into a new token folder ``path``.

    Texts are sorted before they are encoded: the sort runs its input twice,
    once to sample it, and so only reads twice.  Repeated documents stay
    repeated, next to each other.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    coded = encode_documents(ordered, read_definition(tokenizer_file))
    coded.withColumn("shard", F.spark_partition_id()).write.parquet(path)


def read_token_files(spark, path: str) -> DataFrame:
    """A token folder's rows with ``start``, the ids of all documents before each one."""
    rows = spark.read.parquet(path)
    shards = rows.groupBy("shard").agg(F.sum("n_tokens").alias("shard_tokens"))
    # one row per sorted part of the corpus
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = shards.select("shard", F.coalesce(F.sum("shard_tokens").over(before), F.lit(0)).alias("base"))
    return rows.join(F.broadcast(bases), "shard").select(
        "doc_id", (F.col("base") + F.col("shard_start")).alias("start"), "n_tokens", "words", "blocks"
    )


def decode_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """(ids of all documents of a batch one after another, number of ids of each)."""
    words = [np.frombuffer(x.as_py(), dtype="<u8") for x in batch.column("words")]
    blocks = [np.frombuffer(x.as_py(), dtype="<u4") for x in batch.column("blocks")]
    if not words:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    base = np.repeat(starts(np.array([len(w) for w in words]))[:-1], [len(b) for b in blocks])
    ids = unpack(np.concatenate(words), np.concatenate(blocks).astype(np.int64) + base)
    return ids, batch.column("n_tokens").to_numpy()


def token_checksums(tokens: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) decoded from a read token folder.

    The checksum covers the ids as little-endian unsigned 32-bit numbers.
    """

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "words"):
            ids, counts = decode_batch(part)
            data, ends = ids.astype("<u4").tobytes(), 4 * starts(counts)
            sums = [zlib.crc32(data[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(sums, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return tokens.mapInArrow(check, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_ids(batch: pa.RecordBatch) -> list[list[int]]:
    """Each document's ids, as lists."""
    ids, counts = decode_batch(batch)
    offsets = starts(counts)
    return [ragged_take(ids, offsets, np.array([i])).tolist() for i in range(len(counts))]
