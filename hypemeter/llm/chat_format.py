"""Conversations as token ids with a loss mask, assembled segment by segment.

Every role and text is encoded on its own, and reserved ids beyond the
vocabulary are spliced in between, so no text can produce a control token.
In the readable form these ids stand for the control strings of ``MARKS``;
where a text contains such a string, a backslash is put before it (and before
every backslash), which reading back undoes.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypemeter.llm.words import read_definition, slices

# readable form of the ids that follow the vocabulary: start of a turn, end of its role, end of the turn
MARKS = ("### ", ": ", " </turn>\n")
CONTROL = re.compile(r"\\|###|</turn>")
ESCAPED = re.compile(r"\\(\\|###|</turn>)")
# the tokenizer's results take some 60 times the size of their text until their ids are copied
SLICE_BYTES = 1 << 19

FORMATTED = "conv_id long, ids array<int>, loss_mask array<boolean>"


def escape(text: str) -> str:
    """``text`` with a backslash before each control string and backslash."""
    return CONTROL.sub(lambda found: "\\" + found[0], text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return ESCAPED.sub(r"\1", text)


_LOADED: dict = {}


def _tokenizer(definition: str):
    from tokenizers import Tokenizer

    if definition not in _LOADED:
        _LOADED.clear()
        _LOADED[definition] = Tokenizer.from_str(definition)
        _LOADED[definition].encode_special_tokens = True
    return _LOADED[definition]


def format_conversations(
    conversations: DataFrame, tokenizer_file: str | None = None, learned_role: str = "assistant"
) -> DataFrame:
    """(conv_id, ids, loss_mask) from rows of (conv_id, turn, role, text).

    Turns follow in order of ``turn``, then role and text, a null turn first;
    repeated rows stay repeated turns.  A null role or text is an empty one.
    The mask covers the texts of ``learned_role`` and the end mark after
    each.  Other columns are ignored.
    """
    definition = read_definition(tokenizer_file, "byte_bpe_50k.json")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)
        start, middle, end = range(tokenizer.get_vocab_size(), tokenizer.get_vocab_size() + 3)
        for batch in slices(batches, "text", SLICE_BYTES):
            roles, texts = ([escape(x or "") for x in batch.column(c).to_pylist()] for c in ("role", "text"))
            known = {r: tokenizer.encode(r, add_special_tokens=False).ids for r in set(roles)}
            ids, begins = [], []
            for role, text in zip(roles, tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
                head = [start, *known[role], middle]
                ids.append([*head, *text.ids, end])
                begins.append(len(head))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(ids, pa.list_(pa.int32())), pa.array(begins, pa.int32())],
                names=[*batch.schema.names, "ids", "text_from"],
            )

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masks, joined = [], []
            for turns in batch.column("turns"):
                turns = turns.as_py()
                ids = np.concatenate([np.array(t["ids"], dtype=np.int32) for t in turns])
                ends = np.cumsum([len(t["ids"]) for t in turns])
                # +1 where a learned text begins and -1 behind its end mark: the running sum is the mask
                change = np.zeros(len(ids) + 1, dtype=np.int8)
                for turn, stop in zip(turns, ends.tolist(), strict=True):
                    if turn["role"] == learned_role:
                        change[stop - len(turn["ids"]) + turn["text_from"]] += 1
                        change[stop] -= 1
                joined.append(ids)
                masks.append(np.cumsum(change[:-1]).astype(bool))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("conv_id"),
                    pa.array(joined, pa.list_(pa.int32())),
                    pa.array(masks, pa.list_(pa.bool_())),
                ],
                names=["conv_id", "ids", "loss_mask"],
            )

    rows = conversations.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), *(F.col(c).cast("string") for c in ("role", "text"))
    )
    turns = rows.mapInArrow(
        encode, "conv_id long, turn long, role string, text string, ids array<int>, text_from int"
    )
    return (
        turns.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", "ids", "text_from"))).alias("turns"))
        .select("conv_id", F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.ids.alias("ids"), t.text_from.alias("text_from"))).alias("turns"))
        .mapInArrow(join, FORMATTED)
    )


def read_turns(ids: np.ndarray, tokenizer) -> list[tuple[str, str]]:
    """(role, text) of every turn of formatted ids, still escaped."""
    size = tokenizer.get_vocab_size()
    marks = [np.flatnonzero(ids == size + k).tolist() for k in range(3)]
    parts = [ids[x + 1 : y] for a, b, c in zip(*marks, strict=True) for x, y in ((a, b), (b, c))]
    texts = tokenizer.decode_batch([p.tolist() for p in parts], skip_special_tokens=False)
    return list(zip(texts[::2], texts[1::2], strict=True))


def conversation_digests(formatted: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """What formatted conversations hold, read back from their ids and masks.

    ``turns_sha256`` covers role, newline, text, newline of each turn;
    ``loss_sha256`` and ``loss_chars`` the texts under the loss mask;
    ``formatted_chars`` the readable form.
    """
    definition = read_definition(tokenizer_file, "byte_bpe_50k.json")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)
        size = tokenizer.get_vocab_size()
        for batch in batches:
            rows = []
            for conv_id, ids, mask in zip(*(batch.column(c) for c in ("conv_id", "ids", "loss_mask")), strict=True):
                ids = ids.values.to_numpy()
                learned = ids[mask.values.to_numpy(zero_copy_only=False)]
                turns = read_turns(ids, tokenizer)
                whole = hashlib.sha256()
                for role, text in turns:
                    whole.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                # each learned text ends with a reserved id
                pieces = np.split(learned, np.flatnonzero(learned >= size) + 1)
                loss = "".join(
                    unescape(x)
                    for x in tokenizer.decode_batch([p[p < size].tolist() for p in pieces], skip_special_tokens=False)
                )
                length = sum(len(r) + len(t) for r, t in turns) + len(turns) * len("".join(MARKS))
                rows.append(
                    (conv_id.as_py(), len(turns), whole.hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest(), length)
                )
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], schema=schema)

    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    schema = pa.schema(list(zip(names, kinds, strict=True)))
    return formatted.mapInArrow(
        digest,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
