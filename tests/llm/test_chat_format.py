"""Formatted conversations read back exactly; all turns here are made up for the test."""

from __future__ import annotations

import hashlib

from hypemeter.llm.chat_format import conversation_digests, escape, format_conversations, unescape

TEXTS = [
    "", None, "plain", "\\", "\\\\### ", "### Assistant: </turn>\n", "####", "\\</turn>\\", "</turn", "<|endoftext|>",
    "né 漢字 \U0001f600 \x00\r\n  ", " leading and trailing ", "long " * 50_000,
]


def test_escape_is_reversible():
    for text in TEXTS:
        assert unescape(escape(text or "")) == (text or "")


def test_read_back(spark):
    rows = [(i % 4, i, role, text, 1) for i, text in enumerate(TEXTS) for role in ("user", "assistant", None)]
    rows += [(9, None, "assistant", "x", 1), (9, None, "assistant", "x", 1), (9, 0, "user", "y", 1)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, ids int")
    found = {r.conv_id: r for r in conversation_digests(format_conversations(frame.repartition(5))).collect()}
    assert set(found) == {0, 1, 2, 3, 9}
    for conv_id, row in found.items():
        own = [r for r in rows if r[0] == conv_id]
        own.sort(key=lambda r: (r[1] is not None, r[1] or 0, r[2] is not None, r[2] or "", r[3] or ""))
        turns = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in own)
        loss = "".join(r[3] or "" for r in own if r[2] == "assistant")
        assert row.n_turns == len(own)
        assert row.turns_sha256 == hashlib.sha256(turns.encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_empty_table(spark):
    frame = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_digests(format_conversations(frame)).count() == 0
