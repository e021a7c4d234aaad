"""Raw text files: line ids in file order across files and splits, and per-day reads."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from hypemeter.sources.catalog import alias_table
from hypemeter.sources.tables import assign_line_ids, read_day_partitions, read_text_lines


def test_line_ids_follow_file_order(spark):
    folder = tempfile.mkdtemp(prefix="hypemeter-text-")
    # made-up alias lines spread over three files, read with small splits
    expected = []
    for f in range(3):
        lines = [f"Name {f}-{i}, alias{f}x{i}" for i in range(700)]
        expected.extend(lines)
        with open(os.path.join(folder, f"part-{f}.txt"), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        numbered = assign_line_ids(read_text_lines(spark, os.path.join(folder, "*.txt")))
        got = {r["line_no"]: r["line"] for r in numbered.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == dict(enumerate(expected))
    aliases = alias_table(numbered.select("line_no", "line"))
    assert aliases.where("term = 'alias1x5'").first()["entity_id"] == 705


def test_read_day_partitions(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="hypemeter-days-"), "scores")
    rows = [(dt.date(2024, 1, d), d * 1.0) for d in (1, 2, 3)]
    spark.createDataFrame(rows, "day date, score double").write.partitionBy("day").parquet(root)
    got = read_day_partitions(spark, root, [dt.date(2024, 1, 2)]).collect()
    assert [(r["day"], r["score"]) for r in got] == [(dt.date(2024, 1, 2), 2.0)]
