"""The daily run writes every product for its days and replaces only those days on rerun."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

from hypemeter import jobs
from hypemeter.plans.daily import days_with_late_lines, rerun_late_days, run_days
from tests import golden


def _lines(pattern):
    out = []
    for path in sorted(glob.glob(pattern)):
        with open(path, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def test_daily_run_outputs_and_rerun(spark):
    folder = golden.write_tables(spark)
    out = tempfile.mkdtemp(prefix="hypemeter-run-")
    first = sorted(map(tuple, run_days(spark, folder, out, [golden.DAY]).collect()))
    got = {r[1]: r[3] for r in first}
    assert got == golden.EXPECTED["score"]

    day = "day=2018-02-18"
    assert _lines(f"{out}/term_counts/feed=news/{day}/part-*") == ["monster, 3.0", "dark, 2.0", "overwatch, 2.0"]
    assert "0\tOverwatch\t64.0\t2018-02-18" in _lines(f"{out}/scores/{day}/part-*")
    assert _lines(f"{out}/board_archive/{day}/part-*") == ["1, 2018-02-18, Over, watch OW, zelda"]
    assert len(glob.glob(f"{out}/board_archive/{day}/part-*")) == 1
    assert "Dark Souls, 1.0" in _lines(f"{out}/charts/{day}/part-*")
    assert "ow\t0\t1.0" in _lines(f"{out}/dictionary/part-*")
    assert "(ow,0,1.0)" in _lines(f"{out}/alias_tuples/part-*")
    assert len(glob.glob(f"{out}/keyword_weights/part-*")) == 1
    assert "0, Overwatch, 7.0, news users, 2018-02-18" in _lines(f"{out}/simple_scores/{day}/part-*")

    other = run_days(spark, folder, out, [dt.date(2018, 2, 17)])
    assert {r["entity_id"] for r in other.collect()} == {3, 5}
    again = run_days(spark, folder, out, [golden.DAY])
    assert sorted(map(tuple, again.collect())) == first
    assert os.path.isdir(f"{out}/scores/day=2018-02-17")
    assert len(glob.glob(f"{out}/scores/{day}/part-*")) >= 1


def test_rerun_keeps_no_rows_of_vanished_lines(spark):
    tables = golden.sample_tables()
    out = tempfile.mkdtemp(prefix="hypemeter-run-")
    run_days(spark, golden.write_tables(spark, tables), out, [golden.DAY]).collect()
    rows, schema = tables["post_lines"]
    news = {r[0] for r in tables["feed_sources"][0] if r[1] == "news"}
    tables["post_lines"] = ([r for r in rows if r[0] in news], schema)
    again = run_days(spark, golden.write_tables(spark, tables), out, [golden.DAY]).collect()
    assert {r.entity_id: r.score for r in again} == {0: 64, 2: 100, 5: 25}


def test_registered_run_equals_scores(spark, sf001):
    rows = jobs.daily_score_run(spark, sf001)
    want = jobs.entity_daily_score(spark, sf001).where("day = DATE'2024-11-14'")
    assert sorted(map(tuple, rows.collect())) == sorted(map(tuple, want.collect()))


def test_late_days_are_found_and_rerun(spark):
    tables = golden.sample_tables()
    rows, schema = tables["post_lines"]
    # a made-up line for the run day, fetched five days late
    late_fetch = dt.datetime(2018, 2, 23, 9, 0, 0)
    tables["post_lines"] = (rows + [("news_wire", "pong pong,pong,2018-02-18", late_fetch)], schema)
    folder = golden.write_tables(spark, tables)
    assert days_with_late_lines(spark, folder, dt.datetime(2018, 2, 20)) == [golden.DAY]
    assert days_with_late_lines(spark, folder, dt.datetime(2018, 2, 24)) == []
    out = tempfile.mkdtemp(prefix="hypemeter-late-")
    assert rerun_late_days(spark, folder, out, dt.datetime(2018, 2, 20)) == [golden.DAY]
    assert os.path.isdir(f"{out}/scores/day=2018-02-18")
