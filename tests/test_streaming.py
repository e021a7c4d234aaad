"""Streaming counts and scores equal the batch results on the lines within the lateness bound,
and a stream stopped midway resumes from its checkpoint without losing or repeating lines."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from hypemeter import jobs
from hypemeter.model import AttentionModel
from hypemeter.operators.reports import fetched_before_deadline
from hypemeter.operators.scoring import daily_score, chart_score, dictionary_hits, mention_score
from hypemeter.operators.terms import feed_term_counts, merged_term_counts
from hypemeter.operators.tokens import tokenize
from hypemeter.sources.tables import Tables
from hypemeter.streaming.daily import DailyStreamState, run_stream
from tests import golden

D1 = dt.date(2018, 2, 18)
D2 = dt.date(2018, 2, 19)


def _ts(day, hours):
    return dt.datetime.combine(day, dt.time()) + dt.timedelta(hours=hours)


def _tables():
    """The golden sample spread over two days with on-time, late and unfetched lines
    (all made up for the test)."""
    tables = golden.sample_tables()
    post_rows = [
        ("news_wire", "overwatch overwatch,monster,2018-02-18", _ts(D1, 5)),
        ("news_wire", "overwatch ow,ow,2018-02-19", _ts(D2, 1)),
        ("news_portal", "dark dark§§souls§§2018-02-18", _ts(D1, 70)),
        ("news_portal", "dark dark§§souls§§2018-02-18", _ts(D1, 72)),
        ("forum_desktop_board", "link link§§hyrule§§2018-02-19", _ts(D2, 30)),
        ("forum_desktop_board", "tetris tetris§§x§§2018-02-19", None),
        ("forum_desktop_board", "zelda zelda§§x§§2018-02-19", _ts(D2, 80)),
    ]
    board_rows = [("1,2018-02-18,pong,pong ow", _ts(D1, 2)), ("2,2018-02-19,pong,pong", _ts(D2, 90))]
    chart_rows = [
        ("portal_top10", "2018-02-18,1,Overwatch", _ts(D1, 1)),
        ("portal_top10", "2018-02-19,2,Pong", _ts(D2, 3)),
        ("portal_top10", "2018-02-19,1,Zelda", _ts(D2, 75)),
    ]
    tables["post_lines"] = (post_rows, tables["post_lines"][1])
    tables["board_lines"] = (board_rows, tables["board_lines"][1])
    tables["chart_lines"] = (chart_rows, tables["chart_lines"][1])
    return tables


def _write_in_fetch_order(spark, tables, chunks, folder=None, only=None):
    """Write each streamed table as ``chunks`` files appended in fetch order (only the
    chunk numbers in ``only`` when given) and the other tables whole."""
    folder = folder or tempfile.mkdtemp(prefix="hypemeter-stream-")
    for name, (rows, schema) in tables.items():
        path = os.path.join(folder, f"{name}.parquet")
        if name not in ("post_lines", "board_lines", "chart_lines"):
            if not os.path.exists(path):
                spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
            continue
        ordered = sorted(rows, key=lambda r: (r[-1] is None, r[-1] or dt.datetime.min))
        for i in range(chunks):
            if only is not None and i not in only:
                continue
            part = ordered[i * len(ordered) // chunks:(i + 1) * len(ordered) // chunks]
            spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(path)
    return folder


def _batch_reference(spark, folder):
    m = AttentionModel.from_folder(spark, folder)
    in_time = F.col("fetched_at").isNotNull() & fetched_before_deadline(F.col("day"), F.col("fetched_at"))
    counts = feed_term_counts(tokenize(m.dated_posts.where(in_time), m.dictionary))
    chart_rows = m.charts.join(
        Tables(spark, folder).chart_lines.select(F.col("line").alias("l"), "fetched_at"),
        F.concat_ws(",", F.date_format("day", "yyyy-MM-dd"), F.col("rank").cast("int").cast("string"), "title")
        == F.col("l"),
    ).where(in_time).drop("l", "fetched_at")
    hits = dictionary_hits(merged_term_counts(counts), m.dictionary)
    scores = daily_score(mention_score(hits), chart_score(chart_rows, m.dictionary), m.labels)
    return counts, scores


@pytest.fixture(scope="module")
def folder(spark):
    return _write_in_fetch_order(spark, _tables(), 3)


def test_stream_counts_equal_batch(spark, folder):
    got = sorted(map(tuple, jobs.streaming_term_counts(spark, folder).collect()))
    counts, _ = _batch_reference(spark, folder)
    assert got == sorted(map(tuple, counts.select("feed", "day", "term", "n").collect()))
    assert ("news", D1, "dark", 2) not in got  # fetched after the bound


def test_stream_scores_equal_batch_and_resume(spark):
    tables = _tables()
    folder = _write_in_fetch_order(spark, tables, 3, only={0})
    state = tempfile.mkdtemp(prefix="hypemeter-stream-state-")
    first = run_stream(spark, folder, "scores", state_root=state, max_files_per_trigger=1, close_all=False)
    # only lines of the first day have arrived, and its bound has not passed yet
    assert first.count() == 0
    _write_in_fetch_order(spark, tables, 3, folder=folder, only={1, 2})
    again = run_stream(spark, folder, "scores", state_root=state, max_files_per_trigger=1, close_all=True)
    got = sorted((r["day"], r["entity_id"], r["name"], round(r["score"], 9)) for r in again.collect())
    _, scores = _batch_reference(spark, folder)
    want = sorted((r["day"], r["entity_id"], r["name"], round(r["score"], 9)) for r in scores.collect())
    assert got == want
    assert {d for d, _, _, _ in got} == {D1, D2}


def _write_chunks(spark, chunks):
    """Post lines appended chunk by chunk in the given (arrival) order; other tables whole."""
    tables = golden.sample_tables()
    folder = tempfile.mkdtemp(prefix="hypemeter-disorder-")
    for name, (rows, schema) in tables.items():
        path = os.path.join(folder, f"{name}.parquet")
        if name == "post_lines":
            for chunk in chunks:
                spark.createDataFrame(chunk, schema).coalesce(1).write.mode("append").parquet(path)
        elif name in ("board_lines", "chart_lines"):
            spark.createDataFrame([], schema).coalesce(1).write.parquet(path)
        else:
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    return folder


def test_disorder_allowance(spark):
    # made-up lines: the second chunk runs the clock past D1's bound before an
    # in-time D1 line is delivered
    chunks = [
        [("news_wire", "overwatch overwatch ,x,2018-02-18", _ts(D1, 5))],
        [("news_wire", "zelda zelda ,x,2018-02-19", _ts(D1, 80))],
        [("news_wire", "monster monster ,x,2018-02-18", _ts(D1, 60))],
    ]
    folder = _write_chunks(spark, chunks)
    strict = run_stream(spark, folder, "counts", max_files_per_trigger=1, close_all=False)
    strict_terms = {(r["day"], r["term"]) for r in strict.collect()}
    assert (D1, "monster") not in strict_terms and (D1, "overwatch") in strict_terms
    lenient = run_stream(spark, folder, "counts", max_files_per_trigger=1, disorder_hours=24)
    lenient_terms = {(r["day"], r["term"]) for r in lenient.collect()}
    assert {(D1, "monster"), (D1, "overwatch"), (D2, "zelda")} <= lenient_terms
    # a complete input gives the batch result in any order of arrival
    complete = run_stream(spark, folder, "counts", max_files_per_trigger=1)
    assert {(r["day"], r["term"]) for r in complete.collect()} == lenient_terms


def test_batch_run_again_after_closing_its_days(spark):
    # made-up lines: one day's, and one that moves the clock past that day's bound
    rows = [("news_wire", "pong pong ,x,2018-02-18", _ts(D1, 5)), ("news_wire", "link link ,x,2018-02-21", _ts(D1, 80))]
    folder, base = _write_chunks(spark, [rows]), tempfile.mkdtemp(prefix="hypemeter-again-")
    state = DailyStreamState(spark, folder, f"{base}/state", f"{base}/output", "counts")
    lines = Tables(spark, folder).post_lines
    batch = lines.select(F.lit("post_lines").alias("kind"), "source", F.lit("").alias("chart"), "line", "fetched_at")
    for _ in range(2):
        state.process_batch(batch, 0)
        assert {r.term for r in spark.read.parquet(f"{base}/output").collect()} == {"pong"}
        assert state.dropped_lines() == 0
    state.process_batch(batch, 1)
    assert state.dropped_lines() == 1
    state.process_batch(batch.limit(0), 2)
    assert state.dropped_lines() == 1


def test_dropped_lines_are_counted(spark, folder):
    base = tempfile.mkdtemp(prefix="hypemeter-dropped-")
    run_stream(spark, folder, "counts", state_root=base)
    state = DailyStreamState(spark, folder, f"{base}/state", f"{base}/output", "counts")
    # dark@72h and zelda@80h posts and the pong@90h board line miss their bound;
    # the line without a fetch time is ignored, not counted
    assert state.dropped_lines() == 3


def test_a_closed_day_is_one_file_however_many_tasks_computed_it(spark):
    # made-up board lines with enough different words for every task
    words = " ".join(a + b for a in "abcdef" for b in "ghijkl")
    tables = _tables()
    tables["board_lines"] = ([(f"1,{d},{words},x", _ts(d, 2)) for d in (D1, D2)], tables["board_lines"][1])
    folder = _write_in_fetch_order(spark, tables, 1)
    output = os.path.join(folder, "output")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        run_stream(spark, folder, "counts", output=output)
    finally:
        spark.conf.set(coalesce, before)
    for day in (D1, D2):
        assert len([f for f in os.listdir(f"{output}/day={day}") if f.endswith(".parquet")]) == 1
