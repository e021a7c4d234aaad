"""Scores from crawled text files and from written outputs, and corrections of published scores."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

from hypemeter import jobs
from hypemeter.model import AttentionModel
from hypemeter.plans.corrections import correct_late_days, correct_scores, punctual_model
from hypemeter.plans.text_scores import score_crawled_files, score_written_files, write_score_inputs
from hypemeter.sinks.writers import write_day_parquet
from hypemeter.sources.tables import Tables
from tests import golden
from tests.frames import assert_same_bag, spark_rows


def _write(path: str, lines: list[str], end: str = "\n") -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write("".join(line + end for line in lines))


def _crawled_folder() -> str:
    """The hand-made sample as text files; some end their lines as other systems do."""
    folder = tempfile.mkdtemp(prefix="hypemeter-files-")
    for source in {s for s, _ in golden.POST_LINES}:
        lines = [line for s, line in golden.POST_LINES if s == source]
        _write(f"{folder}/post_lines/source={source}/crawl.txt", lines, "\r\n")
    for chart in {c for c, _ in golden.CHART_LINES}:
        _write(f"{folder}/chart_lines/chart={chart}/crawl.txt", [x for c, x in golden.CHART_LINES if c == chart], "\r")
    _write(f"{folder}/board_lines/crawl.txt", golden.BOARD_LINES)
    _write(f"{folder}/alias_lines/names.txt", golden.ALIAS_LINES)
    _write(f"{folder}/keyword_lines/keywords.txt", golden.KEYWORD_LINES)
    _write(f"{folder}/label_lines/labels.txt", golden.LABEL_LINES)
    return folder


def test_crawled_files_are_scored(spark):
    folder, rejects = _crawled_folder(), tempfile.mkdtemp(prefix="hypemeter-rejects-")
    layout = spark.createDataFrame(golden.FEED_SOURCES, "source string, feed string, sep string")
    for split_bytes in ("300", "134217728"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
        try:
            scores = score_crawled_files(spark, folder, layout, rejects).where(f"day = DATE'{golden.DAY}'").collect()
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", "134217728")
        assert {r.entity_id: r.score for r in scores} == golden.EXPECTED["score"]
    reasons = {r.reason for r in spark.read.parquet(f"{rejects}/posts").collect()}
    assert reasons == {"source", "fields", "day"}


def test_scoring_reads_crawled_catalog_files_no_more_than_once(spark):
    folder, rejects = _crawled_folder(), tempfile.mkdtemp(prefix="hypemeter-rejects-")
    # made-up odd lines: an empty one counts as an entity, and a repeated one is another entity
    _write(f"{folder}/alias_lines/names.txt", ["Zelda", "", "Zelda"])
    _write(f"{folder}/keyword_lines/keywords.txt", ["", "link\t0.5\t0"])
    _write(f"{folder}/label_lines/labels.txt", ["First\t0", "Third\t2", "", "Third\t2"])
    _write(f"{folder}/board_lines/crawl.txt", ["1,2024-01-02,zelda,Zelda link"])
    _write(f"{folder}/chart_lines/chart=top/crawl.txt", ["2030-01-02,4,Zelda"])
    layout = spark.createDataFrame(golden.FEED_SOURCES, "source string, feed string, sep string")
    scores = score_crawled_files(spark, folder, layout, rejects)
    rows = scores.where("day = DATE'2030-01-02'").collect()
    assert sorted((r.entity_id, r.name, r.score) for r in rows) == [(0, "First", 25.0), (2, "Third", 25.0)]
    read = [file for file in scores.inputFiles() if folder in file]
    assert read and not any(f"/{name}_lines/" in file for name in ("alias", "keyword", "label") for file in read)


def test_written_outputs_carry_everything_that_scores_need(spark, sf0001):
    out = tempfile.mkdtemp(prefix="hypemeter-written-")
    model = AttentionModel(Tables(spark, sf0001))
    write_score_inputs(model, out)
    found = spark_rows(score_written_files(spark, out, model.labels))
    carried = ~model.dictionary.term.rlike("[\t\r\n]")
    direct = AttentionModel(Tables(spark, sf0001))
    direct.dictionary = model.dictionary.where(carried)
    direct.charts = model.charts.where(~model.charts.title.rlike("[\t\r\n]"))
    direct.feed_counts = model.feed_counts
    assert_same_bag(found, spark_rows(direct.daily_score))

    day = dt.date(2024, 11, 14)
    before = set(glob.glob(f"{out}/scores_table/*/*.parquet"))
    again = score_written_files(spark, out, model.labels, days=[day])
    assert_same_bag(spark_rows(again), [r for r in found if r[0] == day])
    changed = before ^ set(glob.glob(f"{out}/scores_table/*/*.parquet"))
    assert changed and all(f"day={day}" in path for path in changed)


def test_large_counts_and_odd_titles_survive(spark):
    out = tempfile.mkdtemp(prefix="hypemeter-written-")
    day = dt.date(2024, 1, 1)
    model = AttentionModel(None)
    model.feed_counts = spark.createDataFrame(
        [("news", day, "zelda", 12_345_678), ("board", day, "Zelda", 1)], "feed string, day date, term string, n long"
    )
    model.dictionary = spark.createDataFrame(
        [("zelda", 1, 1.0), ("", 2, 1.0), (" Pong ", 3, 1.0), ("a\tb", 4, 1.0)], "term string, entity_id long, weight double"
    )
    model.charts = spark.createDataFrame(
        [("c", day, 2.0, ""), ("c", day, 4.0, " Pong "), ("c", day, None, " Pong "), ("c", day, 1.0, "a\tb")],
        "chart string, day date, rank double, title string",
    )
    write_score_inputs(model, out)
    labels = spark.createDataFrame([(i, str(i)) for i in range(1, 5)], "entity_id long, name string")
    scores = {r.entity_id: r.score for r in score_written_files(spark, out, labels).collect()}
    assert scores == {1: 12_345_679.0, 2: 50.0, 3: 25.0}


def test_late_lines_correct_only_their_days(spark):
    tables = golden.sample_tables()
    late = dt.datetime(2018, 2, 23, 9)
    posts, post_schema = tables["post_lines"]
    charts, chart_schema = tables["chart_lines"]
    # made-up late lines: more mentions of one entity, and a worse rank for another
    tables["post_lines"] = ([*posts, ("news_wire", "pong pong ,pong,2018-02-18", late)], post_schema)
    tables["chart_lines"] = ([*charts, ("portal_top10", "2018-02-18,3,Dark Souls", late)], chart_schema)
    folder = golden.write_tables(spark, tables)
    root = tempfile.mkdtemp(prefix="hypemeter-published-")
    source = Tables(spark, folder)
    first = punctual_model(source).daily_score
    assert_same_bag(spark_rows(first), spark_rows(jobs.entity_daily_score(spark, golden.write_tables(spark))))
    write_day_parquet(first, root)
    other = set(glob.glob(f"{root}/day=2018-02-17/*"))
    moved = {r.entity_id: (r.before, r.after) for r in correct_late_days(spark, source, root).collect()}
    assert moved == {2: (100.0, 50.0), 5: (25.0, 28.0)}
    assert set(glob.glob(f"{root}/day=2018-02-17/*")) == other
    written = spark.read.parquet(root).select("day", "entity_id", "name", "score")
    assert_same_bag(spark_rows(written), spark_rows(jobs.entity_daily_score(spark, folder)))
    assert correct_late_days(spark, source, root).count() == 0


def test_days_without_scores_are_emptied(spark):
    root = tempfile.mkdtemp(prefix="hypemeter-published-")
    schema = "day date, entity_id long, name string, score double"
    rows = [(dt.date(2024, 1, d), 1, "a", float(d)) for d in (1, 2, 3)]
    write_day_parquet(spark.createDataFrame(rows, schema), root)
    moved = correct_scores(spark, root, spark.createDataFrame([rows[0], (rows[1][0], 1, "a", 2.0 + 1e-10)], schema))
    assert [(r.day.day, r.before, r.after) for r in moved.collect()] == [(3, 3.0, 0.0)]
    assert sorted(r.score for r in spark.read.parquet(root).collect()) == [1.0, 2.0]
