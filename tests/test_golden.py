"""End-to-end scores of a hand-made sample whose results were worked out by hand."""

from __future__ import annotations

import pytest

from hypemeter import jobs
from tests import golden


@pytest.fixture(scope="module")
def folder(spark):
    return golden.write_tables(spark)


def _counts(df):
    return {r["term"]: r["n"] for r in df.where(df.day == golden.DAY).collect()}


def _scores(df, key="score"):
    return {r["entity_id"]: round(r[key], 9) for r in df.where(df.day == golden.DAY).collect()}


def test_feed_counts(spark, folder):
    assert _counts(jobs.news_term_counts(spark, folder)) == golden.EXPECTED["news"]
    assert _counts(jobs.forum_term_counts(spark, folder)) == golden.EXPECTED["forum"]
    assert _counts(jobs.board_term_counts(spark, folder)) == golden.EXPECTED["board"]
    assert _counts(jobs.merged_term_counts(spark, folder)) == golden.EXPECTED["merged"]


def test_scores(spark, folder):
    assert _scores(jobs.entity_mention_score(spark, folder)) == golden.EXPECTED["mention"]
    assert _scores(jobs.entity_chart_score(spark, folder)) == golden.EXPECTED["chart"]
    assert _scores(jobs.entity_daily_score(spark, folder)) == golden.EXPECTED["score"]
    as_written = jobs.entity_daily_score_as_written(spark, folder)
    assert _scores(as_written) == golden.EXPECTED["score_as_written"]


def test_duplicate_label_counts_once(spark, folder):
    rows = jobs.entity_daily_score(spark, folder).where("entity_id = 6").collect()
    assert rows == []
    labels = jobs.entity_labels(spark, folder).where("entity_id = 6").collect()
    assert [r["name"] for r in labels] == ["Doom"]


def test_simple_score(spark, folder):
    df = jobs.entity_simple_score(spark, folder, day=golden.DAY)
    got = {r["entity_id"]: r["score"] for r in df.collect()}
    assert got == golden.EXPECTED["simple"]
    assert {r["tag"] for r in df.collect()} == {"news users"}
    names = {r["entity_id"]: r["name"] for r in df.collect()}
    assert names[0] == "Overwatch"


def test_components_add_up(spark, folder):
    rows = jobs.entity_score_components(spark, folder).where("entity_id = 0").collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["strong"], r["weak"], r["chart"], r["score"]) == (4.0, 0.0, 60.0, 64.0)


def test_rejects(spark, folder):
    rejects = {r["line"]: (r["reason"], r["n_fields"]) for r in jobs.post_line_rejects(spark, folder).collect()}
    assert rejects["zelda ,zelda, again,2018-02-18"] == ("fields", 4)
    assert rejects["a,b,2018-02-18"] == ("source", None)
    assert rejects[""] == ("fields", 1)
    assert rejects["x,y, 2018-02-18"] == ("day", 3)
    board = jobs.board_posts(spark, folder).collect()
    assert {r["post_no"] for r in board} == {"1", "2"}
    one = [r for r in board if r["post_no"] == "1"][0]
    assert (one["title"], one["body"], one["extras"]) == ("Over", "watch OW", ["zelda"])
    dict_rejects = {(r["file"], r["line_no"]): r["reason"] for r in jobs.dictionary_line_rejects(spark, folder).collect()}
    assert dict_rejects == {("keyword", 4): "weight", ("keyword", 5): "fields", ("label", 7): "fields"}


def test_charts(spark, folder):
    rows = jobs.daily_charts(spark, folder).collect()
    store = [r for r in rows if r["chart"] == "store_top50"]
    assert [(r["title"], r["rank"]) for r in store] == [("Dark Souls", 1.0)]
    unranked = [r for r in rows if r["title"] == "Tetris"]
    assert len(unranked) == 1 and unranked[0]["rank"] is None


def test_leaderboard_positions(spark, folder):
    rows = jobs.daily_leaderboard(spark, folder).where("day = DATE'2018-02-18'").collect()
    positions = {r["entity_id"]: r["position"] for r in rows}
    assert positions == {2: 1, 0: 2, 5: 3, 1: 4, 3: 5}


def test_text_exports(spark, folder):
    lines = {r["line"] for r in jobs.score_text_export(spark, folder).collect()}
    assert "0\tOverwatch\t64.0\t2018-02-18" in lines
    tuples = {r["line"] for r in jobs.dictionary_tuple_text(spark, folder).collect()}
    assert "(ow,0,1.0)" in tuples and "(link,3,0.25)" in tuples
    counts = {r["line"] for r in jobs.term_counts_text_export(spark, folder).collect()}
    assert "monster, 3.0" in counts


def test_duplicate_alias_and_zero_rank(spark):
    tables = golden.sample_tables()
    aliases, schema = tables["alias_lines"]
    # made-up catalog edits: 'tetris' listed twice for entity 4, a label for it,
    # and a chart where 'Tetris' only ever sits at rank 0
    aliases = [(i, "Tetris, tetris, tetris") if i == 4 else (i, line) for i, line in aliases]
    tables["alias_lines"] = (aliases, schema)
    labels, lschema = tables["label_lines"]
    tables["label_lines"] = (labels + [(len(labels), "Tetris\t4")], lschema)
    charts, cschema = tables["chart_lines"]
    tables["chart_lines"] = (
        [c for c in charts if "Tetris" not in c[1]]
        + [
            ("portal_top10", "2018-02-18,0,Tetris", golden.FETCH),
            ("portal_top10", "2018-02-18,0,tetris", golden.FETCH),
            ("store_top50", "2018-02-18,5,tetris", golden.FETCH),
        ],
        cschema,
    )
    folder = golden.write_tables(spark, tables)
    mention = _scores(jobs.entity_mention_score(spark, folder))
    assert mention[4] == 4.0  # tetris counted 2 in the forum, once per listing
    # 'Tetris' only at rank 0 earns nothing; 'tetris' at ranks 0 and 5 earns 100 / 2.5 once
    assert _scores(jobs.entity_chart_score(spark, folder))[4] == 40.0
    assert _scores(jobs.entity_daily_score(spark, folder))[4] == 44.0
