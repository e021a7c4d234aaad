"""A hand-made end-to-end sample: raw lines and the scores they must give.

All names, texts and dates are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import SparkSession

DAY = dt.date(2018, 2, 18)
FETCH = dt.datetime(2018, 2, 18, 12, 0, 0)

FEED_SOURCES = [
    ("news_wire", "news", ","),
    ("news_portal", "news", "§§"),
    ("forum_desktop_board", "forum", "§§"),
    ("forum_desktop_info", "forum", "§§★§★§§"),
]

POST_LINES = [
    ("news_wire", "overwatch monster ,overwatch monster,2018-02-18"),
    ("news_wire", "zelda ,zelda, again,2018-02-18"),
    ("news_wire", "zelda ,zelda,2018-02-17"),
    ("news_portal", "dark dark §§monster hunter§§2018-02-18§§"),
    ("forum_desktop_board", "link link §§hyrule hyrule§§2018-02-18"),
    ("forum_desktop_info", "hunter hunter OW §§★§★§§ow tetris tetris§§★§★§§2018-02-18"),
    ("unknown_source", "a,b,2018-02-18"),
    ("news_wire", ""),
    ("news_wire", "x,y, 2018-02-18"),
]

BOARD_LINES = ["1,2018-02-18,Over,watch OW,zelda", "2,2018-02-17,pong ,pong", "3,2018-02-18,short"]

CHART_LINES = [
    ("store_top50", "2018-02-18,1,Dark Souls"),
    ("store_top50", "2018-02-18,16,Zelda"),
    ("portal_top10", "2018-02-18,1,Overwatch"),
    ("portal_top10", "2018-02-18,3,Overwatch"),
    ("portal_top10", "2018-02-18,10,ow"),
    ("portal_top10", "2018-02-18,4,Pong"),
    ("portal_top10", "2018-02-18,2,DOOM"),
    ("portal_top10", "2018-02-17,2,Zelda"),
    ("portal_top10", "2018-02-18,NEW,Tetris"),
]

ALIAS_LINES = [
    "Overwatch, overwatch, ow",
    "Monster Hunter, mhw",
    "Dark Souls, ds",
    "Zelda, zelda",
    "Tetris, tetris",
    "Pong, pong",
    "Doom, doom, dm",
]

KEYWORD_LINES = [
    "monster, hunter\t0.5\t1",
    "dark, souls\t0.5\t2",
    "link\t0.25\t3",
    "hyrule\t2.0\t3",
    "broken\thigh\t3",
    "noid\t0.5",
]

LABEL_LINES = [
    "Overwatch\t0",
    "Monster Hunter\t1",
    "Dark Souls\t2",
    "Zelda\t3",
    "Pong\t5",
    "Doom\t6",
    "Doom\t6",
    "no tab here",
]

EXPECTED = {
    "news": {"monster": 3, "overwatch": 2, "dark": 2},
    "forum": {"link": 2, "hyrule": 2, "hunter": 2, "tetris": 2},
    "board": {"Overwatch": 1, "OW": 1},
    "merged": {
        "monster": 3, "overwatch": 3, "dark": 2, "link": 2,
        "hyrule": 2, "hunter": 2, "tetris": 2, "ow": 1,
    },
    "mention": {0: 4.0, 1: 1.0, 3: 0.5, 4: 2.0},
    "chart": {0: 60.0, 2: 100.0, 5: 25.0},
    "score": {0: 64.0, 1: 1.0, 2: 100.0, 3: 0.5, 5: 25.0},
    "score_as_written": {0: 64.0, 1: 1.0, 3: 0.5, 5: 25.0},
    "simple": {0: 7.0, 1: 6.5, 2: 5.0, 3: 8.5, 4: 4.0, 6: 3.0},
}


def write_tables(spark: SparkSession, tables: dict | None = None) -> str:
    """Write the sample (or ``tables``) as Parquet into a fresh folder and return it."""
    tables = tables or sample_tables()
    folder = tempfile.mkdtemp(prefix="hypemeter-golden-")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def sample_tables() -> dict:
    return {
        "feed_sources": (FEED_SOURCES, "source string, feed string, sep string"),
        "post_lines": (
            [(s, line, FETCH) for s, line in POST_LINES],
            "source string, line string, fetched_at timestamp_ntz",
        ),
        "board_lines": ([(line, FETCH) for line in BOARD_LINES], "line string, fetched_at timestamp_ntz"),
        "chart_lines": (
            [(c, line, FETCH) for c, line in CHART_LINES],
            "chart string, line string, fetched_at timestamp_ntz",
        ),
        "alias_lines": (list(enumerate(ALIAS_LINES)), "line_no long, line string"),
        "keyword_lines": (list(enumerate(KEYWORD_LINES)), "line_no long, line string"),
        "label_lines": (list(enumerate(LABEL_LINES)), "line_no long, line string"),
    }
