"""The table of current posts does not depend on how its lines arrive."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from hypemeter.plans.board_table import apply_crawl, read_current_posts
from tests.frames import assert_same_bag, spark_rows

SCHEMA = "line string, fetched_at timestamp_ntz"


def _at(hour: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1, hour)


# made-up crawls of a board
LINES = [
    ("1,2024-01-01,first,text", _at(1)),
    ("1,2024-01-01,first,text edited,tag:x", _at(2)),
    ("1,2024-01-01,first,text", _at(3)),
    ("2,2024-01-01,same time,a", _at(4)),
    ("2,2024-01-01,same time,é", _at(4)),
    ("02,2024-01-02,another number,b,", _at(4)),
    ("3,2024-1-2,no day,b", _at(4)),
    ("4,2024-01-02,short", _at(4)),
]
WANTED = [
    ("1", dt.date(2024, 1, 1), "first", "text", [], _at(1), _at(3), 2),
    ("2", dt.date(2024, 1, 1), "same time", "é", [], _at(4), _at(4), 2),
    ("02", dt.date(2024, 1, 2), "another number", "b", [], _at(4), _at(4), 1),
]


def test_any_order_grouping_and_repetition(spark):
    rng = random.Random(3)
    for crawls in (1, 3):
        lines = rng.sample(LINES, len(LINES))
        root = tempfile.mkdtemp(prefix="hypemeter-board-")
        for i in range(crawls):
            for _ in range(2):
                apply_crawl(spark, root, spark.createDataFrame(lines[i::crawls], SCHEMA), parts=4)
        assert_same_bag(spark_rows(read_current_posts(spark, root)), WANTED)


def test_empty_crawl(spark):
    root = tempfile.mkdtemp(prefix="hypemeter-board-")
    apply_crawl(spark, root, spark.createDataFrame([], SCHEMA))
    assert read_current_posts(spark, root).count() == 0
