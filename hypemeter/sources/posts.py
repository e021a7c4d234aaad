"""Parsing of news, forum and board post lines into typed posts.

Post lines are ``title SEP body SEP day`` with a per-source delimiter taken
from the ``feed_sources`` layout table; board lines are
``post_no,day,title,body[,extra...]``.  Nothing is quoted or escaped, so a
delimiter inside the text changes the field count: post lines with other than
three fields are rejected, board text is cut and spills into the extras.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypemeter.functions.text import java_split, once, strict_day
from hypemeter.plans.joins import bounded_broadcast
from hypemeter.plans.partitioning import spread

POST_FIELDS = 3
BOARD_MIN_FIELDS = 4
BOARD_FEED = "board"
BOARD_SOURCE = "board"

# The layout table lists one row per crawled source; it is configuration, a
# few dozen rows at most.
SOURCE_LAYOUT_MAX_ROWS = 10_000


def split_post_lines(post_lines: DataFrame, feed_sources: DataFrame) -> DataFrame:
    """Attach each line's layout and its fields; unknown sources keep null feed and fields."""
    layout = bounded_broadcast(
        feed_sources.select("source", "feed", "sep"), SOURCE_LAYOUT_MAX_ROWS
    )
    fields = F.when(F.col("sep").isNotNull(), java_split(F.col("line"), F.col("sep")))
    return (
        spread(post_lines)
        .join(layout, "source", "left")
        .select("*", once(fields).alias("fields"))
        .withColumn("n_fields", F.size("fields").cast("int"))
        .withColumn(
            "day",
            F.when(F.col("n_fields") == POST_FIELDS, strict_day(F.get("fields", 2))),
        )
    )


def feed_posts(post_lines: DataFrame, feed_sources: DataFrame) -> DataFrame:
    """Typed news and forum posts: one row per line that splits into exactly 3 fields.

    ``day`` is null unless the third field is exactly a real ``yyyy-MM-dd``
    date; such posts match no run day.  Lines of sources missing from the
    layout table are dropped.  Repeated lines give repeated rows.
    """
    split = split_post_lines(post_lines, feed_sources)
    return split.where(F.col("n_fields") == POST_FIELDS).select(
        "source",
        "feed",
        "day",
        F.get("fields", 0).alias("title"),
        F.get("fields", 1).alias("body"),
        "fetched_at",
    )


def post_line_rejects(post_lines: DataFrame, feed_sources: DataFrame) -> DataFrame:
    """Post lines that give no dated post, each with the reason.

    reason is 'source' (source not in the layout table, n_fields null),
    'fields' (other than 3 fields after the split) or 'day' (3 fields but
    the third is not exactly a real yyyy-MM-dd date).
    """
    split = split_post_lines(post_lines, feed_sources)
    reason = (
        F.when(F.col("feed").isNull(), F.lit("source"))
        .when(F.col("n_fields") != POST_FIELDS, F.lit("fields"))
        .when(F.col("day").isNull(), F.lit("day"))
    )
    return (
        split.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(
            "source",
            "line",
            "fetched_at",
            "reason",
            F.when(F.col("feed").isNotNull(), F.col("n_fields")).alias("n_fields"),
        )
    )


def split_board_lines(board_lines: DataFrame) -> DataFrame:
    """Board lines with their comma-split fields and field count."""
    return (
        spread(board_lines)
        .select("*", once(java_split(F.col("line"), ",")).alias("fields"))
        .withColumn("n_fields", F.size("fields"))
    )


def board_posts(board_lines: DataFrame, keep=()) -> DataFrame:
    """Typed board posts with their extra fields; lines with fewer than 4 fields are rejected.

    ``keep`` names further columns of the lines to carry along.
    """
    split = split_board_lines(board_lines)
    return split.where(F.col("n_fields") >= BOARD_MIN_FIELDS).select(
        F.get("fields", 0).alias("post_no"),
        strict_day(F.get("fields", 1)).alias("day"),
        F.get("fields", 2).alias("title"),
        F.get("fields", 3).alias("body"),
        F.slice("fields", BOARD_MIN_FIELDS + 1, F.col("n_fields") - BOARD_MIN_FIELDS).alias(
            "extras"
        ),
        "fetched_at",
        *keep,
    )


def board_line_rejects(board_lines: DataFrame) -> DataFrame:
    """Board lines too short to use (fewer than 4 fields), with their field count."""
    split = split_board_lines(board_lines)
    return split.where(F.col("n_fields") < BOARD_MIN_FIELDS).select(
        "line", "fetched_at", F.lit("fields").alias("reason"), "n_fields"
    )


def dated_posts(post_lines: DataFrame, feed_sources: DataFrame, board_lines: DataFrame) -> DataFrame:
    """All posts with a usable day, news, forum and board alike.

    Columns: feed, source, day, title, body, fetched_at.  Board posts carry
    feed and source 'board'.
    """
    feeds = feed_posts(post_lines, feed_sources).where(F.col("day").isNotNull())
    board = (
        board_posts(board_lines)
        .where(F.col("day").isNotNull())
        .select(
            F.lit(BOARD_FEED).alias("feed"),
            F.lit(BOARD_SOURCE).alias("source"),
            "day",
            "title",
            "body",
            "fetched_at",
        )
    )
    return feeds.select("feed", "source", "day", "title", "body", "fetched_at").unionByName(board)


def board_day_archive(board_lines: DataFrame, days: list) -> DataFrame:
    """The run days' board records, all fields re-joined by ', ', one row per line.

    A line belongs to day D when its second field is exactly D's yyyy-MM-dd
    text; lines with fewer than 4 fields are rejected.
    """
    day_texts = [str(d) for d in days]
    split = split_board_lines(board_lines).where(F.col("n_fields") >= BOARD_MIN_FIELDS)
    return split.where(F.get("fields", 1).isin(day_texts)).select(
        F.to_date(F.get("fields", 1)).alias("day"),
        F.array_join("fields", ", ").alias("record"),
    )
