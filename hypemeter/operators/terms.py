"""Daily term counts per feed, their case-folded merge and derived term reports.

Counts are occurrences, not posts: every repeated line counts again.  The
news and forum feeds keep terms seen more than once per day; the board feed
keeps all.  Thresholds apply per feed, before case folding, exactly as the
separate counting jobs did.  Each count is one ``groupBy`` with map-side
partial aggregation, so a hot term or a hot day is pre-summed inside every
task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hypemeter.functions.text import double_text
from hypemeter.operators.tokens import COUNTED_TAGS

# Smallest kept daily count per feed.
MIN_COUNTS = {"news": 2, "forum": 2, "board": 1}


def feed_threshold(min_counts: dict[str, int] | None = None):
    """The smallest kept daily count of the row's feed."""
    min_counts = MIN_COUNTS if min_counts is None else min_counts
    threshold = F.lit(1)
    for feed, minimum in min_counts.items():
        threshold = F.when(F.col("feed") == feed, F.lit(minimum)).otherwise(threshold)
    return threshold


def feed_term_counts(tokens: DataFrame, min_counts: dict[str, int] | None = None) -> DataFrame:
    """(feed, day, term, n) from one row per occurrence, each feed's threshold applied."""
    return (
        tokens.where(F.col("pos").isin(list(COUNTED_TAGS)))
        .groupBy("feed", "day", "term")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= feed_threshold(min_counts))
    )


def thresholded_counts(occurrences: DataFrame, min_counts: dict[str, int] | None = None) -> DataFrame:
    """(feed, day, term, n) from per-term occurrence counts (feed, day, term, pos, n)."""
    return (
        occurrences.where(F.col("pos").isin(list(COUNTED_TAGS)))
        .select("feed", "day", "term", "n")
        .where(F.col("n") >= feed_threshold(min_counts))
    )


def one_feed_counts(counts: DataFrame, feed: str) -> DataFrame:
    """(day, term, n) of one feed."""
    return counts.where(F.col("feed") == feed).select("day", "term", "n")


def merged_term_counts(counts: DataFrame) -> DataFrame:
    """One row per day and lower-cased term with the summed count of all feeds."""
    return counts.groupBy("day", F.lower("term").alias("term")).agg(
        F.sum("n").cast("bigint").alias("n")
    )


def term_count_ranking(counts: DataFrame) -> DataFrame:
    """Each feed-day's terms with position = 1 + number of terms with a strictly greater n.

    Positions come from the histogram of counts: terms share few distinct
    counts, so only those are put in order, never all terms of a feed-day.
    """
    held = counts.groupBy("feed", "day", "n").agg(F.count(F.lit(1)).alias("terms"))
    greater = (
        Window.partitionBy("feed", "day").orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, -1)
    )
    position = (1 + F.coalesce(F.sum("terms").over(greater), F.lit(0))).cast("int")
    places = held.select("feed", "day", "n", position.alias("position"))
    return counts.join(places, ["feed", "day", "n"]).select("feed", "day", "term", "n", "position")


def term_count_lines(counts: DataFrame) -> DataFrame:
    """Counts rendered as the scorer's input lines: 'term, n' with n printed as a double."""
    return counts.select(
        "feed", "day", F.concat(F.col("term"), F.lit(", "), double_text(F.col("n"))).alias("line")
    )


def new_terms_by_day(merged: DataFrame) -> DataFrame:
    """Per merged term: first day counted, its count then, days counted and total count."""
    return merged.groupBy("term").agg(
        F.min("day").alias("first_day"),
        F.min_by("n", "day").alias("first_n"),
        F.count(F.lit(1)).alias("n_days"),
        F.sum("n").cast("bigint").alias("total_n"),
    )


def frequent_unmatched_terms(merged: DataFrame, dictionary: DataFrame, min_count: int = 20) -> DataFrame:
    """Merged terms counted at least ``min_count`` times a day that match no dictionary term."""
    terms = dictionary.select("term").distinct()
    return merged.where(F.col("n") >= min_count).join(terms, "term", "left_anti").select(
        "day", "term", "n"
    )


def feed_day_volumes(posts: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Per feed and day with posts: posts, term occurrences and distinct terms.

    ``occurrences`` is (feed, day, term, pos, n), one row per term.
    """
    n_posts = posts.groupBy("feed", "day").agg(F.count(F.lit(1)).alias("n_posts"))
    per_term = occurrences.groupBy("feed", "day", "term").agg(F.sum("n").alias("k"))
    term_stats = per_term.groupBy("feed", "day").agg(
        F.sum("k").cast("bigint").alias("n_terms"), F.count(F.lit(1)).alias("n_distinct")
    )
    return n_posts.join(term_stats, ["feed", "day"], "left").select(
        "feed",
        "day",
        "n_posts",
        F.coalesce("n_terms", F.lit(0)).cast("bigint").alias("n_terms"),
        F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
    )


def approx_distinct_terms(posts: DataFrame, tokens: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct case-sensitive terms per feed and day with posts.

    ``tokens`` has one row per occurrence.  Each task sketches its own
    occurrences (DataSketches HLL, about 0.8% standard error at lgConfigK 14),
    so only sketches are shuffled; feed-days whose posts hold no term get 0.
    """
    days = posts.select("feed", "day").distinct()
    estimates = tokens.groupBy("feed", "day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("term", lg_config_k)).cast("double").alias(
            "distinct_terms"
        )
    )
    return days.join(estimates, ["feed", "day"], "left").select(
        "feed", "day", F.coalesce("distinct_terms", F.lit(0.0)).alias("distinct_terms")
    )


def approx_top_terms(tokens: DataFrame, k: int = 20, tracked: int = 100_000) -> DataFrame:
    """About the ``k`` most frequent lower-cased terms of each day over all feeds.

    Each task keeps a frequent-items sketch per day instead of a count per
    term, and only sketches are shuffled.  Counts are exact while a day has
    fewer than about three quarters of ``tracked`` distinct terms; beyond, they
    are off by at most about 3.5 / ``tracked`` of the day's occurrences.
    """
    top = F.expr(f"approx_top_k(term, {int(k)}, {int(tracked)})")
    return (
        tokens.select("day", F.lower("term").alias("term"))
        .groupBy("day")
        .agg(top.alias("top"))
        .select("day", F.inline("top").alias("term", "n"))
        .select("day", "term", F.col("n").cast("double").alias("est_n"))
    )
