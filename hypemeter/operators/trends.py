"""Views over daily scores: leaderboards, trends, weekly totals and quantiles.

Per-day windows hold one row per scored entity of that day, so their size is
bounded by the entity catalog, not by the volume of posts.  Per-entity
windows hold at most one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Scores this close to each other, relative to the greater one, are equal.
SAME_SCORE = 1e-9


def differ(a, b):
    """True when two scores are further apart than ``SAME_SCORE``."""
    return F.abs(a - b) > SAME_SCORE * F.greatest(F.abs(a), F.abs(b))


def daily_leaderboard(scores: DataFrame) -> DataFrame:
    """Each day's scores with position = 1 + the number of that day's strictly greater scores.

    A score opens a new position only when the next greater one differs from
    it, so scores that count as equal always share a position.
    """
    day = Window.partitionBy("day").orderBy(F.desc("score"))
    opens = F.coalesce(differ(F.lag("score").over(day), F.col("score")), F.lit(True))
    so_far = day.rowsBetween(Window.unboundedPreceding, 0)
    return (
        scores.withColumn("place", F.row_number().over(day))
        .withColumn("opened", F.when(opens, F.col("place")))
        .withColumn("position", F.max("opened").over(so_far))
        .select("day", "entity_id", "name", "score", "position")
    )


def top_per_day(scores: DataFrame, k: int = 10) -> DataFrame:
    """Leaderboard rows with position <= k; ties at the edge are all kept.

    The k-th score of a day is found with a limit applied before the per-day
    shuffle; only scores down to it, with ample room for equal ones below,
    are then put in order.
    """
    best = F.rank().over(Window.partitionBy("day").orderBy(F.desc("score")))
    edges = (
        scores.select("day", "score")
        .withColumn("place", best)
        .where(F.col("place") <= k)
        .groupBy("day")
        .agg(F.min("score").alias("edge"))
    )
    near = F.col("score") >= F.col("edge") - 1000 * SAME_SCORE * F.abs("edge")
    return daily_leaderboard(scores.join(edges, "day").where(near)).where(F.col("position") <= k)


def score_trend(scores: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day average of each entity's score, missing days counting 0."""
    w = (
        Window.partitionBy("entity_id", "name")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-(days - 1), 0)
    )
    return scores.select(
        "day", "entity_id", "name", "score", (F.sum("score").over(w) / days).alias(f"avg{days}")
    )


def score_change(scores: DataFrame) -> DataFrame:
    """Each score with the same entity and name's score on the previous calendar day (0 if none)."""
    w = Window.partitionBy("entity_id", "name").orderBy(F.unix_date("day")).rangeBetween(-1, -1)
    prev = F.coalesce(F.sum("score").over(w), F.lit(0.0))
    return scores.withColumn("prev_score", prev).select(
        "day",
        "entity_id",
        "name",
        "score",
        "prev_score",
        (F.col("score") - F.col("prev_score")).alias("change"),
    )


def weekly_score(scores: DataFrame) -> DataFrame:
    """Per ISO week (starting Monday), entity and name: summed score and days with a score."""
    week = F.date_trunc("week", F.col("day").cast("timestamp")).cast("date")
    return scores.groupBy(week.alias("week"), "entity_id", "name").agg(
        F.sum(F.col("score").cast("decimal(38,12)")).cast("double").alias("score"),
        F.countDistinct("day").cast("int").alias("n_days"),
    )


def score_quantiles(scores: DataFrame, qs=(0.1, 0.5, 0.9), accuracy: int = 10_000) -> DataFrame:
    """Approximate per-day quantiles of the scores (rank error at most N / accuracy).

    ``percentile_approx`` merges per-task sketches, so a day's scores are
    never gathered in one place.
    """
    per_day = scores.groupBy("day").agg(
        F.percentile_approx("score", list(qs), accuracy).alias("values")
    )
    q_arr = F.array(*[F.lit(float(q)) for q in qs])
    return per_day.select(
        "day", F.explode(F.arrays_zip(q_arr.alias("q"), F.col("values").alias("value"))).alias("z")
    ).select("day", F.col("z.q").alias("q"), F.col("z.value").alias("value"))


def score_anomalies(
    scores: DataFrame, days: int = 7, factor: float = 3.0, min_score: float = 10.0
) -> DataFrame:
    """Entity-days whose score jumps above ``factor`` times the entity's trailing baseline.

    baseline = the entity and name's summed scores of the ``days`` calendar days
    before (not the day itself) / ``days``, missing days counting 0.  A row is
    flagged when its score is at least ``min_score`` and at least ``factor``
    times the baseline (a zero baseline flags any score of at least
    ``min_score``: attention out of nowhere).
    """
    w = (
        Window.partitionBy("entity_id", "name")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-days, -1)
    )
    baseline = F.coalesce(F.sum("score").over(w), F.lit(0.0)) / days
    return (
        scores.withColumn("baseline", baseline)
        .where((F.col("score") >= min_score) & (F.col("score") >= F.col("baseline") * factor))
        .select("day", "entity_id", "name", "score", "baseline")
    )
