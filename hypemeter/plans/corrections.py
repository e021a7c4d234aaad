"""Correcting published scores: comparing two versions of a day and swapping in the new one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypemeter.model import AttentionModel
from hypemeter.operators.reports import LATENESS_DAYS, fetched_before_deadline
from hypemeter.operators.trends import differ
from hypemeter.plans.scratch import stored
from hypemeter.sinks import writers
from hypemeter.sources.charts import daily_charts, parse_chart_lines
from hypemeter.sources.tables import Tables

SCORES_SCHEMA = "entity_id long, name string, score double, day date"
KEY = ["day", "entity_id", "name"]


def _late(lines: DataFrame, lateness_days: int):
    """True for lines fetched after their day's bound; a line without a fetch time is never late."""
    in_time = fetched_before_deadline(F.col("day"), F.col("fetched_at"), lateness_days)
    return ~F.coalesce(in_time, F.lit(True))


def punctual_model(tables: Tables, lateness_days: int = LATENESS_DAYS) -> AttentionModel:
    """The model of a folder as if its late lines had never arrived."""
    model = AttentionModel(tables)
    model.dated_posts = model.dated_posts.where(~_late(model.dated_posts, lateness_days))
    lines = parse_chart_lines(tables.chart_lines)
    model.charts = daily_charts(lines.where(~_late(lines, lateness_days)).select("chart", "line"))
    return model


def days_changed_late(tables: Tables, lateness_days: int = LATENESS_DAYS) -> list:
    """The days that late post, board or chart lines belong to, at most one entry per calendar day."""
    charts = parse_chart_lines(tables.chart_lines).where("readable").select("day", "fetched_at")
    lines = AttentionModel(tables).dated_posts.select("day", "fetched_at").unionByName(charts)
    return sorted(r.day for r in lines.where(_late(lines, lateness_days)).select("day").distinct().collect())


def moved_scores(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of two score tables that differ: the key, ``before`` and ``after``; a missing row is 0."""
    old = before.select(*KEY, F.col("score").alias("before"), F.lit(None).cast("double").alias("after"))
    new = after.select(*KEY, F.lit(None).cast("double").alias("before"), F.col("score").alias("after"))
    both = old.unionByName(new).groupBy(*KEY).agg(
        F.coalesce(F.max("before"), F.lit(0.0)).alias("before"), F.coalesce(F.max("after"), F.lit(0.0)).alias("after")
    )
    return both.where(differ(F.col("before"), F.col("after")))


def correct_scores(spark: SparkSession, root: str, scores: DataFrame, days: list | None = None) -> DataFrame:
    """Replace published scores under ``root`` by ``scores`` and return the rows that moved.

    Only ``days`` are compared and replaced, or, without them, the days on
    which a score moved; no other day's files are touched.  The new scores and
    the list of moved rows are kept apart before anything is replaced, and
    the rerun of a broken run finds the same final state.
    """
    published = writers.read_parquet_or_empty(spark, root, SCORES_SCHEMA)
    if days is not None:
        scores, published = (df.where(F.col("day").isin(days)) for df in (scores, published))
    scores = stored(scores.select(*KEY, "score"), "corrected-scores")
    moved = stored(moved_scores(published, scores), "moved-scores")
    if days is None:
        days = [r.day for r in moved.select("day").distinct().collect()]  # calendar days
    fresh = scores.where(F.col("day").isin(days))
    writers.write_day_parquet(writers.grouped(fresh, "day"), root)
    left = {r.day for r in fresh.select("day").distinct().collect()}
    writers.empty_day_partitions(
        spark, root, "entity_id long, name string, score double", [d for d in days if d not in left]
    )
    return moved


def correct_late_days(spark: SparkSession, tables: Tables, root: str, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """Score the days anew that late lines changed, and correct the scores published under ``root``."""
    return correct_scores(
        spark, root, AttentionModel(tables).daily_score, days_changed_late(tables, lateness_days)
    )
