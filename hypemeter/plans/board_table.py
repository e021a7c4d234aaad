"""The current version of every board post, kept as tables that further crawls update.

Two tables lie under one root, both split by a hash of the post number:

* ``versions``: every distinct line of a post with its first and last fetch
  time.  Crawls only ever add rows; lines seen before add nothing new once
  equal lines are merged, so a crawl may be applied twice, or in any order.
* ``current``: one row per post, made anew from ``versions`` for the parts
  that a crawl touches.  A run that breaks while they are replaced loses
  nothing: applying the crawl again restores them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypemeter.sinks import writers
from hypemeter.sources.posts import board_posts

PARTS = 64
_VERSIONS = "post_no string, line string, first_fetched_at timestamp_ntz, last_fetched_at timestamp_ntz, part int"
_CURRENT = (
    "post_no string, day date, title string, body string, extras array<string>, "
    "first_fetched_at timestamp_ntz, last_fetched_at timestamp_ntz, n_versions bigint, part int"
)


def _merged(versions: DataFrame) -> DataFrame:
    return versions.groupBy("part", "post_no", "line").agg(
        F.min("first_fetched_at").alias("first_fetched_at"), F.max("last_fetched_at").alias("last_fetched_at")
    )


def post_versions(board_lines: DataFrame, parts: int = PARTS) -> DataFrame:
    """The distinct lines of board posts with a day, each with its first and last fetch time."""
    dated = board_posts(board_lines, keep=("line",)).where("day IS NOT NULL")
    return _merged(
        dated.select(
            F.pmod(F.hash("post_no"), F.lit(parts)).alias("part"),
            "post_no",
            "line",
            F.col("fetched_at").cast("timestamp_ntz").alias("first_fetched_at"),
            F.col("fetched_at").cast("timestamp_ntz").alias("last_fetched_at"),
        )
    )


def current_posts(versions: DataFrame) -> DataFrame:
    """Each post as its latest version tells it; of versions fetched last together, the greatest line."""
    latest = F.max_by("line", F.struct("last_fetched_at", "line"))
    newest = _merged(versions).groupBy("part", "post_no").agg(
        latest.alias("line"),
        F.min("first_fetched_at").alias("first_fetched_at"),
        F.max("last_fetched_at").alias("last_fetched_at"),
        F.count(F.lit(1)).alias("n_versions"),
    )
    kept = ("first_fetched_at", "last_fetched_at", "n_versions", "part")
    parsed = board_posts(newest.withColumn("fetched_at", F.col("last_fetched_at")), keep=kept)
    return parsed.select("post_no", "day", "title", "body", "extras", *kept)


def apply_crawl(spark: SparkSession, root: str, board_lines: DataFrame, parts: int = PARTS) -> None:
    """Bring the tables under ``root`` up to date with the lines of a crawl."""
    root = root.rstrip("/")
    found = post_versions(board_lines, parts)
    found.repartition("part").write.mode("append").partitionBy("part").parquet(f"{root}/versions")
    touched = [r.part for r in found.select("part").distinct().collect()]  # at most ``parts`` numbers
    versions = writers.read_parquet_or_empty(spark, f"{root}/versions", _VERSIONS).where(F.col("part").isin(touched))
    writers.write_day_parquet(current_posts(versions), f"{root}/current", ("part",))


def read_current_posts(spark: SparkSession, root: str) -> DataFrame:
    """The table of current posts under ``root``."""
    return writers.read_parquet_or_empty(spark, f"{root.rstrip('/')}/current", _CURRENT).drop("part")
