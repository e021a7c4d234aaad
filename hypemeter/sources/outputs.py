"""Reading back the text files that the counting, dictionary and chart jobs write.

The last field of a line is a number or empty, so a line is taken apart from
its end: terms and titles keep case, outer spaces and emptiness.  Repeated
lines stay repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _lines(spark: SparkSession, path: str, partitions: str = "") -> DataFrame:
    return spark.read.schema("line string" + partitions).option("lineSep", "\n").text(path)


def _before_last(sep: str) -> Column:
    """The text of ``line`` before its last ``sep``."""
    end = F.length("line") - F.length(F.substring_index("line", sep, -1)) - len(sep)
    return F.substring(F.col("line"), F.lit(1), end)


def term_count_files(spark: SparkSession, path: str) -> DataFrame:
    """(feed, day, term, n) from 'term, n' lines under ``feed=<feed>/day=<day>``; n may be '1.0E7'."""
    n = F.substring_index("line", ", ", -1).try_cast("double").cast("bigint")
    return _lines(spark, path, ", feed string, day date").select(
        "feed", "day", _before_last(", ").alias("term"), n.alias("n")
    )


def chart_files(spark: SparkSession, path: str) -> DataFrame:
    """(day, title, rank) from 'title, rank' lines under ``day=<day>``; an empty rank is null."""
    rank = F.substring_index("line", ", ", -1).try_cast("double")
    return _lines(spark, path, ", day date").select("day", _before_last(", ").alias("title"), rank.alias("rank"))


def dictionary_files(spark: SparkSession, path: str) -> DataFrame:
    """(term, entity_id, weight) from 'term TAB entity_id TAB weight' lines."""
    fields = F.split("line", "\t", -1)
    return _lines(spark, path).select(
        F.get(fields, 0).alias("term"),
        F.get(fields, 1).try_cast("bigint").alias("entity_id"),
        F.get(fields, 2).try_cast("double").alias("weight"),
    )
