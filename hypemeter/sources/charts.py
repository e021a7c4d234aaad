"""Popularity charts: ``day,rank,title`` lines of several named charts.

Charts are consolidated into one (chart, day, rank, title) table.  A comma
inside a title cuts it (later fields are ignored); ranks that are not
numbers ('NEW', '-', empty) are null.  The long store chart is cut to its
top 15 positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypemeter.functions.text import decimal_number, java_split, once, strict_day

CHART_MIN_FIELDS = 3
# Per-chart rank cutoffs: the long store chart lists 50 positions but only
# its top 15 count.
DEFAULT_CUTOFFS = {"store_top50": 15}


def parse_chart_lines(chart_lines: DataFrame) -> DataFrame:
    """Every chart line with its parsed day, rank and title and a ``readable`` flag."""
    fields = java_split(F.col("line"), ",")
    return (
        chart_lines.select("*", once(fields).alias("fields"))
        .withColumn("day", strict_day(F.get("fields", 0)))
        .withColumn(
            "readable", (F.size("fields") >= CHART_MIN_FIELDS) & F.col("day").isNotNull()
        )
        .withColumn("rank", decimal_number(F.get("fields", 1)))
        .withColumn("title", F.get("fields", 2))
    )


def daily_charts(
    chart_lines: DataFrame,
    cutoffs: dict[str, float] | None = None,
    dropped_charts: tuple[str, ...] = (),
) -> DataFrame:
    """Each readable chart line as (chart, day, rank, title).

    ``cutoffs`` maps a chart to its largest kept rank (its unranked rows go
    too); other charts keep every row, null and 0 ranks included.
    ``dropped_charts`` contribute nothing.  Repeated lines stay.
    """
    cutoffs = DEFAULT_CUTOFFS if cutoffs is None else cutoffs
    parsed = parse_chart_lines(chart_lines).where(F.col("readable"))
    if dropped_charts:
        parsed = parsed.where(~F.col("chart").isin(list(dropped_charts)))
    for chart, max_rank in cutoffs.items():
        parsed = parsed.where((F.col("chart") != chart) | (F.col("rank") <= F.lit(max_rank)))
    return parsed.select("chart", "day", "rank", "title")
