"""Moves of the best chart position between charted days, worked by hand."""

from __future__ import annotations

import datetime as dt

from hypemeter.operators.reports import chart_rank_volatility


def test_moves_skip_days_without_a_position(spark):
    def row(chart, day, entity, rank):
        return chart, dt.date(2024, 1, day), entity, rank

    rows = [
        # best positions 3, 3, none, 10: day 2 is charted twice, day 3 without a rank
        row("a", 1, 1, 3.0), row("a", 2, 1, 8.0), row("b", 2, 1, 3.0), row("a", 3, 1, None), row("a", 4, 1, 10.0),
        row("a", 1, 2, 0.0),
        row("a", 1, 3, None),
    ]
    frame = spark.createDataFrame(rows, "chart string, day date, entity_id long, best_rank double")
    got = {r.entity_id: tuple(r)[1:] for r in chart_rank_volatility(frame).collect()}
    assert got == {1: (3, 3.5, 7.0), 2: (1, None, None)}
    assert chart_rank_volatility(frame.limit(0)).count() == 0
