"""Laws of the daily score: independent of partitioning, and a multi-day run is the
union of single-day runs."""

from __future__ import annotations

import datetime as dt
import tempfile

from hypemeter import jobs
from hypemeter.plans.daily import run_days


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_scores_do_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = _rows(jobs.entity_daily_score(spark, sf001))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = _rows(jobs.entity_daily_score(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    # exact decimal sums: equal bit for bit, not just within a tolerance
    assert few == many


def test_multi_day_run_is_union_of_single_days(spark, sf001):
    days = [dt.date(2024, 11, 13), dt.date(2024, 11, 14), dt.date(2024, 11, 15)]
    together = _rows(run_days(spark, sf001, tempfile.mkdtemp(prefix="hypemeter-multi-"), days))
    apart = []
    out = tempfile.mkdtemp(prefix="hypemeter-single-")
    for day in days:
        apart.extend(_rows(run_days(spark, sf001, out, [day])))
    assert together == sorted(apart)
    assert together and {r[0] for r in together} <= set(days)
