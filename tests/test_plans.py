"""Plan shape: bounded broadcasts, spreading small scans, pre-shuffle top-k limits."""

from __future__ import annotations

from pyspark.sql import functions as F

from hypemeter import jobs
from hypemeter.plans.joins import bounded_broadcast
from hypemeter.plans.partitioning import spread
from hypemeter.plans.session import shuffle_partitions_for


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_only_below_the_bound(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        big = spark.range(1000).withColumnRenamed("id", "k")
        small = spark.range(20).withColumnRenamed("id", "k")
        hinted = big.join(bounded_broadcast(small, max_rows=100), "k")
        assert "BroadcastHashJoin" in _plan(hinted)
        refused = big.join(bounded_broadcast(small, max_rows=10), "k")
        assert "BroadcastHashJoin" not in _plan(refused)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_spread_only_small_scans(spark):
    one = spark.range(100).coalesce(1)
    spread_out = spread(one, 8)
    assert spread_out.rdd.getNumPartitions() == 8
    many = spark.range(100).repartition(16)
    assert spread(many, 8) is many


def test_shuffle_partitions_for():
    assert shuffle_partitions_for(10**6, cores=8) == 8
    assert shuffle_partitions_for(10 * (128 << 20), cores=4) == 10
    assert shuffle_partitions_for(100 * 2**40, cores=8000) == 100_000


def test_top_k_is_limited_before_the_day_shuffle(spark, sf001):
    plan = _plan(jobs.top_entities_per_day(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_approximate_queries_shuffle_sketches_not_terms(spark, sf001):
    for job in (jobs.approx_top_terms_per_day, jobs.approx_distinct_terms_per_day):
        plan = _plan(job(spark, sf001))
        assert "partial_approx_top_k" in plan or "partial_hll_sketch_agg" in plan
        exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
        assert exchanges and not any("hashpartitioning(day" in x and "term" in x for x in exchanges)


def test_tokens_join_the_noun_lookup_without_shuffling(spark, sf001):
    df = jobs.post_tokens(spark, sf001)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" in plan.lower()
    assert df.where(F.col("pos") == "Noun").limit(1).count() == 1
