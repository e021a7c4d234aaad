"""Partitioning helpers for the text-heavy stages."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over at least ``min_partitions`` tasks (default: the cluster's cores).

    Splitting and tokenizing text is CPU-bound and runs where the rows are.
    A large input already arrives in many file splits and is returned
    unchanged, with no shuffle; a small input packed into a few Parquet row
    groups is redistributed round-robin so every core shares the text work.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
