"""Writers for intermediate and final outputs.

Per-day outputs are written with dynamic partition overwrite: a rerun of a
day replaces that day's folder and leaves every other day untouched, and
Spark's commit protocol makes each write all-or-nothing, so a job stopped
midway and started again converges to the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def _day_writer(df: DataFrame, partition_cols: tuple[str, ...]):
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
    )


def grouped(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Bring the rows of each output partition together before a write, so it gets few files.

    Partitions much larger than others are split over several tasks, small ones share a task.
    """
    return df.hint("rebalance", *partition_cols)


def empty_day_partitions(
    spark: SparkSession, root: str, schema: str, days, feeds: tuple[str, ...] = ()
) -> None:
    """Replace the given days' folders under ``root`` with empty ones.

    Dynamic overwrite replaces only partitions that get rows, so a rerun calls
    this first: a day or feed that has no rows any more then keeps no old ones.
    ``schema`` describes the files; a single ``line`` column means text files.
    """
    empty = spark.createDataFrame([], schema).coalesce(1)
    for day in days:
        for part in [f"feed={feed}/day={day}" for feed in feeds] or [f"day={day}"]:
            writer = empty.write.mode("overwrite")
            path = f"{root}/{part}"
            writer.text(path) if empty.columns == ["line"] else writer.parquet(path)


def write_day_text(
    lines: DataFrame,
    root: str,
    partition_cols: tuple[str, ...] = ("day",),
    order_by: tuple = (),
) -> None:
    """Write ``line`` text files under ``root/<col>=<value>/...`` per partition value.

    With ``order_by`` each partition's lines are written in that order: rows
    are range-partitioned on (partition columns, order) so a large day is
    split across several tasks whose part files follow one another in order.
    """
    cols = list(partition_cols)
    if order_by:
        lines = lines.repartitionByRange(*cols, *order_by).sortWithinPartitions(*cols, *order_by)
    _day_writer(lines.select(*cols, "line"), partition_cols).text(root)


def write_day_parquet(df: DataFrame, root: str, partition_cols: tuple[str, ...] = ("day",)) -> None:
    """Write ``df`` as Parquet partitioned by ``partition_cols``, replacing only the days present."""
    _day_writer(df, partition_cols).parquet(root)


def write_text(lines: DataFrame, path: str) -> None:
    """Replace ``path`` with the ``line`` column as text files."""
    lines.select("line").write.mode("overwrite").text(path)


def write_single_text_file(lines: DataFrame, path: str, order_by: tuple = ()) -> None:
    """Replace ``path`` with exactly one text file holding the ``line`` column.

    For small outputs (a weight list, a day's board archive) that downstream
    readers expect as one file.  The finished lines are shuffled to the one
    writing task, so everything before it stays parallel.
    """
    out = lines.select("line", *[c for c in order_by if isinstance(c, str) and c != "line"])
    out = out.repartition(1)
    if order_by:
        out = out.sortWithinPartitions(*order_by)
    out.select("line").write.mode("overwrite").text(path)


def write_single_day_text(lines: DataFrame, root: str) -> None:
    """One text file per day under ``root/day=<day>``, replacing only those days."""
    _day_writer(lines.select("day", "line").repartition("day"), ("day",)).text(root)


def read_parquet_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a Parquet output; an output that was never written (no rows yet) reads as empty."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return spark.createDataFrame([], schema)
        raise
