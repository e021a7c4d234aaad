"""Access to the raw input tables.

Every feed arrives as one Parquet table of text lines (plus crawl metadata)
in one folder; ``Tables`` reads each of them lazily by name, so a job only
scans what its plan uses and Catalyst prunes columns at the scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RAW_TABLES = (
    "post_lines",
    "board_lines",
    "chart_lines",
    "alias_lines",
    "keyword_lines",
    "label_lines",
    "feed_sources",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Tables:
    """The raw tables of one input folder, read on first use."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def post_lines(self) -> DataFrame:
        return self._read("post_lines")

    @cached_property
    def board_lines(self) -> DataFrame:
        return self._read("board_lines")

    @cached_property
    def chart_lines(self) -> DataFrame:
        return self._read("chart_lines")

    @cached_property
    def alias_lines(self) -> DataFrame:
        return self._read("alias_lines")

    @cached_property
    def keyword_lines(self) -> DataFrame:
        return self._read("keyword_lines")

    @cached_property
    def label_lines(self) -> DataFrame:
        return self._read("label_lines")

    @cached_property
    def feed_sources(self) -> DataFrame:
        return self._read("feed_sources")


class TextTables(Tables):
    """The raw tables of a folder of crawled text files, as the crawlers leave them.

    Post files lie in ``post_lines/source=<source>`` and chart files in
    ``chart_lines/chart=<chart>``; ``board_lines``, ``alias_lines``,
    ``keyword_lines`` and ``label_lines`` hold one feed each, as one file or
    several.  A line ends at LF, CR or CR LF.  Catalog lines are numbered in
    file order, which gives every entity its id.  The files tell no fetch
    time, so it is null.  ``layout`` is the table of the post sources.
    """

    def __init__(self, spark: SparkSession, folder: str, layout: DataFrame):
        super().__init__(spark, folder)
        self.layout = layout

    def _read(self, name: str) -> DataFrame:
        if name == "feed_sources":
            return self.layout
        path = f"{self.folder.rstrip('/')}/{name}"
        if name in ("alias_lines", "keyword_lines", "label_lines"):
            return assign_line_ids(read_text_lines(self.spark, path, source_from_file=False))
        key = {"post_lines": "source", "chart_lines": "chart"}.get(name)
        lines = self.spark.read.schema("line string" + (f", {key} string" if key else "")).text(path)
        return lines.withColumn("fetched_at", F.lit(None).cast("timestamp_ntz"))


def read_text_lines(spark: SparkSession, paths, source_from_file: bool = True) -> DataFrame:
    """Read raw text files (one record per line) as (source, line, file_path, block_start).

    ``paths`` is a file, folder or glob, or a list of them.  ``source`` is the
    file name when ``source_from_file``; the file path and the start of the
    file split are kept so lines can be numbered in file order
    (:func:`assign_line_ids`).
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    df = spark.read.text(paths, wholetext=False)
    cols = [
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
    ]
    if source_from_file:
        cols.insert(0, F.col("_metadata.file_name").alias("source"))
    return df.select(*cols)


def assign_line_ids(lines: DataFrame, first_id: int = 0) -> DataFrame:
    """Number the lines of text files 0, 1, 2, ... in file order, across files in path order.

    Spark may read file splits in any order, so ids are built per split:
    a line's position inside its split (splits are read sequentially by one
    task, so the generated id increases in file order) plus the number of
    lines in all earlier splits.  The per-split line counts form a small
    table with one row per file split, which is the only data that meets in
    one place.  Adds ``line_no`` and drops the split columns.
    """
    block = ["file_path", "block_start"]
    ordered = lines.withColumn("_read_order", F.monotonically_increasing_id())
    within = Window.partitionBy(*block).orderBy("_read_order")
    numbered = ordered.withColumn("_pos", F.row_number().over(within) - 1)
    sizes = numbered.groupBy(*block).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy(*block).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select(*block, "_offset")
    return (
        numbered.join(F.broadcast(offsets), block)
        .withColumn("line_no", (F.col("_offset") + F.col("_pos") + F.lit(first_id)).cast("bigint"))
        .drop("_read_order", "_pos", "_offset", *block)
    )


def read_day_partitions(spark: SparkSession, root: str, days) -> DataFrame:
    """Read an earlier job's day-partitioned Parquet output for ``days`` only.

    The filter is on the partition column, so only those days' folders are
    listed and read (partition pruning).
    """
    return spark.read.parquet(root).where(F.col("day").isin(list(days)))
