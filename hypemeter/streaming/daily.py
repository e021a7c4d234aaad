"""Streaming term counts and daily scores from arriving post, board and chart lines.

Lines arrive as files of a Structured Streaming file source.  A line counts
only when it was fetched before midnight of ``day + 1 + L`` (the lateness
bound, L = 2 days by default); lines fetched later are dropped for good and
counted, and lines without a fetch time are ignored.  Thresholds and
weak-tier minima need whole-day totals, so each micro-batch only adds
per-day partial counts to a state folder; a day is closed, and its final
rows are written once, when the stream's clock (the latest fetch time seen)
reaches the day's bound.

Every micro-batch writes its partials under ``batch_id=<n>`` with dynamic
partition overwrite, so a batch replayed after a failure replaces its own
earlier attempt instead of adding to it; together with the stream's offset
checkpoint a restart neither loses nor double-counts lines.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hypemeter.operators import scoring, terms
from hypemeter.operators.reports import deadline
from hypemeter.operators.tokens import COUNTED_TAGS, NOUN_LOOKUP_MAX_ROWS, count_terms, noun_lookup
from hypemeter.plans.joins import fits_broadcast
from hypemeter.plans.session import checkpoint_dir
from hypemeter.sinks import writers
from hypemeter.sources import catalog, charts, posts
from hypemeter.sources.tables import Tables

LATENESS_DAYS = 2
STREAMED = ("post_lines", "board_lines", "chart_lines")
LINE_COLUMNS = ("kind", "source", "chart", "line", "fetched_at")


def stream_path(folder: str, name: str) -> str:
    """A file-source path for table ``name``: a glob matching ``<name>.parquet``,
    whether that is one file or a folder that keeps receiving files."""
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def line_stream(
    spark: SparkSession,
    folder: str,
    kinds=STREAMED,
    max_files_per_trigger=None,
    paths: dict[str, str] | None = None,
) -> DataFrame:
    """One streaming DataFrame of raw lines: kind, source, chart, line, fetched_at.

    Each kind is read from ``paths[kind]`` when given (a folder that keeps
    receiving Parquet files), else from ``<folder>/<kind>.parquet``.
    """
    frames = []
    for kind in kinds:
        path = (paths or {}).get(kind) or stream_path(folder, kind)
        schema = spark.read.parquet(path).schema
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        df = reader.parquet(path)
        cols = {c: (F.col(c) if c in df.columns else F.lit(None).cast("string")) for c in LINE_COLUMNS[1:]}
        frames.append(
            df.select(
                F.lit(kind).alias("kind"),
                cols["source"].cast("string").alias("source"),
                cols["chart"].cast("string").alias("chart"),
                F.col("line"),
                F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"),
            )
        )
    return reduce(DataFrame.unionByName, frames)


class DailyStreamState:
    """Partial day totals, the stream clock and closed days, kept as Parquet under ``root``.

    ``mode`` is 'counts' (per-feed term counts) or 'scores' (entity scores).
    ``disorder_hours`` is how far arrival may run behind fetch order: a day
    closes only once the clock has passed its bound by that much, so a line
    fetched in time but delivered up to that late still counts.
    """

    def __init__(
        self,
        spark: SparkSession,
        catalog_folder: str,
        root: str,
        output: str,
        mode: str = "counts",
        lateness_days: int = LATENESS_DAYS,
        disorder_hours: int = 0,
        close_early: bool = True,
    ):
        self.spark = spark
        self.close_early = close_early
        self.root = root.rstrip("/")
        self.output = output.rstrip("/")
        self.mode = mode
        self.lateness_days = lateness_days
        self.disorder_hours = disorder_hours
        self.tables = Tables(spark, catalog_folder)
        self.dictionary = catalog.entity_dictionary(
            self.tables.alias_lines, self.tables.keyword_lines
        )
        self.small = fits_broadcast(self.dictionary, scoring.DICTIONARY_MAX_ROWS)
        self.lookup_small = fits_broadcast(noun_lookup(self.dictionary), NOUN_LOOKUP_MAX_ROWS)

    # -- state folders -------------------------------------------------------
    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _read(self, name: str, schema: str) -> DataFrame:
        return writers.read_parquet_or_empty(self.spark, self._path(name), schema)

    def _closed_days(self, before_batch: int | None = None) -> DataFrame:
        """The closed days, or those that were closed before a batch."""
        closed = self._read("closed", "day date, batch_id long")
        if before_batch is not None:
            closed = closed.where(F.col("batch_id") < before_batch)
        return closed.select("day").distinct()

    # -- one micro-batch -----------------------------------------------------
    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Add a micro-batch's lines to the partial day totals, then close due days.

        The lines are counted, and the stream's clock and the dropped lines
        observed, in the pass that writes the totals; no copy of them is kept.
        """
        # an observed part of a plan must run even when it turns out to hold no rows
        batch.sparkSession.conf.set(
            "spark.sql.adaptive.optimizer.excludedRules",
            "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation",
        )
        fetched, posts_seen, charts_seen = Observation(), Observation(), Observation()
        lines = batch.where(F.col("fetched_at").isNotNull()).observe(fetched, F.max("fetched_at").alias("clock"))
        post_rows = lines.where(F.col("kind") == "post_lines").select("source", "line", "fetched_at")
        board_rows = lines.where(F.col("kind") == "board_lines").select("line", "fetched_at")
        # a batch that is run again must find the days open that it closed itself
        closed = F.broadcast(self._closed_days(batch_id).withColumn("is_closed", F.lit(True)))
        in_time = (F.col("fetched_at") < deadline(F.col("day"), self.lateness_days)) & F.col(
            "is_closed"
        ).isNull()
        n_late = F.count(F.when(~in_time, True)).alias("late")

        dated = (
            posts.dated_posts(post_rows, self.tables.feed_sources, board_rows)
            .join(closed, "day", "left")
            .observe(posts_seen, n_late)
        )
        partial = (
            count_terms(dated.where(in_time), self.dictionary, small=self.lookup_small)
            .where(F.col("pos").isin(*COUNTED_TAGS))
            .select("feed", "day", "term", "n")
        )
        # one file per day and task, a busy day split
        writers.write_day_parquet(
            writers.grouped(partial.withColumn("batch_id", F.lit(batch_id)), "day"),
            self._path("partial_counts"),
            ("batch_id", "day"),
        )
        n_dropped = posts_seen.get["late"]

        if self.mode == "scores":
            chart_rows = batch.where((F.col("kind") == "chart_lines") & F.col("fetched_at").isNotNull())
            parsed = (
                charts.parse_chart_lines(chart_rows.select("chart", "line", "fetched_at"))
                .where(F.col("readable"))
                .join(closed, "day", "left")
                .observe(charts_seen, n_late)
            )
            kept = charts.daily_charts(parsed.where(in_time).select("chart", "line"))
            writers.write_day_parquet(
                writers.grouped(kept.withColumn("batch_id", F.lit(batch_id)), "day"),
                self._path("partial_charts"),
                ("batch_id", "day"),
            )
            n_dropped += charts_seen.get["late"]

        self.spark.createDataFrame(
            [(batch_id, fetched.get["clock"], n_dropped)], _PROGRESS_SCHEMA
        ).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "batch_id"
        ).parquet(self._path("progress"))
        if self.close_early:
            self.close_due_days()

    # -- closing days --------------------------------------------------------
    def clock(self):
        """The latest fetch time seen by the stream so far."""
        return self._read("progress", _PROGRESS_SCHEMA).agg(F.max("clock")).first()[0]

    def dropped_lines(self) -> int:
        """Lines dropped so far because they arrived after their day's bound or its closing."""
        progress = self._read("progress", _PROGRESS_SCHEMA)
        return progress.agg(F.coalesce(F.sum("n_dropped"), F.lit(0))).first()[0]

    def close_due_days(self, close_all: bool = False) -> None:
        """Emit every open day whose lateness bound the clock has reached (all open days
        when ``close_all``, e.g. once a finite input has been read completely)."""
        progress = self._read("progress", _PROGRESS_SCHEMA)
        clock, batch_id = progress.agg(F.max("clock"), F.max("batch_id")).first()
        if clock is None:
            return
        counts = self._read("partial_counts", _COUNTS_SCHEMA)
        days = counts.select("day")
        chart_part = None
        if self.mode == "scores":
            chart_part = self._read("partial_charts", _CHARTS_SCHEMA)
            days = days.unionByName(chart_part.select("day"))
        due = days.distinct().join(F.broadcast(self._closed_days()), "day", "left_anti")
        if not close_all:
            # a day closes once the clock has passed its bound by the allowed disorder
            closing = deadline(F.col("day"), self.lateness_days) + F.make_dt_interval(
                F.lit(0), F.lit(self.disorder_hours)
            )
            due = due.where(closing <= F.lit(clock))
        # freeze the set of days closed by this call before writing anything
        due = F.broadcast(due.checkpoint())
        whole = (
            counts.join(due, "day")
            .groupBy("feed", "day", "term")
            .agg(F.sum("n").cast("bigint").alias("n"))
        )
        day_counts = whole.where(F.col("n") >= terms.feed_threshold())
        if self.mode == "counts":
            finished = day_counts
        else:
            day_charts = chart_part.join(due, "day").drop("batch_id")
            hits = scoring.dictionary_hits(
                terms.merged_term_counts(day_counts), self.dictionary, small=self.small
            )
            finished = scoring.daily_score(
                scoring.mention_score(hits),
                scoring.chart_score(day_charts, self.dictionary, small=self.small),
                catalog.entity_labels(self.tables.label_lines),
            )
        # else every task would write a file for each day
        writers.write_day_parquet(writers.grouped(finished, "day"), self.output)
        due.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(
            self._path("closed")
        )


_PROGRESS_SCHEMA = "batch_id long, clock timestamp_ntz, n_dropped long"
_COUNTS_SCHEMA = "feed string, term string, n long, batch_id long, day date"
_CHARTS_SCHEMA = "chart string, rank double, title string, batch_id long, day date"


def run_stream(
    spark: SparkSession,
    folder: str,
    mode: str,
    state_root: str | None = None,
    output: str | None = None,
    lateness_days: int = LATENESS_DAYS,
    max_files_per_trigger: int | None = None,
    close_all: bool = True,
    disorder_hours: int = 0,
    paths: dict[str, str] | None = None,
) -> DataFrame:
    """Read all lines currently available as a stream, update the state and return the output.

    With ``close_all`` the input is taken as complete: days stay open until all
    of it is read, whatever the order of its lines, and are then emitted.
    Otherwise a day is emitted as soon as its bound has passed.
    Calling again with the same ``state_root`` resumes from the checkpoint.
    ``paths`` maps a streamed table (post_lines, board_lines, chart_lines) to
    the folder its files arrive in; the catalog tables are read from
    ``folder``.
    """
    base = state_root or f"{checkpoint_dir(spark).rstrip('/')}/streams/{mode}-{uuid.uuid4().hex}"
    out = output or f"{base}/output"
    state = DailyStreamState(
        spark, folder, f"{base}/state", out, mode, lateness_days, disorder_hours, close_early=not close_all
    )
    kinds = STREAMED if mode == "scores" else ("post_lines", "board_lines")
    query = (
        line_stream(spark, folder, kinds, max_files_per_trigger, paths)
        .writeStream.foreachBatch(state.process_batch)
        .option("checkpointLocation", f"{base}/offsets")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if close_all:
        state.close_due_days(close_all=True)
    return writers.read_parquet_or_empty(spark, out, _OUTPUT_SCHEMAS[mode])


_OUTPUT_SCHEMAS = {
    "counts": "feed string, term string, n long, day date",
    "scores": "entity_id long, name string, score double, day date",
}
