"""The scheduled daily job: raw lines in, term counts, charts, dictionary and scores out.

``run_days`` reproduces the whole daily run for one or more days.  Output
folders under ``out_root``:

* ``rejects/posts``, ``rejects/board``, ``rejects/dictionary``: quarantined
  input lines with their reason (Parquet);
* the catalog products of :mod:`hypemeter.plans.catalog_export`, the
  dictionary as ``term TAB entity_id TAB weight`` lines among them;
* ``posts``: the run days' news, forum and board posts (Parquet, by day);
* ``term_counts/feed=<feed>/day=<day>``: ``term, n`` lines, n descending;
* ``term_counts_table``: the same counts as Parquet, read back by the scorer;
* ``board_archive/day=<day>``: the day's board records in one file;
* ``charts/day=<day>``: ``title, rank`` lines;
* ``scores/day=<day>``: ``entity_id TAB name TAB score TAB day`` lines;
* ``scores_table``: the scores as Parquet, partitioned by day;
* ``mention_scores``, ``chart_scores``: the two score parts (Parquet, by day);
* ``simple_scores/day=<day>``: the simple model's ``entity_id, name, score,
  tag, day`` lines.

Every per-day folder of a run day is emptied first and then replaced with
dynamic partition overwrite, so a rerun of a day (after a failure midway, or with late lines) rewrites only
that day, and other days' output is left untouched.  The counts are
written before scoring and read back, which cuts the lineage at the most
expensive stage: a lost executor during scoring never re-tokenizes posts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypemeter.functions.text import double_text
from hypemeter.model import AttentionModel
from hypemeter.plans.catalog_export import export_catalog
from hypemeter.operators import reports, scoring, terms
from hypemeter.plans.session import output_root
from hypemeter.sinks import text as render
from hypemeter.sinks import writers
from hypemeter.sources import catalog, posts
from hypemeter.sources.tables import Tables


FEEDS = ("news", "forum", "board")
COUNTS_SCHEMA = "term string, n long, feed string, day date"
SCORES_SCHEMA = "entity_id long, name string, score double, day date"


def _days(days) -> list[dt.date]:
    if days is None:
        return [dt.date.today()]
    if isinstance(days, (dt.date, str)):
        days = [days]
    return [d if isinstance(d, dt.date) else dt.date.fromisoformat(d) for d in days]


def run_days(
    spark: SparkSession, folder: str, out_root: str | None = None, days=None
) -> DataFrame:
    """Run the daily job for ``days`` (default: today) and return the written scores."""
    model = AttentionModel(Tables(spark, folder))
    with model.kept_dictionary():
        return _run(spark, folder, (out_root or output_root(spark)).rstrip("/"), _days(days), model)


def _clear_days(spark: SparkSession, out: str, run: list[dt.date], frames: dict[str, DataFrame]) -> None:
    """Empty the run days' earlier output; ``frames`` holds what each Parquet output will get."""
    for name, df in frames.items():
        feeds = FEEDS if name == "term_counts_table" else ()
        kept = df.drop("day", "feed") if feeds else df.drop("day")
        fields = ", ".join(f"{c} {t}" for c, t in kept.dtypes)
        writers.empty_day_partitions(spark, f"{out}/{name}", fields, run, feeds)
    writers.empty_day_partitions(spark, f"{out}/term_counts", "line string", run, FEEDS)
    for name in ("board_archive", "charts", "scores", "simple_scores"):
        writers.empty_day_partitions(spark, f"{out}/{name}", "line string", run)


def _run(
    spark: SparkSession, folder: str, out: str, run: list[dt.date], model: AttentionModel
) -> DataFrame:
    tables = model.tables
    day_filter = F.col("day").isin(run)

    # quarantine malformed input instead of failing on it
    rejects = {
        "posts": posts.post_line_rejects(tables.post_lines, tables.feed_sources),
        "board": posts.board_line_rejects(tables.board_lines),
    }
    for name, df in rejects.items():
        df.write.mode("overwrite").parquet(f"{out}/rejects/{name}")

    # the dictionary, weight lists and labels (dictionary rejects included)
    export_catalog(spark, folder, out)

    day_charts = model.charts.where(day_filter)
    _clear_days(
        spark,
        out,
        run,
        {
            "posts": model.dated_posts,
            "term_counts_table": model.feed_counts,
            "mention_scores": spark.createDataFrame([], "entity_id long, score double"),
            "chart_scores": spark.createDataFrame([], "entity_id long, score double"),
            "scores_table": spark.createDataFrame([], SCORES_SCHEMA),
        },
    )

    # the run days' parsed posts
    writers.write_day_parquet(model.dated_posts.where(day_filter), f"{out}/posts")

    # the run days' term counts per feed: Parquet for the scorer, text for people
    writers.write_day_parquet(
        model.feed_counts.where(day_filter), f"{out}/term_counts_table", ("feed", "day")
    )
    written_counts = writers.read_parquet_or_empty(
        spark, f"{out}/term_counts_table", COUNTS_SCHEMA
    ).where(day_filter)
    count_lines = written_counts.select(
        "feed", "day", "n", F.concat("term", F.lit(", "), double_text(F.col("n"))).alias("line")
    )
    writers.write_day_text(
        count_lines, f"{out}/term_counts", ("feed", "day"), (F.desc("n"), F.asc("line"))
    )

    # the board archive and the consolidated charts of the run days
    writers.write_single_day_text(
        posts.board_day_archive(tables.board_lines, run).withColumnRenamed("record", "line"),
        f"{out}/board_archive",
    )
    writers.write_day_text(render.chart_lines_text(day_charts), f"{out}/charts")

    # scores from the written counts
    merged = terms.merged_term_counts(written_counts)
    hits = scoring.dictionary_hits(merged, model.dictionary, small=model.dictionary_small)
    mentions = scoring.mention_score(hits)
    chart_part = scoring.chart_score(day_charts, model.dictionary, small=model.dictionary_small)
    writers.write_day_parquet(mentions, f"{out}/mention_scores")
    writers.write_day_parquet(chart_part, f"{out}/chart_scores")
    scores = scoring.daily_score(mentions, chart_part, model.labels, small=model.labels_small)
    writers.write_day_parquet(scores, f"{out}/scores_table")
    names = catalog.canonical_names(tables.alias_lines)
    for day in run:
        simple = scoring.simple_score(hits, model.dictionary, names, day)
        writers.write_day_text(render.simple_score_lines(simple), f"{out}/simple_scores")
    written_scores = writers.read_parquet_or_empty(
        spark, f"{out}/scores_table", SCORES_SCHEMA
    ).where(day_filter)
    writers.write_day_text(render.score_lines(written_scores), f"{out}/scores")
    return written_scores.select("day", "entity_id", "name", "score")


def days_with_late_lines(spark: SparkSession, folder: str, fetched_after) -> list[dt.date]:
    """Days that received lines after their lateness bound and after ``fetched_after``.

    These are the days whose written output misses lines; the list has one
    entry per calendar day, so collecting it is bounded by the calendar, not
    by the data.
    """
    tables = Tables(spark, folder)
    late = reports.late_arrivals_by_day(tables.post_lines, tables.feed_sources, tables.board_lines)
    recent = late.where(F.col("last_fetched_at") > F.lit(fetched_after).cast("timestamp_ntz"))
    return sorted(r["day"] for r in recent.select("day").distinct().collect())


def rerun_late_days(
    spark: SparkSession, folder: str, out_root: str | None, fetched_after
) -> list[dt.date]:
    """Rerun the daily job for every day that got late lines after ``fetched_after``.

    Each rerun replaces only that day's output.  Returns the days rerun.
    """
    days = days_with_late_lines(spark, folder, fetched_after)
    if days:
        run_days(spark, folder, out_root, days)
    return days
