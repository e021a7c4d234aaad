"""Daily scores from text files: crawled feeds, or what earlier jobs wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypemeter.model import AttentionModel
from hypemeter.operators import scoring, terms
from hypemeter.plans.joins import fits_broadcast
from hypemeter.plans.scratch import stored
from hypemeter.sinks import text as render
from hypemeter.sinks import writers
from hypemeter.sources import catalog, outputs, posts
from hypemeter.sources.tables import Tables, TextTables

SCORES_SCHEMA = "entity_id long, name string, score double, day date"


def write_rejects(tables: Tables, out: str) -> None:
    """Put unusable post, board, keyword and label lines aside under ``out``, each with the reason."""
    rejects = {
        "posts": posts.post_line_rejects(tables.post_lines, tables.feed_sources),
        "board": posts.board_line_rejects(tables.board_lines),
        "dictionary": catalog.dictionary_line_rejects(tables.keyword_lines, tables.label_lines),
    }
    for name, lines in rejects.items():
        lines.write.mode("overwrite").parquet(f"{out}/{name}")


def score_crawled_files(spark: SparkSession, folder: str, layout: DataFrame, rejects: str) -> DataFrame:
    """(day, entity_id, name, score) of all days, from a folder of crawled text files.

    See :class:`hypemeter.sources.tables.TextTables` for the folder and
    ``layout``.  Malformed lines go to the folder ``rejects``.
    """
    tables = TextTables(spark, folder, layout)
    # numbering the lines of a file reads it twice, and scoring uses each catalog file several times
    tables.alias_lines = stored(tables.alias_lines, "alias-lines")
    tables.keyword_lines = stored(tables.keyword_lines, "keyword-lines")
    tables.label_lines = stored(tables.label_lines, "label-lines")
    write_rejects(tables, rejects)
    return AttentionModel(tables).daily_score


def write_score_inputs(model: AttentionModel, out: str) -> None:
    """Write all that scoring needs as text: term counts per feed and day, the dictionary, charts per day."""
    lines = writers.grouped(terms.term_count_lines(model.feed_counts), "feed", "day")
    writers.write_day_text(lines, f"{out}/term_counts", ("feed", "day"))
    writers.write_text(render.dictionary_tsv_lines(model.dictionary), f"{out}/dictionary")
    writers.write_day_text(writers.grouped(render.chart_lines_text(model.charts), "day"), f"{out}/charts")


def score_written_files(spark: SparkSession, out: str, labels: DataFrame, days: list | None = None) -> DataFrame:
    """Score from the text that :func:`write_score_inputs` or a daily run left under ``out``.

    Posts and charts are not read again.  The scores go to
    ``scores_table``, by day, and come back from there.  With ``days`` only
    those days' files are read and only their scores replaced.
    """
    counts = outputs.term_count_files(spark, f"{out}/term_counts")
    charts = outputs.chart_files(spark, f"{out}/charts")
    if days is not None:
        counts, charts = (df.where(F.col("day").isin(days)) for df in (counts, charts))
    dictionary = outputs.dictionary_files(spark, f"{out}/dictionary")
    small = fits_broadcast(dictionary, scoring.DICTIONARY_MAX_ROWS)
    hits = scoring.dictionary_hits(terms.merged_term_counts(counts), dictionary, small)
    scores = scoring.daily_score(
        scoring.mention_score(hits), scoring.chart_score(charts, dictionary, small), labels
    )
    writers.write_day_parquet(writers.grouped(scores, "day"), f"{out}/scores_table")
    written = writers.read_parquet_or_empty(spark, f"{out}/scores_table", SCORES_SCHEMA)
    if days is not None:
        written = written.where(F.col("day").isin(days))
    return written.select("day", "entity_id", "name", "score")
