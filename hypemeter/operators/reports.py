"""Monitoring and catalog-maintenance reports over the raw feeds and the dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hypemeter.plans.joins import bounded_broadcast
from hypemeter.sources.charts import parse_chart_lines
from hypemeter.sources.posts import (
    BOARD_SOURCE,
    board_posts,
    feed_posts,
    split_post_lines,
)

LATENESS_DAYS = 2
DICTIONARY_MAX_ROWS = 2_000_000


def line_key(line):
    """A fixed-size stand-in for a whole line when counting distinct lines.

    SHA-256 keeps the shuffle small for lines of up to 80,000 characters;
    distinct lines collide with negligible probability.
    """
    return F.sha2(line, 256)


def deadline(day, lateness_days: int = LATENESS_DAYS):
    """Midnight (no time zone) of ``day + 1 + lateness_days``: the day's lateness bound."""
    return F.date_add(day, 1 + lateness_days).cast("timestamp_ntz")


def fetched_before_deadline(day, fetched_at, lateness_days: int = LATENESS_DAYS):
    """True when a line was fetched before its day's lateness bound."""
    return fetched_at.cast("timestamp_ntz") < deadline(day, lateness_days)


def source_quality_report(post_lines: DataFrame, feed_sources: DataFrame) -> DataFrame:
    """Per post source: lines, usable posts, bad field counts, bad days, repeats, missing fetch times.

    Lines are first pre-aggregated per (source, line) so repeats are counted
    without moving whole lines through a second shuffle.
    """
    split = split_post_lines(post_lines, feed_sources)
    known = F.col("feed").isNotNull()
    three = F.col("n_fields") == 3
    flags = split.select(
        "source",
        line_key(F.col("line")).alias("line_key"),
        F.when(known & three & F.col("day").isNotNull(), 1).otherwise(0).alias("valid"),
        F.when(known & ~three, 1).otherwise(0).alias("bad_fields"),
        F.when(known & three & F.col("day").isNull(), 1).otherwise(0).alias("bad_day"),
        F.when(F.col("fetched_at").isNull(), 1).otherwise(0).alias("no_fetch"),
    )
    per_line = flags.groupBy("source", "line_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("valid").alias("valid"),
        F.sum("bad_fields").alias("bad_fields"),
        F.sum("bad_day").alias("bad_day"),
        F.sum("no_fetch").alias("no_fetch"),
    )
    return per_line.groupBy("source").agg(
        F.sum("rows").cast("bigint").alias("n_lines"),
        F.sum("valid").cast("bigint").alias("n_valid"),
        F.sum("bad_fields").cast("bigint").alias("n_bad_fields"),
        F.sum("bad_day").cast("bigint").alias("n_bad_day"),
        (F.sum("rows") - F.count(F.lit(1))).cast("bigint").alias("n_repeats"),
        F.sum("no_fetch").cast("bigint").alias("n_no_fetch"),
    )


def chart_quality_report(chart_lines: DataFrame) -> DataFrame:
    """Per chart: lines, unreadable lines, unranked rows, repeats, tied (day, rank) pairs, days."""
    parsed = parse_chart_lines(chart_lines)
    lines = parsed.groupBy("chart", F.col("line").alias("line_key")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(~F.col("readable"), 1).otherwise(0)).alias("bad"),
        F.sum(F.when(F.col("readable") & F.col("rank").isNull(), 1).otherwise(0)).alias("no_rank"),
    )
    per_chart = lines.groupBy("chart").agg(
        F.sum("rows").cast("bigint").alias("n_lines"),
        F.sum("bad").cast("bigint").alias("n_bad"),
        F.sum("no_rank").cast("bigint").alias("n_no_rank"),
        (F.sum("rows") - F.count(F.lit(1))).cast("bigint").alias("n_repeats"),
    )
    readable = parsed.where(F.col("readable"))
    ties = (
        readable.where(F.col("rank").isNotNull())
        .groupBy("chart", "day", "rank")
        .agg(F.countDistinct("title").alias("titles"))
        .where(F.col("titles") >= 2)
        .groupBy("chart")
        .agg(F.count(F.lit(1)).alias("n_ties"))
    )
    days = readable.groupBy("chart").agg(F.countDistinct("day").alias("n_days"))
    return (
        per_chart.join(ties, "chart", "left")
        .join(days, "chart", "left")
        .select(
            "chart",
            "n_lines",
            "n_bad",
            "n_no_rank",
            "n_repeats",
            F.coalesce("n_ties", F.lit(0)).cast("bigint").alias("n_ties"),
            F.coalesce("n_days", F.lit(0)).cast("bigint").alias("n_days"),
        )
    )


def late_arrivals_by_day(
    post_lines: DataFrame,
    feed_sources: DataFrame,
    board_lines: DataFrame,
    lateness_days: int = LATENESS_DAYS,
) -> DataFrame:
    """Per source and day with a late line: valid lines, late lines, latest fetch time.

    A line is late when fetched at or after midnight of day + 1 + lateness.
    """
    posts = feed_posts(post_lines, feed_sources).select("source", "day", "fetched_at")
    board = board_posts(board_lines).select(
        F.lit(BOARD_SOURCE).alias("source"), "day", "fetched_at"
    )
    lines = posts.unionByName(board).where(
        F.col("day").isNotNull() & F.col("fetched_at").isNotNull()
    )
    late = ~fetched_before_deadline(F.col("day"), F.col("fetched_at"), lateness_days)
    return (
        lines.groupBy("source", "day")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.sum(F.when(late, 1).otherwise(0)).cast("bigint").alias("n_late"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
        .where(F.col("n_late") > 0)
    )


def dictionary_orphans(
    alias_lines: DataFrame, keywords: DataFrame, labels: DataFrame
) -> DataFrame:
    """Entity ids with a catalog issue: 'no_alias', 'no_label' or 'blank_alias'."""
    alias_ids = alias_lines.select(F.col("line_no").alias("entity_id"))
    referenced = keywords.select("entity_id").unionByName(labels.select("entity_id")).distinct()
    no_alias = referenced.join(alias_ids, "entity_id", "left_anti").select(
        "entity_id", F.lit("no_alias").alias("issue")
    )
    no_label = (
        alias_ids.join(labels.select("entity_id").distinct(), "entity_id", "left_anti")
        .select("entity_id", F.lit("no_label").alias("issue"))
    )
    blank = alias_lines.where(F.col("line").rlike(r"^\s*\z")).select(
        F.col("line_no").alias("entity_id"), F.lit("blank_alias").alias("issue")
    )
    return no_alias.unionByName(no_label).unionByName(blank).distinct()


def label_conflicts(labels: DataFrame) -> DataFrame:
    """Entities with two or more distinct display names, names sorted by code point."""
    return (
        labels.groupBy("entity_id")
        .agg(F.array_sort(F.collect_set("name")).alias("names"))
        .withColumn("n", F.size("names").cast("int"))
        .where(F.col("n") >= 2)
    )


def dictionary_term_conflicts(dictionary: DataFrame) -> DataFrame:
    """Dictionary terms mapped to two or more distinct entities, with their weight span.

    (term, entity) pairs are de-duplicated before the per-term grouping, so a
    term's group holds one row per entity.
    """
    pairs = dictionary.groupBy("term", "entity_id").agg(
        F.min("weight").alias("lo"), F.max("weight").alias("hi")
    )
    return (
        pairs.groupBy("term")
        .agg(
            F.array_sort(F.collect_list("entity_id")).alias("entity_ids"),
            F.min("lo").alias("min_weight"),
            F.max("hi").alias("max_weight"),
        )
        .withColumn("n_entities", F.size("entity_ids").cast("int"))
        .where(F.col("n_entities") >= 2)
        .select("term", "entity_ids", "n_entities", "min_weight", "max_weight")
    )


def unmatched_chart_titles(
    charts: DataFrame, dictionary: DataFrame, small: bool | None = None
) -> DataFrame:
    """Chart titles equal to no dictionary term: rows, charts, first and last day."""
    terms = bounded_broadcast(
        dictionary.select(F.col("term").alias("title")).distinct(), DICTIONARY_MAX_ROWS, small
    )
    return (
        charts.join(terms, "title", "left_anti")
        .groupBy("title")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.array_sort(F.collect_set("chart")).alias("charts"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )


def chart_positions(hits: DataFrame) -> DataFrame:
    """Best (least) non-null rank per chart, day and entity; 0 counts as a rank."""
    return (
        hits.where(F.col("rank").isNotNull())
        .groupBy("chart", "day", "entity_id")
        .agg(F.min("rank").alias("best_rank"))
    )


def entity_feed_mentions(
    counts: DataFrame, dictionary: DataFrame, small: bool | None = None
) -> DataFrame:
    """Per feed, day and entity: hit rows, weight-1 mentions and weighted mentions.

    Each feed's counts are lower-cased and summed before matching.
    """
    per_feed = counts.groupBy("feed", "day", F.lower("term").alias("term")).agg(
        F.sum("n").alias("n")
    )
    dic = bounded_broadcast(
        dictionary.select("term", "entity_id", "weight"), DICTIONARY_MAX_ROWS, small
    )
    hits = per_feed.join(dic, "term")
    return hits.groupBy("feed", "day", "entity_id").agg(
        F.count(F.lit(1)).alias("n_hits"),
        F.sum(F.when(F.col("weight") == 1.0, F.col("n")).otherwise(0)).cast("bigint").alias("mentions"),
        F.sum((F.col("n") * F.col("weight")).cast("decimal(38,12)")).cast("double").alias("weighted"),
    )


def entity_source_reach(
    occurrences: DataFrame, dictionary: DataFrame, small: bool | None = None
) -> DataFrame:
    """Per day and entity: distinct sources and feeds whose posts use one of its aliases.

    ``occurrences`` is (feed, source, day, term, pos, n).  Terms are
    lower-cased and matched to weight-1 dictionary terms (as mentions are);
    mentions is the number of such occurrences over all sources, with no
    threshold.  Occurrences arrive pre-counted per (source, day, term), so a
    hot entity's occurrences never meet in one task.
    """
    counts = (
        occurrences.where(F.col("pos").isin("Alpha", "Noun"))
        .groupBy("day", "feed", "source", F.lower("term").alias("term"))
        .agg(F.sum("n").alias("n"))
    )
    aliases = bounded_broadcast(
        dictionary.where(F.col("weight") == 1.0).select("term", "entity_id").distinct(),
        DICTIONARY_MAX_ROWS,
        small,
    )
    return (
        counts.join(aliases, "term")
        .groupBy("day", "entity_id")
        .agg(
            F.countDistinct("source").alias("n_sources"),
            F.countDistinct("feed").alias("n_feeds"),
            F.sum("n").cast("bigint").alias("mentions"),
        )
    )


def chart_rank_volatility(positions: DataFrame) -> DataFrame:
    """How far each entity's best position moves from one charted day to the next.

    ``positions`` is (chart, day, entity_id, best_rank); an entity's position
    on a day is its least rank over all charts, and days without one are
    skipped.  An entity with a single charted day has no moves: both are null.
    """
    days = (
        positions.where(F.col("best_rank").isNotNull())
        .groupBy("entity_id", "day")
        .agg(F.min("best_rank").alias("position"))
    )
    before = F.lag("position").over(Window.partitionBy("entity_id").orderBy("day"))
    return (
        days.withColumn("move", F.abs(F.col("position") - before))
        .groupBy("entity_id")
        .agg(
            F.count(F.lit(1)).alias("n_days"),
            F.avg("move").cast("double").alias("mean_move"),
            F.max("move").cast("double").alias("max_move"),
        )
    )
