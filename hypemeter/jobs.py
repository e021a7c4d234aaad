"""Ready-to-run jobs: each takes a SparkSession and an input folder and returns a DataFrame.

The folder holds the raw tables as Parquet (``post_lines``, ``board_lines``,
``chart_lines``, ``alias_lines``, ``keyword_lines``, ``label_lines`` and
``feed_sources``).  Every job reads whole tables and returns a lazy
DataFrame; writing is left to :mod:`hypemeter.sinks` and to the daily run in
:mod:`hypemeter.plans.daily`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypemeter.model import AttentionModel
from hypemeter.operators import clusters, credit, keywords, reports, scoring, terms, trends
from hypemeter.operators.tokens import count_terms, normalize_text, tag_words
from hypemeter.plans.board_table import apply_crawl, read_current_posts
from hypemeter.plans.corrections import correct_late_days, punctual_model
from hypemeter.plans.daily import run_days
from hypemeter.plans.scratch import stored
from hypemeter.plans.session import output_root
from hypemeter.plans.text_scores import score_written_files, write_score_inputs
from hypemeter.sinks import text as render
from hypemeter.sinks.writers import grouped, write_day_parquet
from hypemeter.sources import catalog, posts
from hypemeter.sources.tables import Tables
from hypemeter.streaming.daily import run_stream

# The day the simple scorer and the board archive use when none is given;
# the busiest day of the bundled sample feeds.
SAMPLE_DAY = dt.date(2024, 11, 14)


def _model(spark: SparkSession, folder: str, **options) -> AttentionModel:
    return AttentionModel.from_folder(spark, folder, **options)


# -- parsing ---------------------------------------------------------------
def feed_posts(spark: SparkSession, folder: str) -> DataFrame:
    """News and forum lines parsed into (source, feed, day, title, body, fetched_at)."""
    return _model(spark, folder).feed_posts


def post_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Post lines that give no dated post, with the reason."""
    t = Tables(spark, folder)
    return posts.post_line_rejects(t.post_lines, t.feed_sources)


def board_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Board lines parsed into (post_no, day, title, body, extras, fetched_at)."""
    return _model(spark, folder).board_posts


def board_current_posts(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of every board post, from a table that takes in one year of crawls after another."""
    root = f"{output_root(spark)}/board"
    lines = Tables(spark, folder).board_lines
    year = F.year("fetched_at")
    for row in lines.select(year.alias("year")).distinct().orderBy("year").collect():
        apply_crawl(spark, root, lines.where(year.eqNullSafe(row.year)))
    return read_current_posts(spark, root)


def board_day_archive(spark: SparkSession, folder: str, days=(SAMPLE_DAY,)) -> DataFrame:
    """The run days' board records re-joined by ', '."""
    return posts.board_day_archive(Tables(spark, folder).board_lines, list(days))


def normalize_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Dated news and forum posts with normalized title and body text."""
    p = _model(spark, folder).feed_posts.where(F.col("day").isNotNull())
    return p.select(
        "source",
        "feed",
        "day",
        normalize_text(F.col("title")).alias("title"),
        normalize_text(F.col("body")).alias("body"),
        "fetched_at",
    )


# -- terms -----------------------------------------------------------------
def post_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every term occurrence of every dated post: (feed, day, term, pos)."""
    return _model(spark, folder).tokens


def korean_morphology_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every word of every dated news and forum post with a part-of-speech tag.

    ``post_id`` is a digest of the post, so its words can be put together
    again; posts repeated word for word by one source on one day share it.
    """
    m = _model(spark, folder)
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("source", "day", "title", "body")]
    posts = m.feed_posts.where(F.col("day").isNotNull()).withColumn("post_id", F.md5(F.concat_ws("\n", *parts)))
    return tag_words(
        posts, m.dictionary, keep=("post_id", "feed", "source", "day"), small=m.noun_lookup_small
    )


def news_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Daily news term counts, terms seen more than once."""
    return terms.one_feed_counts(_model(spark, folder).feed_counts, "news")


def forum_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Daily forum term counts, terms seen more than once."""
    return terms.one_feed_counts(_model(spark, folder).feed_counts, "forum")


def board_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Daily board term counts, no threshold."""
    return terms.one_feed_counts(_model(spark, folder).feed_counts, "board")


def merged_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counts of lower-cased terms summed over the three feeds."""
    return _model(spark, folder).merged_counts


def term_count_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed-day's term counts with their competition rank."""
    return terms.term_count_ranking(_model(spark, folder).feed_counts)


def term_counts_text_export(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed-day's counts as 'term, n' lines with n printed as a double."""
    return terms.term_count_lines(_model(spark, folder).feed_counts)


def entity_feed_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed, day and entity: hit rows, alias mentions and weighted mentions."""
    m = _model(spark, folder)
    return reports.entity_feed_mentions(m.feed_counts, m.dictionary, small=m.dictionary_small)


def entity_source_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and entity: distinct sources and feeds using one of its aliases."""
    m = _model(spark, folder)
    occurrences = count_terms(
        m.dated_posts, m.dictionary, keep=("feed", "source", "day"), small=m.noun_lookup_small
    )
    return reports.entity_source_reach(occurrences, m.dictionary, small=m.dictionary_small)


def frequent_unmatched_terms(spark: SparkSession, folder: str, min_count: int = 20) -> DataFrame:
    """Frequent merged terms matching no dictionary term."""
    m = _model(spark, folder)
    return terms.frequent_unmatched_terms(m.merged_counts, m.dictionary, min_count)


def new_terms_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """First day, first count, days counted and total count of each merged term."""
    return terms.new_terms_by_day(_model(spark, folder).merged_counts)


def feed_day_volumes(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and day: posts, term occurrences and distinct terms."""
    m = _model(spark, folder)
    return terms.feed_day_volumes(m.dated_posts, m.term_occurrences)


def approx_distinct_terms_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct terms per feed and day."""
    m = _model(spark, folder)
    return terms.approx_distinct_terms(m.dated_posts, m.tokens)


def approx_top_terms_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """About the 20 most frequent lower-cased terms of each day, from sketches."""
    return terms.approx_top_terms(_model(spark, folder).tokens, 20)


def keyword_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """New keywords for each entity: terms far more frequent in posts that name it."""
    m = _model(spark, folder)
    return keywords.keyword_suggestions(
        m.dated_posts, m.dictionary, small=m.dictionary_small, lookup_small=m.noun_lookup_small
    )


# -- catalog ---------------------------------------------------------------
def alias_table(spark: SparkSession, folder: str) -> DataFrame:
    """Alias dictionary rows at weight 1.0."""
    return catalog.alias_table(Tables(spark, folder).alias_lines)


def keyword_table(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword dictionary rows of well-formed keyword lines."""
    return catalog.keyword_table(Tables(spark, folder).keyword_lines)


def entity_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """The weighted many-to-many dictionary."""
    return _model(spark, folder).dictionary


def dictionary_tuple_text(spark: SparkSession, folder: str) -> DataFrame:
    """The dictionary as '(term,entity_id,weight)' lines."""
    return render.dictionary_tuple_lines(_model(spark, folder).dictionary)


def entity_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (entity_id, name) display labels."""
    return _model(spark, folder).labels


def canonical_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each entity's first alias, the canonical name."""
    return catalog.canonical_names(Tables(spark, folder).alias_lines)


def keyword_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword terms with their weight text, without entity ids."""
    return catalog.keyword_weights(Tables(spark, folder).keyword_lines)


def name_unit_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Each whole alias line with weight 1."""
    return catalog.name_unit_weights(Tables(spark, folder).alias_lines)


def name_list_unit_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Each comma-separated alias, untrimmed, with weight 1."""
    return catalog.name_list_unit_weights(Tables(spark, folder).alias_lines)


def merge_term_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Unit-weight names and keyword weights merged into typed (term, weight) rows."""
    t = Tables(spark, folder)
    names = catalog.term_weight_lines(catalog.name_list_unit_weights(t.alias_lines), ",")
    weights = catalog.term_weight_lines(catalog.keyword_weights(t.keyword_lines), ", ")
    return catalog.merge_term_weights(names, weights)


def dictionary_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected keyword and label lines with the reason."""
    t = Tables(spark, folder)
    return catalog.dictionary_line_rejects(t.keyword_lines, t.label_lines)


def dictionary_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog ids without alias line or label, and blank alias lines."""
    t = Tables(spark, folder)
    return reports.dictionary_orphans(
        t.alias_lines, catalog.keyword_table(t.keyword_lines), catalog.entity_labels(t.label_lines)
    )


def label_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Entities with several display names."""
    return reports.label_conflicts(_model(spark, folder).labels)


def dictionary_term_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionary terms shared by several entities."""
    return reports.dictionary_term_conflicts(_model(spark, folder).dictionary)


def entity_alias_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Connected components of entities sharing dictionary terms."""
    return clusters.alias_clusters(_model(spark, folder).dictionary)


# -- charts ----------------------------------------------------------------
def daily_charts(spark: SparkSession, folder: str) -> DataFrame:
    """All charts consolidated into (chart, day, rank, title), store chart cut to 15."""
    return _model(spark, folder).charts


def chart_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per chart line quality counts."""
    return reports.chart_quality_report(Tables(spark, folder).chart_lines)


def chart_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Chart rows matched to dictionary terms."""
    m = _model(spark, folder)
    return scoring.chart_hits(m.charts, m.dictionary, small=m.dictionary_small)


def title_mean_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Mean chart rank per day, entity and charted name."""
    m = _model(spark, folder)
    return scoring.title_mean_rank(m.charts, m.dictionary, small=m.dictionary_small)


def entity_chart_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Best rank per chart, day and entity."""
    m = _model(spark, folder)
    return reports.chart_positions(
        scoring.chart_hits(m.charts, m.dictionary, small=m.dictionary_small)
    )


def chart_rank_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """How far each entity's best chart position moves between its charted days."""
    return reports.chart_rank_volatility(entity_chart_positions(spark, folder))


def unmatched_chart_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Chart titles matching no dictionary term."""
    m = _model(spark, folder)
    return reports.unmatched_chart_titles(m.charts, m.dictionary, small=m.dictionary_small)


# -- feed monitoring -------------------------------------------------------
def source_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per post source line quality counts."""
    t = Tables(spark, folder)
    return reports.source_quality_report(t.post_lines, t.feed_sources)


def late_arrivals_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per source and day, lines fetched after the day's lateness bound."""
    t = Tables(spark, folder)
    return reports.late_arrivals_by_day(t.post_lines, t.feed_sources, t.board_lines)


# -- scores ----------------------------------------------------------------
def dictionary_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Merged counts matched to dictionary rows, with points."""
    return _model(spark, folder).hits


def corroborated_weak_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Least points per corroborated weak tier."""
    return scoring.corroborated_tiers(_model(spark, folder).hits).drop("term")


def weak_tier_representative(spark: SparkSession, folder: str) -> DataFrame:
    """A deterministic representative term per corroborated weak tier."""
    return scoring.corroborated_tiers(_model(spark, folder).hits).select(
        "day", "entity_id", "weight", "term"
    )


def entity_mention_score(spark: SparkSession, folder: str) -> DataFrame:
    """Mention score per day and entity."""
    return _model(spark, folder).mention_score


def entity_mention_score_casefold(spark: SparkSession, folder: str) -> DataFrame:
    """Mention score with case-folded dictionary terms."""
    return _model(spark, folder, fold_dictionary_case=True).mention_score


def entity_chart_score(spark: SparkSession, folder: str) -> DataFrame:
    """Chart score per day and entity."""
    return _model(spark, folder).chart_score


def entity_daily_score(spark: SparkSession, folder: str) -> DataFrame:
    """Score per day and labelled entity from mentions and chart positions."""
    return _model(spark, folder).daily_score


def entity_daily_score_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """The daily score with the long store chart left out entirely."""
    return _model(spark, folder, dropped_charts=("store_top50",)).daily_score


def entity_score_components(spark: SparkSession, folder: str) -> DataFrame:
    """Daily scores split into alias, corroborated keyword and chart parts."""
    return _model(spark, folder).score_components


def score_text_export(spark: SparkSession, folder: str) -> DataFrame:
    """Daily scores as TAB-separated output lines."""
    return render.score_lines(_model(spark, folder).daily_score)


def entity_simple_score(spark: SparkSession, folder: str, day=SAMPLE_DAY) -> DataFrame:
    """The simple linear model for one day."""
    m = _model(spark, folder)
    names = catalog.canonical_names(m.tables.alias_lines)
    return scoring.simple_score(m.hits, m.dictionary, names, day)


def daily_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's scores with their position."""
    return trends.daily_leaderboard(_model(spark, folder).daily_score)


def top_entities_per_day(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Each day's ten best-scored entities, ties kept."""
    return trends.top_per_day(_model(spark, folder).daily_score, k)


def entity_score_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing seven-day average score."""
    return trends.score_trend(_model(spark, folder).daily_score, 7)


def entity_score_change(spark: SparkSession, folder: str) -> DataFrame:
    """Score change from the previous calendar day."""
    return trends.score_change(_model(spark, folder).daily_score)


def entity_weekly_score(spark: SparkSession, folder: str) -> DataFrame:
    """Score per ISO week."""
    return trends.weekly_score(_model(spark, folder).daily_score)


def entity_score_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Entity-days scoring at least 10 and three times their trailing-week baseline."""
    return trends.score_anomalies(_model(spark, folder).daily_score)


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of each day's scores."""
    return trends.score_quantiles(_model(spark, folder).daily_score)


def keyword_score_effect(spark: SparkSession, folder: str) -> DataFrame:
    """What each weighted keyword adds to its entity's mention score, or takes from it."""
    m = _model(spark, folder)
    m.term_occurrences = count_terms(m.dated_posts, m.dictionary, small=m.noun_lookup_small, runs_first=False)
    aliases = catalog.alias_table(m.tables.alias_lines)
    return keywords.keyword_score_effect(
        m.merged_counts, aliases, catalog.keyword_table(m.tables.keyword_lines), small=m.dictionary_small
    )


def shared_term_credit(spark: SparkSession, folder: str) -> DataFrame:
    """Mentions of terms that several entities share, divided by what else the posts mention."""
    m = _model(spark, folder)
    # equal posts are taken once; all steps up to a post's list of terms then run where the post is
    posts_once = (
        keywords.with_digest(m.dated_posts)
        .groupBy("post", "day", "title", "body")
        .agg(F.count(F.lit(1)).alias("copies"))
        .repartition("post")
    )
    found = count_terms(posts_once, m.dictionary, keep=("post", "day", "copies"), small=m.noun_lookup_small)
    listed = (
        found.groupBy("post", "day", "copies", F.lower("term").alias("term"))
        .agg(F.sum("n").alias("n"))
        .groupBy("post", "day")
        .agg(F.collect_list(F.struct("term", (F.col("n") * F.col("copies")).alias("n"))).alias("terms"))
    )
    return credit.shared_term_credit(listed, m.dictionary)


def mention_chart_lead(spark: SparkSession, folder: str) -> DataFrame:
    """Whether talk about an entity runs ahead of its chart success or follows it."""
    m = _model(spark, folder)
    # both the scores and the days with counted terms come from these, and the posts are read once
    m.merged_counts = stored(m.merged_counts, "merged-counts")
    return credit.mention_chart_lead(m.mention_score, m.chart_score, m.merged_counts, m.charts)


def daily_score_from_written_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Daily scores from the text that the counting, dictionary and chart jobs write, and the labels."""
    out = output_root(spark)
    m = _model(spark, folder)
    write_score_inputs(m, out)
    return score_written_files(spark, out, m.labels)


def late_score_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """The published scores that late lines moved, after putting them right.

    The scores published first are those of the lines that came in time.
    """
    root = f"{output_root(spark)}/scores_table"
    tables = Tables(spark, folder)
    write_day_parquet(grouped(punctual_model(tables).daily_score, "day"), root)
    return correct_late_days(spark, tables, root).select(
        "day", "entity_id", "name", F.col("before").alias("first_score"), F.col("after").alias("final_score")
    )


# -- the daily run -----------------------------------------------------------
def daily_score_run(spark: SparkSession, folder: str, days=(SAMPLE_DAY,)) -> DataFrame:
    """The full daily job for the sample day, written under the session's output folder.

    The scheduled form is :func:`hypemeter.plans.daily.run_days`, whose day
    defaults to today.
    """
    return run_days(spark, folder, None, days)


# -- streams -----------------------------------------------------------------
def streaming_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-feed daily term counts maintained from post and board line streams."""
    return run_stream(spark, folder, "counts").select("feed", "day", "term", "n")


def streaming_daily_score(spark: SparkSession, folder: str) -> DataFrame:
    """Daily entity scores maintained from post, board and chart line streams."""
    return run_stream(spark, folder, "scores").select("day", "entity_id", "name", "score")
