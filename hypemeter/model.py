"""The daily attention model over one input folder, as composable lazy DataFrames.

``AttentionModel`` wires the parsers and operators together once: each
property is a lazy DataFrame built from the raw tables, so a query that needs
only the charts never plans the posts, and Catalyst optimizes every query as
one plan from the Parquet scans to the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypemeter.operators import scoring, terms
from hypemeter.operators.tokens import (
    NOUN_LOOKUP_MAX_ROWS,
    PARTICLES,
    count_terms,
    noun_lookup,
    tokenize,
)
from hypemeter.plans.joins import bounded_count, fits_broadcast
from hypemeter.sources import catalog, charts, posts
from hypemeter.sources.tables import Tables


class AttentionModel:
    """Lazy DataFrames of one input folder's posts, dictionary, charts and scores.

    ``chart_cutoffs`` maps a chart to its largest kept rank; ``dropped_charts``
    are left out entirely; ``fold_dictionary_case`` lower-cases dictionary
    terms before they are matched to (lower-cased) mentions.
    """

    def __init__(
        self,
        tables: Tables,
        chart_cutoffs: dict | None = None,
        dropped_charts: tuple[str, ...] = (),
        fold_dictionary_case: bool = False,
    ):
        self.tables = tables
        self.chart_cutoffs = chart_cutoffs
        self.dropped_charts = dropped_charts
        self.fold_dictionary_case = fold_dictionary_case

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, **options) -> "AttentionModel":
        return cls(Tables(spark, folder), **options)

    # -- posts and terms -------------------------------------------------
    @cached_property
    def feed_posts(self) -> DataFrame:
        t = self.tables
        return posts.feed_posts(t.post_lines, t.feed_sources)

    @cached_property
    def board_posts(self) -> DataFrame:
        return posts.board_posts(self.tables.board_lines)

    @cached_property
    def dated_posts(self) -> DataFrame:
        t = self.tables
        return posts.dated_posts(t.post_lines, t.feed_sources, t.board_lines)

    @cached_property
    def tokens(self) -> DataFrame:
        """(feed, day, term, pos), one row per occurrence."""
        return tokenize(self.dated_posts, self.dictionary, small=self.noun_lookup_small)

    @cached_property
    def term_occurrences(self) -> DataFrame:
        """(feed, day, term, pos, n): occurrences per feed, day and term."""
        return count_terms(self.dated_posts, self.dictionary, small=self.noun_lookup_small)

    @cached_property
    def feed_counts(self) -> DataFrame:
        """(feed, day, term, n) with per-feed thresholds."""
        return terms.thresholded_counts(self.term_occurrences)

    @cached_property
    def merged_counts(self) -> DataFrame:
        return terms.merged_term_counts(self.feed_counts)

    # -- catalog ---------------------------------------------------------
    @cached_property
    def dictionary(self) -> DataFrame:
        """All aliases and weighted keywords; read afresh by every job, so catalog updates show."""
        t = self.tables
        return catalog.entity_dictionary(t.alias_lines, t.keyword_lines)

    @contextmanager
    def kept_dictionary(self) -> Iterator[None]:
        """Keep the dictionary computed while a job with many outputs runs, and no longer."""
        self.dictionary = self.dictionary.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            yield
        finally:
            self.dictionary.unpersist()

    @cached_property
    def dictionary_rows(self) -> int:
        """Dictionary rows, counted only up to the broadcast bound."""
        return bounded_count(self.dictionary, scoring.DICTIONARY_MAX_ROWS)

    @cached_property
    def dictionary_small(self) -> bool:
        return self.dictionary_rows <= scoring.DICTIONARY_MAX_ROWS

    @cached_property
    def noun_lookup_small(self) -> bool:
        """The lookup has at most 1 + len(PARTICLES) rows per dictionary row; only when
        that bound is too loose is the lookup itself counted."""
        if self.dictionary_rows * (1 + len(PARTICLES)) <= NOUN_LOOKUP_MAX_ROWS:
            return True
        return fits_broadcast(noun_lookup(self.dictionary), NOUN_LOOKUP_MAX_ROWS)

    @cached_property
    def labels_small(self) -> bool:
        """Labels are at most one row per label line, so the line count bounds them."""
        return fits_broadcast(self.tables.label_lines, scoring.LABELS_MAX_ROWS)

    @cached_property
    def match_dictionary(self) -> DataFrame:
        """The dictionary as matched against mentions (optionally case-folded)."""
        if self.fold_dictionary_case:
            return self.dictionary.withColumn("term", F.lower("term"))
        return self.dictionary

    @cached_property
    def labels(self) -> DataFrame:
        return catalog.entity_labels(self.tables.label_lines)

    # -- charts ----------------------------------------------------------
    @cached_property
    def charts(self) -> DataFrame:
        return charts.daily_charts(
            self.tables.chart_lines, self.chart_cutoffs, self.dropped_charts
        )

    # -- scores ----------------------------------------------------------
    @cached_property
    def hits(self) -> DataFrame:
        return scoring.dictionary_hits(
            self.merged_counts, self.match_dictionary, small=self.dictionary_small
        )

    @cached_property
    def mention_parts(self) -> DataFrame:
        return scoring.mention_parts(self.hits)

    @cached_property
    def mention_score(self) -> DataFrame:
        return scoring.mention_score(self.hits)

    @cached_property
    def chart_score(self) -> DataFrame:
        return scoring.chart_score(self.charts, self.dictionary, small=self.dictionary_small)

    @cached_property
    def daily_score(self) -> DataFrame:
        return scoring.daily_score(
            self.mention_score, self.chart_score, self.labels, small=self.labels_small
        )

    @cached_property
    def score_components(self) -> DataFrame:
        return scoring.score_components(
            self.mention_parts, self.chart_score, self.labels, small=self.labels_small
        )
