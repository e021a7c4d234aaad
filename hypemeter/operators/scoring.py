"""Entity scores from term counts, the dictionary and chart positions.

For one day, with ``n(t)`` the merged (lower-cased) count of term ``t`` and
``H(e)`` the dictionary rows ``(t, w)`` of entity ``e`` whose term has a count:

* strong(e) = sum of ``n(t)`` over rows of ``H(e)`` with ``w = 1``;
* weak(e)   = when ``H(e)`` has 2 or more rows, the sum over each distinct
  ``w < 1`` of the least ``w * n(t)`` at that weight; otherwise nothing;
* chart(e)  = sum over ``e``'s terms charted that day of ``100 / mean rank``;
* score(e)  = strong + weak + chart, for labelled entities with a part.

Parts are summed as DECIMAL(38, 12), so a score does not depend on the
order in which partitions deliver its parts; results are independent of
partitioning and input order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hypemeter.plans.joins import bounded_broadcast

EXACT = "decimal(38,12)"
STRONG_WEIGHT = 1.0
CHART_POINTS = 100.0
# The dictionary grows with the catalog only (aliases and keywords of known
# entities), never with posts or charts.
DICTIONARY_MAX_ROWS = 2_000_000
LABELS_MAX_ROWS = 2_000_000


def exact_sum(col: Column | str) -> Column:
    """Order-independent sum of doubles (added as decimals), returned as a double."""
    value = F.col(col) if isinstance(col, str) else col
    return F.sum(value.cast(EXACT)).cast("double")


def dictionary_hits(merged: DataFrame, dictionary: DataFrame, small: bool | None = None) -> DataFrame:
    """Merged counts joined to dictionary rows whose term equals the merged term exactly.

    One row per matching pair: (day, entity_id, term, weight, n, points = n * weight).
    """
    dic = bounded_broadcast(
        dictionary.select("term", "entity_id", "weight"), DICTIONARY_MAX_ROWS, small
    )
    return merged.join(dic, "term").select(
        "day",
        "entity_id",
        "term",
        "weight",
        "n",
        (F.col("n") * F.col("weight")).alias("points"),
    )


def _weight_tiers(hits: DataFrame) -> DataFrame:
    """Per day, entity and weight: hit rows, least points, a representative term and
    the entity-day's total hit rows (the corroboration count).

    Hits are clustered once by (day, entity_id); the tier aggregation and the
    entity-day window both reuse that clustering.
    """
    tiers = (
        hits.repartition("day", "entity_id")
        .groupBy("day", "entity_id", "weight")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("points").alias("min_points"),
            exact_sum("points").alias("sum_points"),
            F.min_by("term", F.struct("points", "term")).alias("term"),
        )
    )
    entity_day = Window.partitionBy("day", "entity_id")
    return tiers.withColumn("entity_rows", F.sum("rows").over(entity_day))


def corroborated_tiers(hits: DataFrame) -> DataFrame:
    """Weak tiers (weight < 1) of entity-days with 2 or more hit rows of any weight.

    Columns: day, entity_id, weight, min_points, term (a deterministic
    representative: the tier's term with the least points, then least text).
    """
    return (
        _weight_tiers(hits)
        .where((F.col("weight") < STRONG_WEIGHT) & (F.col("entity_rows") >= 2))
        .select("day", "entity_id", "weight", "min_points", "term")
    )


def mention_parts(hits: DataFrame) -> DataFrame:
    """Per day and entity with a weight-1 hit or a corroborated weak tier: strong and weak."""
    tiers = _weight_tiers(hits)
    strong = F.when(F.col("weight") == STRONG_WEIGHT, F.col("sum_points").cast(EXACT))
    weak = F.when(
        (F.col("weight") < STRONG_WEIGHT) & (F.col("entity_rows") >= 2),
        F.col("min_points").cast(EXACT),
    )
    return (
        tiers.groupBy("day", "entity_id")
        .agg(F.sum(strong).alias("strong"), F.sum(weak).alias("weak"))
        .where(F.col("strong").isNotNull() | F.col("weak").isNotNull())
        .select(
            "day",
            "entity_id",
            F.coalesce("strong", F.lit(0)).cast("double").alias("strong"),
            F.coalesce("weak", F.lit(0)).cast("double").alias("weak"),
        )
    )


def mention_score(hits: DataFrame) -> DataFrame:
    """(day, entity_id, score): alias points plus corroborated weak-tier minima."""
    parts = mention_parts(hits)
    score = (F.col("strong").cast(EXACT) + F.col("weak").cast(EXACT)).cast("double")
    return parts.select("day", "entity_id", score.alias("score"))


def chart_hits(charts: DataFrame, dictionary: DataFrame, small: bool | None = None) -> DataFrame:
    """Chart rows joined to dictionary rows whose term equals the title exactly.

    One row per matching pair: (chart, day, entity_id, term, rank).
    """
    dic = bounded_broadcast(dictionary.select("term", "entity_id"), DICTIONARY_MAX_ROWS, small)
    return charts.join(dic, charts["title"] == dic["term"]).select(
        "chart", "day", "entity_id", "term", "rank"
    )


def title_mean_rank(
    charts: DataFrame, dictionary: DataFrame, small: bool | None = None
) -> DataFrame:
    """Per day, entity and charted name: the mean of the name's non-null ranks that day.

    Titles are averaged once over all charts before the dictionary join, so
    repeated dictionary rows do not change the mean.
    """
    means = charts.groupBy("day", "title").agg(
        (F.sum(F.col("rank").cast(EXACT)) / F.count("rank")).cast("double").alias("mean_rank")
    )
    names = bounded_broadcast(
        dictionary.select("term", "entity_id").distinct(), DICTIONARY_MAX_ROWS, small
    )
    return means.join(names, means["title"] == names["term"]).select(
        "day", "entity_id", "term", "mean_rank"
    )


def chart_score(charts: DataFrame, dictionary: DataFrame, small: bool | None = None) -> DataFrame:
    """(day, entity_id, score): 100 / mean rank summed over the entity's charted names.

    Names whose mean rank is null or 0 add nothing.
    """
    means = title_mean_rank(charts, dictionary, small).where(
        F.col("mean_rank").isNotNull() & (F.col("mean_rank") != 0)
    )
    points = F.lit(CHART_POINTS) / F.col("mean_rank")
    return means.groupBy("day", "entity_id").agg(exact_sum(points).alias("score"))


def score_components(
    mentions: DataFrame, charts_part: DataFrame, labels: DataFrame, small: bool | None = None
) -> DataFrame:
    """Labelled entity-days with a part: strong, weak, chart and their sum.

    ``mentions`` is :func:`mention_parts`, ``charts_part`` is :func:`chart_score`;
    ``small`` is an earlier size verdict for ``labels``.
    """
    parts = mentions.select(
        "day", "entity_id", "strong", "weak", F.lit(None).cast("double").alias("chart")
    ).unionByName(
        charts_part.select(
            "day",
            "entity_id",
            F.lit(None).cast("double").alias("strong"),
            F.lit(None).cast("double").alias("weak"),
            F.col("score").alias("chart"),
        )
    )
    totals = parts.groupBy("day", "entity_id").agg(
        F.coalesce(exact_sum("strong"), F.lit(0.0)).alias("strong"),
        F.coalesce(exact_sum("weak"), F.lit(0.0)).alias("weak"),
        F.coalesce(exact_sum("chart"), F.lit(0.0)).alias("chart"),
    )
    score = (
        F.col("strong").cast(EXACT) + F.col("weak").cast(EXACT) + F.col("chart").cast(EXACT)
    ).cast("double")
    lab = bounded_broadcast(labels.select("entity_id", "name"), LABELS_MAX_ROWS, small)
    return totals.join(lab, "entity_id").select(
        "day", "entity_id", "name", "strong", "weak", "chart", score.alias("score")
    )


def daily_score(
    mentions: DataFrame, charts_part: DataFrame, labels: DataFrame, small: bool | None = None
) -> DataFrame:
    """(day, entity_id, name, score) for labelled entities with at least one part.

    ``mentions`` and ``charts_part`` are (day, entity_id, score) parts.
    """
    parts = mentions.select("day", "entity_id", "score").unionByName(
        charts_part.select("day", "entity_id", "score")
    )
    totals = parts.groupBy("day", "entity_id").agg(exact_sum("score").alias("score"))
    lab = bounded_broadcast(labels.select("entity_id", "name"), LABELS_MAX_ROWS, small)
    return totals.join(lab, "entity_id").select("day", "entity_id", "name", "score")


def simple_score(
    hits: DataFrame,
    dictionary: DataFrame,
    names: DataFrame,
    day,
    prior: float = 1.0,
    threshold: float = 2.0,
    tag: str = "news users",
) -> DataFrame:
    """The simple linear model for one day.

    score = prior x (entity's dictionary rows) + sum of the day's hit points;
    entities scoring above ``threshold`` that have an alias line are named by
    their canonical name.
    """
    priors = dictionary.groupBy("entity_id").agg(
        (F.count(F.lit(1)) * F.lit(prior)).cast(EXACT).alias("part")
    )
    mentions = (
        hits.where(F.col("day") == F.lit(day).cast("date"))
        .groupBy("entity_id")
        .agg(F.sum(F.col("points").cast(EXACT)).alias("part"))
    )
    totals = (
        priors.unionByName(mentions)
        .groupBy("entity_id")
        .agg(F.sum("part").cast("double").alias("score"))
        .where(F.col("score") > threshold)
    )
    # Only entities with dictionary rows have a prior, so the inner join below
    # keeps exactly the ids that have both dictionary rows and an alias line.
    return totals.join(names, "entity_id").select(
        "entity_id",
        "name",
        "score",
        F.lit(tag).alias("tag"),
        F.lit(day).cast("date").alias("day"),
    )
