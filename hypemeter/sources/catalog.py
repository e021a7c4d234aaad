"""The entity catalog: aliases, weighted keywords, display labels and the dictionary.

* alias lines: comma-separated aliases; the 0-based line number is the
  entity id and the first alias is the canonical name;
* keyword lines: ``term, term, ... TAB weight TAB entity_id``;
* label lines: ``name TAB entity_id``.

The dictionary is a bag of (term, entity_id, weight) rows: every alias at
weight 1.0 plus every keyword at its weight.  Terms keep case and trailing
spaces; only leading ASCII white space is removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypemeter.functions.text import (
    decimal_number,
    java_split,
    once,
    plain_integer,
    strip_leading_space,
)

ALIAS_WEIGHT = 1.0
KEYWORD_MIN_FIELDS = 3
LABEL_MIN_FIELDS = 2


def alias_table(alias_lines: DataFrame) -> DataFrame:
    """One dictionary row per alias field at weight 1.0; entity_id is the line number.

    An empty line gives one empty term; an alias listed twice gives two rows.
    """
    return alias_lines.select(
        F.explode(java_split(F.col("line"), ",")).alias("alias"),
        F.col("line_no").alias("entity_id"),
    ).select(
        strip_leading_space(F.col("alias")).alias("term"),
        "entity_id",
        F.lit(ALIAS_WEIGHT).alias("weight"),
    )


def _parse_keyword_lines(keyword_lines: DataFrame) -> DataFrame:
    fields = java_split(F.col("line"), "\t")
    return (
        keyword_lines.select("*", once(fields).alias("fields"))
        .withColumn("n_fields", F.size("fields"))
        .withColumn("weight", decimal_number(F.get("fields", 1)))
        .withColumn("entity_id", plain_integer(F.get("fields", 2)))
        .withColumn(
            "reason",
            F.when(F.col("n_fields") < KEYWORD_MIN_FIELDS, F.lit("fields"))
            .when(F.col("weight").isNull(), F.lit("weight"))
            .when(F.col("entity_id").isNull(), F.lit("id")),
        )
    )


def keyword_table(keyword_lines: DataFrame) -> DataFrame:
    """One dictionary row per keyword term of each well-formed keyword line.

    A line needs at least 3 TAB fields, a decimal weight and a plain integer
    id; other lines are left to :func:`dictionary_line_rejects`.
    """
    parsed = _parse_keyword_lines(keyword_lines).where(F.col("reason").isNull())
    return parsed.select(
        F.explode(java_split(F.get("fields", 0), ",")).alias("raw_term"),
        "entity_id",
        "weight",
    ).select(strip_leading_space(F.col("raw_term")).alias("term"), "entity_id", "weight")


def entity_dictionary(alias_lines: DataFrame, keyword_lines: DataFrame) -> DataFrame:
    """All alias rows followed by all keyword rows, as a bag: nothing merged or removed."""
    return alias_table(alias_lines).unionByName(keyword_table(keyword_lines))


def _parse_label_lines(label_lines: DataFrame) -> DataFrame:
    fields = java_split(F.col("line"), "\t")
    return (
        label_lines.select("*", once(fields).alias("fields"))
        .withColumn("n_fields", F.size("fields"))
        .withColumn("entity_id", plain_integer(F.get("fields", 1)))
        .withColumn(
            "reason",
            F.when(F.col("n_fields") < LABEL_MIN_FIELDS, F.lit("fields")).when(
                F.col("entity_id").isNull(), F.lit("id")
            ),
        )
    )


def entity_labels(label_lines: DataFrame) -> DataFrame:
    """Distinct (entity_id, name) display labels; malformed lines are rejected.

    An id with two different names keeps both; an exact repeat counts once.
    """
    parsed = _parse_label_lines(label_lines).where(F.col("reason").isNull())
    return parsed.select("entity_id", F.get("fields", 0).alias("name")).distinct()


def dictionary_line_rejects(keyword_lines: DataFrame, label_lines: DataFrame) -> DataFrame:
    """Keyword and label lines the parsers reject, with file and reason."""
    keywords = _parse_keyword_lines(keyword_lines).where(F.col("reason").isNotNull())
    labels = _parse_label_lines(label_lines).where(F.col("reason").isNotNull())
    cols = ["line_no", "line", "reason"]
    return keywords.select(F.lit("keyword").alias("file"), *cols).unionByName(
        labels.select(F.lit("label").alias("file"), *cols)
    )


def canonical_names(alias_lines: DataFrame) -> DataFrame:
    """Each entity named by the text before the first ',' of its alias line, untrimmed."""
    return alias_lines.select(
        F.col("line_no").alias("entity_id"),
        F.substring_index(F.col("line"), ",", 1).alias("name"),
    )


def keyword_weights(keyword_lines: DataFrame) -> DataFrame:
    """(term, weight text) pairs of the keyword groups, without entity ids.

    Lines with fewer than 2 TAB fields are rejected; the weight text is kept
    exactly as written.
    """
    fields = java_split(F.col("line"), "\t")
    parsed = keyword_lines.select(fields.alias("fields")).where(F.size("fields") >= 2)
    return parsed.select(
        F.explode(java_split(F.get("fields", 0), ",")).alias("raw_term"),
        F.get("fields", 1).alias("weight"),
    ).select(strip_leading_space(F.col("raw_term")).alias("term"), "weight")


def name_unit_weights(name_lines: DataFrame) -> DataFrame:
    """Each whole name line, unchanged, with weight 1."""
    return name_lines.select(F.col("line").alias("term"), F.lit(1).alias("weight"))


def name_list_unit_weights(name_lines: DataFrame) -> DataFrame:
    """Each comma-separated name of each line, untrimmed, with weight 1."""
    return name_lines.select(
        F.explode(java_split(F.col("line"), ",")).alias("term"), F.lit(1).alias("weight")
    )


def term_weight_lines(weights: DataFrame, sep: str) -> DataFrame:
    """Render (term, weight) rows as the ``term<sep>weight`` text lines of a weight list."""
    return weights.select(F.concat_ws(sep, "term", F.col("weight").cast("string")).alias("line"))


def merge_term_weights(*weight_lines: DataFrame) -> DataFrame:
    """Merge weight-list text lines into typed (term, weight) rows.

    Each line is split on ','; the term is the first field unchanged and the
    weight the second field read as a decimal number (null when missing or
    not a number).  Nothing is de-duplicated.
    """
    lines = weight_lines[0]
    for more in weight_lines[1:]:
        lines = lines.unionByName(more)
    fields = java_split(F.col("line"), ",")
    return lines.select(fields.alias("fields")).select(
        F.get("fields", 0).alias("term"),
        decimal_number(F.get("fields", 1)).alias("weight"),
    )
