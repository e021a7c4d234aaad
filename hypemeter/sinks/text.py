"""Rendering rows as the delimited text lines downstream consumers read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hypemeter.functions.text import double_text


def dictionary_tuple_lines(dictionary: DataFrame) -> DataFrame:
    """'(term,entity_id,weight)' lines, weight printed as a double."""
    return dictionary.select(
        F.concat(
            F.lit("("),
            F.col("term"),
            F.lit(","),
            F.col("entity_id").cast("string"),
            F.lit(","),
            double_text(F.col("weight")),
            F.lit(")"),
        ).alias("line")
    )


def fits_one_field(text: Column) -> Column:
    """True when a text can stand in a TAB-separated line: no TAB, CR or LF."""
    return ~text.rlike("[\\t\\r\\n]")


def dictionary_tsv_lines(dictionary: DataFrame) -> DataFrame:
    """'term TAB entity_id TAB weight' lines; terms holding a TAB or line end are left out."""
    return dictionary.where(fits_one_field(F.col("term"))).select(
        F.concat_ws(
            "\t", "term", F.col("entity_id").cast("string"), double_text(F.col("weight"))
        ).alias("line")
    )


def score_lines(scores: DataFrame) -> DataFrame:
    """(day, line) with line = entity_id TAB name TAB score TAB day."""
    return scores.select(
        "day",
        F.concat_ws(
            "\t",
            F.col("entity_id").cast("string"),
            F.col("name"),
            double_text(F.col("score")),
            F.date_format("day", "yyyy-MM-dd"),
        ).alias("line"),
    )


def chart_lines_text(charts: DataFrame) -> DataFrame:
    """(day, line) with line = 'title, rank'; titles holding a TAB or line end are left out."""
    return charts.where(fits_one_field(F.col("title"))).select(
        "day",
        F.concat_ws(", ", F.col("title"), F.coalesce(double_text(F.col("rank")), F.lit(""))).alias(
            "line"
        ),
    )


def simple_score_lines(scores: DataFrame) -> DataFrame:
    """(day, line) with line = 'entity_id, name, score, tag, day'."""
    return scores.select(
        "day",
        F.concat_ws(
            ", ",
            F.col("entity_id").cast("string"),
            F.col("name"),
            double_text(F.col("score")),
            F.col("tag"),
            F.date_format("day", "yyyy-MM-dd"),
        ).alias("line"),
    )
