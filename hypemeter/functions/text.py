"""Column expressions that reproduce the raw-line conventions of the crawled feeds.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex metacharacters that must be escaped to match a delimiter literally.
_REGEX_META = r"([\\\^\$\.\|\?\*\+\(\)\[\]\{\}])"


def regex_literal(sep: Column | str) -> Column:
    """A regex that matches ``sep`` literally (a column or a Python string)."""
    if isinstance(sep, str):
        sep = F.lit(sep)
    return F.regexp_replace(sep, _REGEX_META, r"\\$1")


def java_split(text: Column, sep: Column | str) -> Column:
    """Split ``text`` on a literal delimiter the way ``String.split`` does on the JVM.

    Matches are taken left to right ('a§§§' on '§§' gives ['a', '§']), trailing
    empty fields are dropped, leading and inner empty fields stay, and a text
    with no delimiter (the empty line included) stays one field.
    """
    parts = F.split(text, regex_literal(sep), -1)
    last_filled = F.array_max(F.transform(parts, lambda x, i: F.when(x != "", i + 1)))
    keep = F.when(F.size(parts) <= 1, 1).otherwise(F.coalesce(last_filled, F.lit(0)))
    # most lines end with a filled field; only the others need the trimming scan
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(F.get(parts, F.size(parts) - 1) != "", parts)
        .otherwise(F.slice(parts, 1, keep))
    )


def strict_day(text: Column) -> Column:
    """The date of ``text`` only when it is exactly ``yyyy-MM-dd`` and a real date, else null.

    ' 2024-3-5', '2024/03/05', '2024-02-30' and a trailing carriage return all give null.
    """
    return F.when(
        text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, "yyyy-MM-dd")
    )


def strip_leading_space(text: Column) -> Column:
    """Remove leading ASCII white space (space, tab, CR, LF, FF, VT); keep everything else."""
    return F.regexp_replace(text, r"^\s+", "")


_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def decimal_number(text: Column) -> Column:
    """``text`` read as a decimal number once surrounding white space is removed, else null.

    '0.5 ' is 0.5; '0,5', 'high', 'NEW', '-' and the empty string are null.
    """
    core = F.regexp_replace(text, r"^\s+|\s+\z", "")
    return F.when(core.rlike(_DECIMAL), core.try_cast("double"))


def plain_integer(text: Column) -> Column:
    """``text`` as a BIGINT when it is an optional sign followed by digits only, else null."""
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("bigint"))


def double_text(value: Column) -> Column:
    """A number printed as a JVM double: 3 -> '3.0', 10000000 -> '1.0E7', 0.25 -> '0.25'."""
    return value.cast("double").cast("string")


def once(value: Column) -> Column:
    """Evaluate an expensive column once per row, even when later filters use it.

    The optimizer copies a projected expression into every filter pushed
    below the projection; a one-element ``explode`` is a generator, which
    filters on its output cannot cross, so the expression runs once.  Use it
    in a ``select`` (one generator per select).
    """
    return F.explode(F.array(value))
