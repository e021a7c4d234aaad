"""Column-level helpers: delimiter splitting, strict dates, number parsing and printing."""

from hypemeter.functions.text import (
    decimal_number,
    double_text,
    java_split,
    once,
    plain_integer,
    regex_literal,
    strict_day,
    strip_leading_space,
)

__all__ = [
    "decimal_number",
    "double_text",
    "java_split",
    "once",
    "plain_integer",
    "regex_literal",
    "strict_day",
    "strip_leading_space",
]
