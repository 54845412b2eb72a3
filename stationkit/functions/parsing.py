"""Parse the text fields of reading files and catalogue lines into typed columns.

All parsing is built from Spark SQL expressions so it stays inside whole-stage
code generation; nothing here calls Python per row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction, or a bare fraction.
# Exponents, NaN, Infinity and type suffixes such as "1.5d" are not numbers here,
# although Spark's cast to double would accept them.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"

# White space stripped from both ends of a raw value.
WHITESPACE = " \t\n\r\f\u000b"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: str | Column) -> Column:
    """Remove leading and trailing white space."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def parse_decimal(c: str | Column) -> Column:
    """Text read as a decimal number after stripping white space; null if it is not one.

    The sentinel -9999 stays the number -9999, and -0 reads as 0.
    """
    text = strip_text(c)
    # Adding 0.0 turns -0 into 0, so equal numbers are also equal values everywhere.
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double") + F.lit(0.0))


def parse_day(c: str | Column) -> Column:
    """`yyyyMMdd` text read as a date; null unless it names a real calendar day."""
    text = _col(c)
    return F.when(text.rlike(r"^[0-9]{8}\z"), F.try_to_date(text, "yyyyMMdd"))


def fixed_field(line: str | Column, first: int, last: int) -> Column:
    """Characters `first`..`last` (1-based, inclusive) of a fixed-width line, trimmed."""
    return F.trim(F.substring(_col(line), first, last - first + 1))


def fixed_width_columns(
    lines: DataFrame, layout: Mapping[str, tuple[int, int, str]], line: str = "line"
) -> DataFrame:
    """Slice a one-column text table by position into typed columns.

    `layout` maps a column name to (first, last, kind): 1-based inclusive positions and
    "string" (trimmed text) or "double" (a decimal number, null if it is not one).
    """
    cols = []
    for name, (first, last, kind) in layout.items():
        text = fixed_field(line, first, last)
        if kind == "double":
            cols.append(parse_decimal(text).alias(name))
        elif kind == "string":
            cols.append(text.alias(name))
        else:
            raise ValueError(f"unknown column kind {kind!r} for {name}")
    return lines.select(*cols)
