"""Lenient numeric casts from wire text to the property table's types.

The stored table keeps the historic non-ANSI integer cast, where '4.5' baths is stored as 4.
A plain ``cast`` raises on such text under ANSI mode and ``try_cast`` returns NULL, so the
integer part is isolated with a regular expression first.  Both casts are native expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatemill.schema import FLOAT_FIELDS, INTEGER_FIELDS

# Optional sign, integer digits, optional '.' and fraction digits, surrounded by ASCII white
# space.  Group 1 is the sign, group 2 the integer digits.
INTEGER_TEXT = r"^[ \t\n\x0B\f\r]*([+-]?)([0-9]*)(\.[0-9]*)?[ \t\n\x0B\f\r]*\z"

# Optional sign, digits with optional fraction (or a bare fraction), optional exponent.
DECIMAL_TEXT = r"^[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c: Column | str) -> Column:
    """Integer part of decimal text, truncated toward zero; NULL if not a number or too big.

    '4.5' gives 4, '-1.9' gives -1, '.5' gives 0; '', '1e3', '1,200' and '75/mo' give NULL.
    """
    col = _col(c)
    ok = col.rlike(INTEGER_TEXT) & col.rlike("[0-9.]")
    sign = F.regexp_extract(col, INTEGER_TEXT, 1)
    digits = F.regexp_extract(col, INTEGER_TEXT, 2)
    return F.when(ok, F.concat(sign, F.lit("0"), digits).try_cast("int"))


def lenient_float(c: Column | str) -> Column:
    """Nearest 32-bit float of decimal text; NULL for '', 'N/A', '2,5' and other text."""
    col = _col(c)
    return F.when(col.rlike(DECIMAL_TEXT), F.regexp_replace(col, r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+\z", "").try_cast("float"))


def cast_integers(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Cast the count, money, area and year columns with :func:`lenient_int`, in place."""
    return df.withColumns({c: lenient_int(c) for c in (columns or INTEGER_FIELDS)})


def cast_agent_fee(df: DataFrame) -> DataFrame:
    """Cast the buyer's agent fee with :func:`lenient_float`, in place."""
    return df.withColumns({c: lenient_float(c) for c in FLOAT_FIELDS})


# Counts that are published in halves ('4.5' baths, '1.5' stories).
HALF_COUNT_FIELDS = ["baths", "stories"]


def exact_decimal(c: Column | str, precision: int = 4, scale: int = 1) -> Column:
    """Decimal text as ``decimal(precision, scale)``; NULL when it is not a plain decimal."""
    col = _col(c)
    trimmed = F.regexp_replace(col, r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+\z", "")
    return F.when(col.rlike(INTEGER_TEXT) & col.rlike("[0-9]"), trimmed.try_cast(f"decimal({precision},{scale})"))


def type_listing(df: DataFrame, exact_halves: bool = False) -> DataFrame:
    """Both casts in one projection: wire text to the property table's types.

    The stored table truncates counts to integers ('4.5' baths is 4).  With ``exact_halves``
    baths and stories keep their half as ``decimal(4,1)`` instead; other columns are unchanged.
    """
    exprs = {c: lenient_int(c) for c in INTEGER_FIELDS}
    exprs.update({c: lenient_float(c) for c in FLOAT_FIELDS})
    if exact_halves:
        exprs.update({c: exact_decimal(c) for c in HALF_COUNT_FIELDS})
    return df.withColumns(exprs)
