"""Parsing of dirty text fields into typed values, as Spark column expressions.

Exported tables carry numbers as text with blanks, ``NA``/``NaN`` markers,
thousands separators, decimal commas, stray spaces and a trailing ``.0``.
These helpers accept only a plain decimal number (optional sign, digits,
optional point followed by digits) after trimming spaces; anything else is
NULL.  They never raise under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, then optionally a point and digits.
# \z anchors at the very end: Java's $ would also accept a trailing line break.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(text: Column | str) -> Column:
    """True when the text is NULL or empty after trimming spaces."""
    return F.coalesce(F.trim(_col(text)) == F.lit(""), F.lit(True))


def blank_to_null(text: Column | str) -> Column:
    """Trim spaces and turn the empty string into NULL."""
    return F.nullif(F.trim(_col(text)), F.lit(""))


def is_plain_number(text: Column | str) -> Column:
    """True when the trimmed text is a plain decimal number; NULL for NULL text."""
    return F.trim(_col(text)).rlike(PLAIN_NUMBER)


def parse_decimal(text: Column | str, precision: int = 4, scale: int = 1) -> Column:
    """Parse a plain decimal number, rounded half away from zero to ``scale`` places.

    Blank, non-numeric text (``NA``, ``65,4``) and values outside
    ``decimal(precision, scale)`` become NULL.
    """
    t = F.trim(_col(text))
    # Rounding to `scale` places depends only on the first scale + 1 fraction
    # digits, so the rest is cut off before the cast and the result is exact.
    head = F.regexp_extract(t, rf"^[+-]?[0-9]+(\.[0-9]{{1,{scale + 1}}})?", 0)
    wide = head.try_cast(f"decimal(38,{scale + 1})")
    fitted = F.round(wide, scale).try_cast(f"decimal({precision},{scale})")
    return F.when(t.rlike(PLAIN_NUMBER), fitted)


def parse_count(text: Column | str) -> Column:
    """Parse a count: a plain decimal number truncated toward zero to a bigint.

    ``' 107 '`` and ``'12.0'`` parse; blank, ``NaN``, ``1,234`` and any other
    text become NULL, as do values beyond the bigint range.
    """
    t = F.trim(_col(text))
    # Truncation toward zero keeps the signed integer part of the text.
    whole = F.regexp_extract(t, r"^[+-]?[0-9]+", 0)
    return F.when(t.rlike(PLAIN_NUMBER), whole.try_cast("long"))


def unreadable(text: Column | str, parsed: Column) -> Column:
    """True when the text is present and non-blank but could not be parsed."""
    return (~is_blank(text)) & parsed.isNull()
