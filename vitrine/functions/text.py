"""Small text helpers shared by the parsers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as a Unicode-aware text parser sees it: ASCII space and controls,
# every Unicode separator (no-break space, thin spaces, ideographic space), the
# information separators and NEL.
WS = r"[\s\p{Z}\x{1c}-\x{1f}\x{85}]"

# A run of digits; a decimal number; a decimal number with an optional sign.
INT = r"\d+"
DEC = r"\d+(?:\.\d+)?"
NUM = r"-?\d+(?:\.\d+)?"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Trim Unicode white space at both ends (``trim`` only removes U+0020)."""
    return F.regexp_replace(col_of(c), rf"^{WS}+|{WS}+$", "")


def first_match(c: Column | str, pattern: str, group: int = 1) -> Column:
    """Text of the first match's group, or null when nothing matches (or c is null).

    The group must not be able to match the empty string (every pattern here
    starts with ``\\d+``), so an empty extract can only mean "no match".
    """
    return F.nullif(F.regexp_extract(col_of(c), pattern, group), F.lit(""))


def first_number(c: Column | str, pattern: str, dtype: str = "double") -> Column:
    """The first match of a numeric pattern cast to ``dtype``; null when absent."""
    return first_match(c, f"({pattern})").try_cast(dtype)


def all_matches(c: Column | str, pattern: str, group: int = 1) -> Column:
    """Every non-overlapping match's group, left to right; null input gives null."""
    return F.regexp_extract_all(col_of(c), F.lit(pattern), group)


def contains_text(c: Column | str, needle: str) -> Column:
    """Literal substring test (no regex), null-propagating."""
    return F.contains(col_of(c), F.lit(needle))


def strip_leading_zeros(c: Column | str) -> Column:
    """'007' -> '7', '000' -> '0': the decimal spelling of a digit run's value."""
    return F.regexp_replace(col_of(c), r"^0+(?=\d)", "")
