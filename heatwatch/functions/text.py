"""String clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from heatwatch.functions._col import col_of

# Every character Python's str.isspace() accepts: ASCII tab, line feed,
# vertical tab, form feed, carriage return, the separators U+001C to U+001F,
# space, U+0085, no-break space and the Unicode space separators
# U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_whitespace(c) -> Column:
    """Remove all leading and trailing white space, as ``str.strip()`` does."""
    return F.trim(col_of(c), F.lit(WHITESPACE))


def trim_spaces(c) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and newlines stay."""
    return F.trim(col_of(c))


def lower_description(c, strip: bool = True) -> Column:
    """Lower-case a weather description, then strip it (full profile order)."""
    lowered = F.lower(col_of(c))
    return strip_whitespace(lowered) if strip else lowered


def trim_then_lower(c) -> Column:
    """Trim spaces, then lower-case (compact profile order)."""
    return F.lower(trim_spaces(c))
