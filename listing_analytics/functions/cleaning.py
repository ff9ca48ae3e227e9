"""Typing of the raw text columns of listing exports, as column expressions.

None of these expressions fails on bad input: text that cannot be read gives
NULL, which matters because Spark runs with ANSI mode on.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from listing_analytics.functions.text import UNICODE_WHITESPACE

# A plain decimal number: optional sign, digits with an optional dot and
# fraction (or a dot and a fraction), optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# Spellings of NaN and infinity that read as those values.
SPECIAL_NUMBER = r"(?i)^[+-]?(nan|inf|infinity)\z"
# The price rule keeps digits and dots, then needs digits with at most one dot.
PRICE_NUMBER = r"^([0-9]+[.]?[0-9]*|[.][0-9]+)\z"

DEFAULT_DATE_FORMAT = "yyyy-MM-dd"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_price(price: Column | str) -> Column:
    """Nightly price text to a 32-bit float.

    Every character that is not an ASCII digit or a dot is deleted, so
    currency signs, separators and minus signs vanish; ``$1,250.00`` is 1250.
    An empty rest or one with two dots is NULL.

    Most prices are a number once dollar signs and commas are gone.  Where that
    starts and ends with a digit and has no exponent or ``x``, the cast reads what
    the rule does; patterns, which take longer, are left to the other texts.
    """
    price = _col(price)
    bare = F.replace(F.replace(price, F.lit("$")), F.lit(","))
    plain = F.left(bare, F.lit(1)).between("0", "9") & F.right(bare, F.lit(1)).between("0", "9")
    for letter in "eExX":
        plain &= ~bare.contains(letter)
    digits = F.regexp_replace(price, "[^0-9.]", "")
    return F.coalesce(
        F.when(plain, bare.try_cast("float")), F.when(digits.rlike(PRICE_NUMBER), digits.try_cast("float"))
    )


def parse_coordinate(text: Column | str) -> Column:
    """Coordinate text to a double; only decimal numbers and NaN/infinity read.

    White space at both ends is ignored.  A decimal comma, ``N/A`` or an empty
    text gives NULL.  There is no range check.

    A text that starts and ends like a decimal number is cast at once: without an
    ``x`` (hexadecimal) the cast then reads decimal numbers only.  Patterns, which
    take far longer, are left to the other texts.
    """
    text = _col(text)
    plain = (
        F.left(text, F.lit(1)).between("+", "9") & F.right(text, F.lit(1)).between(".", "9")
        & ~text.contains("x") & ~text.contains("X")
    )
    trimmed = F.regexp_replace(text, f"^[{UNICODE_WHITESPACE}]+|[{UNICODE_WHITESPACE}]+\\z", "")
    return F.when(plain, text.try_cast("double")).when(
        trimmed.rlike(DECIMAL_NUMBER) | trimmed.rlike(SPECIAL_NUMBER), trimmed.try_cast("double")
    )


def is_finite(value: Column | str) -> Column:
    """True when a double is neither NULL, NaN nor infinite."""
    v = _col(value)
    return v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))


def _date_guard(fmt: str) -> str:
    """Fixed-width regex that a text must match before it is parsed as ``fmt``."""
    out = []
    for ch in fmt:
        out.append("[0-9]" if ch in "yMd" else re.escape(ch))
    return "^" + "".join(out) + r"\z"


def parse_date(text: Column | str, fmt: str = DEFAULT_DATE_FORMAT) -> Column:
    """Strict date parsing: the text must have exactly the format's shape
    (``yyyy-MM-dd`` by default: four digits, hyphen, two, hyphen, two) and
    name a real calendar date; anything else is NULL."""
    t = _col(text)
    return F.when(t.rlike(_date_guard(fmt)), F.try_to_date(t, fmt))


def is_blank(text: Column | str) -> Column:
    """NULL, empty or only Unicode white space."""
    t = _col(text)
    return t.isNull() | t.rlike(f"^[{UNICODE_WHITESPACE}]*\\z")


def location_key(location: Column | str) -> Column:
    """Folds case and spacing variants of a place name to one key.

    Lower-case, every run of white space becomes one space, spaces next to a
    comma go, each comma is followed by one space, and both ends are trimmed.
    """
    s = F.lower(_col(location))
    s = F.regexp_replace(s, f"[{UNICODE_WHITESPACE}]+", " ")
    s = F.regexp_replace(s, " ?, ?", ",")
    s = F.regexp_replace(s, ",", ", ")
    return F.trim(s)
