"""Parsing of stay and patient numbers held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around uploaded values: spaces, tabs, CR and LF.
_EDGE_SPACE = r"^[ \t\r\n]+|[ \t\r\n]+$"
_DIGITS = r"^[0-9]+$"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    return F.regexp_replace(col(c), _EDGE_SPACE, "")


def digits_id(c: Column | str) -> Column:
    """All-ASCII-digit text to its integer value (0 allowed, ``007`` is 7)."""
    v = strip_space(c)
    return F.when(v.rlike(_DIGITS), v.try_cast("long"))


def positive_id(c: Column | str) -> Column:
    """As :func:`digits_id`, but only values above 0."""
    v = digits_id(c)
    return F.when(v > 0, v)


def lenient_id(c: Column | str) -> Column:
    """A decimal number (exponents allowed) truncated toward zero, kept when
    above 0.  ``nan``, ``inf``, empty text and non-numbers give null."""
    v = strip_space(c)
    # Plain numbers keep their integer digits, which a double would round.
    whole = F.when(v.rlike(r"^[+]?[0-9]+([.][0-9]*)?$"), F.regexp_extract(v, "[0-9]+", 0).try_cast("long")).when(
        v.rlike(r"^[+]?([0-9]+[.]?[0-9]*|[.][0-9]+)[eE][+-]?[0-9]+$"), F.floor(v.try_cast("decimal(38,18)")).try_cast("long"))
    return F.when(whole > 0, whole)


def numeric_key(c: Column | str) -> Column:
    """Text to an integer join key, so ``0001002395`` joins ``1002395``.

    ``12.0`` gives 12; fractional, signed-junk and non-numeric text give null.
    """
    v = F.trim(col(c))
    return F.when(v.rlike(r"^[+-]?[0-9]+([.]0*)?$"), F.regexp_extract(v, "^[+-]?[0-9]+", 0).try_cast("long"))


def split_ids(c: Column | str) -> Column:
    """A comma-separated list to the array of its valid positive numbers."""
    pieces = F.split(col(c), ",")
    return F.filter(F.transform(pieces, lambda p: positive_id(p)), lambda v: v.isNotNull())
