"""Lenient number parsing of catalog text fields.

A text is a number when it is an optional sign followed by digits with an
optional fraction, or a bare fraction: no spaces, no exponent, no thousands
separators. The text ``NaN`` parses to NaN. Anything else, null included, is
not a number and parses to null. The pattern is anchored with ``\\A`` and
``\\z`` so that a trailing newline never passes as the end of the text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"\A[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
WHOLE_PATTERN = r"\A[+-]?([0-9]+([.]0*)?|[.]0+)\z"
INSTALLS_STRIP = "+/,"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number_text(c: Column | str) -> Column:
    """True when the text matches the plain number pattern; null text gives false."""
    return F.coalesce(_col(c).rlike(NUMBER_PATTERN), F.lit(False))


def parse_number(c: Column | str) -> Column:
    """Double for a plain number, NaN for the text NaN, else null."""
    c = _col(c)
    return (
        F.when(is_number_text(c), c.try_cast("double"))
        .when(c == F.lit("NaN"), F.lit(float("nan")))
        .otherwise(F.lit(None).cast("double"))
    )


def parse_whole(c: Column | str) -> Column:
    """Bigint for a plain number whose value is whole (``12``, ``12.0``), else null.

    The integer part is cast from its digits, so large counts keep every digit.
    """
    c = _col(c)
    digits = F.regexp_extract(c, r"\A([+-]?[0-9]*)", 1)
    int_text = F.when(digits.rlike(r"\A[+-]?\z"), F.concat(digits, F.lit("0"))).otherwise(digits)
    return F.when(
        F.coalesce(c.rlike(WHOLE_PATTERN), F.lit(False)), int_text.try_cast("bigint")
    ).otherwise(F.lit(None).cast("bigint"))


def parse_installs(c: Column | str) -> Column:
    """Install tier as a whole number after removing every ``+``, ``/`` and ``,``."""
    return parse_whole(F.translate(_col(c), INSTALLS_STRIP, ""))


def is_missing(c: Column | str) -> Column:
    """True for null and for NaN, the two ways a number can be absent."""
    c = _col(c)
    return c.isNull() | F.isnan(c)
