"""Text patterns of the catalog audit and the genre tokenizer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Size values whose first character lies in the code-point range 'A' to 'z'.
# The range also holds [ \ ] ^ _ and the backquote, which the audit counts too.
SIZE_LETTER_PATTERN = r"^[A-z]"
# Install tiers that start with an ASCII letter or a comma.
INSTALLS_LETTER_PATTERN = r"^[A-Za-z,]"
# Genre words are maximal runs of Unicode letters, digits and '.'; all else separates.
GENRE_SEPARATOR = r"[^\p{L}\p{Nd}.]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _matches(c: Column, pattern: str) -> Column:
    """Regex test where a null cell never matches."""
    return F.coalesce(c.rlike(pattern), F.lit(False))


def type_has_nan(c: Column | str = "type") -> Column:
    """The type text contains ``NaN`` (case-sensitive)."""
    return F.coalesce(_col(c).contains("NaN"), F.lit(False))


def installs_letter_or_comma_led(c: Column | str = "installs") -> Column:
    return _matches(_col(c), INSTALLS_LETTER_PATTERN)


def size_letter_led(c: Column | str = "size") -> Column:
    return _matches(_col(c), SIZE_LETTER_PATTERN)


def genre_tokens(c: Column | str = "genres", separator: str = GENRE_SEPARATOR) -> Column:
    """Array of genre words; a null value gives an array holding one null.

    A leading or trailing separator yields one empty token, as splitting does.
    """
    c = _col(c)
    return F.when(c.isNull(), F.array(F.lit(None).cast("string"))).otherwise(F.split(c, separator, -1))
