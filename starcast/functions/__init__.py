"""Column expressions shared by the operators: number parsing, text patterns, statistics."""

from starcast.functions.numbers import is_missing, is_number_text, parse_installs, parse_number, parse_whole
from starcast.functions.text import (
    GENRE_SEPARATOR,
    genre_tokens,
    installs_letter_or_comma_led,
    size_letter_led,
    type_has_nan,
)
from starcast.functions.stats import chart_bin_center, rmse

__all__ = [
    "GENRE_SEPARATOR",
    "chart_bin_center",
    "genre_tokens",
    "installs_letter_or_comma_led",
    "is_missing",
    "is_number_text",
    "parse_installs",
    "parse_number",
    "parse_whole",
    "rmse",
    "size_letter_led",
    "type_has_nan",
]
