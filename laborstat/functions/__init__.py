"""Column-level helpers: occupation codes, exact percentages, keyed constants."""

from laborstat.functions.columns import (
    ascii_label,
    col_of,
    distinct_labels,
    keyed_constant,
    occupation_code,
    percent,
    percent_half_up,
    pivot_label,
    strip_blanks,
)

__all__ = [
    "ascii_label",
    "col_of",
    "distinct_labels",
    "keyed_constant",
    "occupation_code",
    "percent",
    "percent_half_up",
    "pivot_label",
    "strip_blanks",
]
