"""Column expressions shared by the operators."""

from martlens.functions.rounding import (
    cents,
    exact_mean,
    exact_ratio_pct,
    exact_sum_2dp,
    row_round,
)
from martlens.functions.text import strip_unicode, title_label, title_words
from martlens.functions.timeparse import floor_days_between, parse_timestamp

__all__ = [
    "cents",
    "exact_mean",
    "exact_ratio_pct",
    "exact_sum_2dp",
    "floor_days_between",
    "parse_timestamp",
    "row_round",
    "strip_unicode",
    "title_label",
    "title_words",
]
