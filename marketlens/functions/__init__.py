"""Column expressions shared by the operators (all built-in Spark functions)."""

from marketlens.functions.columns import (
    TIME_PATTERN,
    clip,
    hours_between,
    parse_time,
    period_label,
    period_start,
    ratio_or_zero,
    round_half_up,
    title_case,
    whole_days,
)

__all__ = [
    "TIME_PATTERN",
    "clip",
    "hours_between",
    "parse_time",
    "period_label",
    "period_start",
    "ratio_or_zero",
    "round_half_up",
    "title_case",
    "whole_days",
]
