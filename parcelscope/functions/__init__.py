"""Column expressions shared by all jobs (time parsing, durations, distance, bins, rounding)."""

from parcelscope.functions.columns import (
    TIME_PATTERN,
    calendar_days,
    elapsed_days,
    elapsed_hours,
    elapsed_seconds,
    haversine_km,
    is_flag,
    line_value,
    money,
    one_decimal,
    parse_time,
    place_label,
    right_closed_bin,
    round_half_up,
    year_month,
)

__all__ = [
    "TIME_PATTERN",
    "calendar_days",
    "elapsed_days",
    "elapsed_hours",
    "elapsed_seconds",
    "haversine_km",
    "is_flag",
    "line_value",
    "money",
    "one_decimal",
    "parse_time",
    "place_label",
    "right_closed_bin",
    "round_half_up",
    "year_month",
]
