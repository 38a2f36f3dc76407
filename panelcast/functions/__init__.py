"""Column expressions shared by the operators and jobs."""

from panelcast.functions.columns import (
    as_col,
    calendar_quarter,
    calendar_year,
    days_since_epoch,
    growth_sign,
    nan_to_null,
    normalize_code,
    parse_ymd,
    quarter_end,
    quarter_label,
    quarter_start,
    round_half_even,
    year_to_date,
)

__all__ = [
    "as_col",
    "calendar_quarter",
    "calendar_year",
    "days_since_epoch",
    "growth_sign",
    "nan_to_null",
    "normalize_code",
    "parse_ymd",
    "quarter_end",
    "quarter_label",
    "quarter_start",
    "round_half_even",
    "year_to_date",
]
