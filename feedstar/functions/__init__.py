"""Column expressions shared by the operators."""

from feedstar.functions.dates import (
    age_days,
    normalize_spaces,
    parse_pubdate_columns,
    pub_date,
    run_stamp,
    weekday_of_date,
    weekday_token,
)
from feedstar.functions.numbers import round_half_away

__all__ = [
    "age_days",
    "normalize_spaces",
    "parse_pubdate_columns",
    "pub_date",
    "round_half_away",
    "run_stamp",
    "weekday_of_date",
    "weekday_token",
]
