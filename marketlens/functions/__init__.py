"""Column functions: time parsing, money, exact ratios and event JSON."""

from marketlens.functions.events import decode_json, encode_json, is_one_json_value
from marketlens.functions.money import MONEY, money_ratio, percent, ratio_half_up, to_money
from marketlens.functions.times import (
    is_unparsable_time,
    month_start,
    months_between_starts,
    parse_event_time,
    utc_date,
    week_start,
    whole_seconds,
    year_month_key,
)

__all__ = [
    "MONEY",
    "decode_json",
    "encode_json",
    "is_one_json_value",
    "is_unparsable_time",
    "money_ratio",
    "month_start",
    "months_between_starts",
    "parse_event_time",
    "percent",
    "ratio_half_up",
    "to_money",
    "utc_date",
    "week_start",
    "whole_seconds",
    "year_month_key",
]
