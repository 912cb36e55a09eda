"""Reusable column expressions and distributed ordering helpers."""

from meterlens.functions.columns import (
    KNOWN_CODES, any_code_label, hours_between, known_code_label, md5_key,
    month_key, nan_to_null, null_false, season_of_month, try_double,
    whole_days_between,
)

__all__ = [
    "KNOWN_CODES", "any_code_label", "hours_between", "known_code_label", "md5_key",
    "month_key", "nan_to_null", "null_false", "season_of_month", "try_double",
    "whole_days_between",
]
