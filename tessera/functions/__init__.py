"""Column expressions shared by the analyses. All are built-in Spark expressions (no Python UDFs)."""

from tessera.functions.numeric import half_up_ratio, money, whole_part_score
from tessera.functions.text import strip_ws, tokens, upper_code
from tessera.functions.time import (calendar_days_between, epoch_to_ntz, epoch_utc_date, epoch_utc_year,
                                    parse_minute_timestamp)
from tessera.functions.bands import age_band_four, age_band_five, first_matching_label
from tessera.functions.format import two_decimals, two_decimals_or_na

__all__ = [
    "half_up_ratio", "money", "whole_part_score",
    "strip_ws", "tokens", "upper_code",
    "calendar_days_between", "epoch_to_ntz", "epoch_utc_date", "epoch_utc_year", "parse_minute_timestamp",
    "age_band_four", "age_band_five", "first_matching_label",
    "two_decimals", "two_decimals_or_na",
]
