"""Column expressions, all built from native Spark functions."""

from starload.functions.columns import (
    clean_token,
    collapse_whitespace,
    days_since_1960,
    decode_codes,
    decode_mode,
    decode_visa,
    int_code,
    parse_mmddyyyy,
    parse_yyyymmdd,
    split_city,
    split_state,
    title_case,
    truncate_to,
    upper_codes,
)

__all__ = [
    "clean_token", "collapse_whitespace", "days_since_1960", "decode_codes", "decode_mode", "decode_visa",
    "int_code", "parse_mmddyyyy", "parse_yyyymmdd", "split_city", "split_state", "title_case",
    "truncate_to", "upper_codes",
]
