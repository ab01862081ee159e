"""Scalar column functions: native Spark expressions, no Python UDFs."""

from starloom.functions.columns import (
    digits_only,
    festival_flag,
    hour_of_day,
    month_number,
    parse_time,
    prefixed_key,
    speed_category,
    time_group,
    to_int,
    weekday_number,
)
