"""Column -> Column building blocks, all built from Spark's own expressions."""

from freespace.functions.clock import (
    floor_minute,
    floor_second,
    is_fresh,
    micros_between,
    parse_observed,
    utc_date,
    utc_day_of_month,
    utc_hour,
)
from freespace.functions.decode import decode_reading, encode_reading, payload_text
from freespace.functions.measures import (
    available_pct,
    integer_id,
    marker_label,
    non_negative,
    round_half_even,
)

__all__ = [
    "available_pct",
    "decode_reading",
    "encode_reading",
    "floor_minute",
    "floor_second",
    "integer_id",
    "is_fresh",
    "marker_label",
    "micros_between",
    "non_negative",
    "parse_observed",
    "payload_text",
    "round_half_even",
    "utc_date",
    "utc_day_of_month",
    "utc_hour",
]
