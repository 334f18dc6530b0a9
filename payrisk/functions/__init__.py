"""Column-level building blocks (parsing, rounding, sigmoid, distances, finiteness)."""

from payrisk.functions.columns import (
    haversine_km,
    is_missing_text,
    parse_bool,
    parse_history_ts,
    parse_number,
    parse_request_ts,
    parse_truncated_int,
    present_text,
    round4,
    sigmoid,
    strip_ws,
    weighted_mean_of_present,
)
from payrisk.functions.finite import null_non_finite

__all__ = [
    "haversine_km",
    "is_missing_text",
    "null_non_finite",
    "parse_bool",
    "parse_history_ts",
    "parse_number",
    "parse_request_ts",
    "parse_truncated_int",
    "present_text",
    "round4",
    "sigmoid",
    "strip_ws",
    "weighted_mean_of_present",
]
