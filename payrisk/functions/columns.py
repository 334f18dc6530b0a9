"""Column expressions shared by the operators.

All of them are built from Spark built-in functions, so they stay inside
whole-stage code generation; none of them evaluates Python per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped around text values: space, tab, newline, carriage return, form feed, vertical tab.
WHITESPACE = " \t\n\r\f\x0b"
# A decimal number as text: optional sign, digits with an optional point, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An integer as text.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Timestamp text accepted by the history reader: date, 'T' or one space, time, optional fraction.
HISTORY_TS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"
# Request timestamps may also carry a zone offset or 'Z', which is dropped (wall clock kept).
REQUEST_TS_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space, tabs and newlines included."""
    return F.btrim(col(c), F.lit(WHITESPACE))


def parse_number(c: str | Column) -> Column:
    """Text holding a decimal number (surrounding white space allowed) as DOUBLE, else null."""
    s = strip_ws(c)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def parse_truncated_int(c: str | Column) -> Column:
    """Text holding a number, truncated toward zero to INT; null when empty, unparseable or too large."""
    return parse_number(c).try_cast("int")


def parse_bool(c: str | Column) -> Column:
    """Trimmed 'true' / 'false' in any case as BOOLEAN, else null."""
    s = F.lower(strip_ws(c))
    return F.when(s == "true", F.lit(True)).when(s == "false", F.lit(False))


def parse_history_ts(c: str | Column) -> Column:
    """'yyyy-MM-dd' + 'T' or space + 'HH:mm:ss' + optional fraction as wall-clock TIMESTAMP_NTZ."""
    s = col(c)
    return F.when(
        s.rlike(HISTORY_TS_PATTERN),
        F.regexp_replace(s, "T", " ").try_cast("timestamp_ntz"),
    )


def parse_request_ts(c: str | Column) -> Column:
    """Request timestamp text; a zone offset is dropped and the wall clock kept."""
    s = col(c)
    return F.when(
        s.rlike(REQUEST_TS_PATTERN),
        F.concat_ws(
            " ",
            F.regexp_extract(s, REQUEST_TS_PATTERN, 1),
            F.regexp_extract(s, REQUEST_TS_PATTERN, 2),
        ).try_cast("timestamp_ntz"),
    )


def parse_one_json(text: Column) -> Column:
    """The VARIANT of a text that holds exactly one JSON value, else null.

    Spark's parser stops after the first value; as the only element of a list, anything
    after it makes the text invalid or the list longer.
    """
    items = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    return F.when(F.size(items) == 1, F.get(items, F.lit(0)))


def sigmoid(x: Column) -> Column:
    """1 / (1 + exp(-x)), exact 0 and 1 far in the tails instead of overflow."""
    return F.when(x < -700, F.lit(0.0)).when(x > 700, F.lit(1.0)).otherwise(
        F.lit(1.0) / (F.lit(1.0) + F.exp(-x))
    )


def round4(x: Column) -> Column:
    """Round to 4 decimal places, half up, in a form DuckDB reproduces exactly; non-finite values give null.

    Values too large to have decimal places are kept as they are.
    """
    size = F.abs(x)
    return F.when(size < 9e13, F.floor(x * F.lit(10000.0) + F.lit(0.5)) / F.lit(10000.0)).when(size < float("inf"), x)


def is_missing_text(c: str | Column) -> Column:
    """Null, blank, or 'unknown' in any case counts as missing."""
    s = col(c)
    return s.isNull() | (strip_ws(s) == "") | (F.lower(strip_ws(s)) == "unknown")


def present_text(c: str | Column) -> Column:
    """The value itself when present (see is_missing_text), else null."""
    return F.when(~is_missing_text(c), col(c))


def weighted_mean_of_present(parts: list[Column], weights: tuple, default: Column | None) -> Column:
    """Weighted mean over the non-null parts; `default` when every part is null."""
    num = None
    den = None
    for p, w in zip(parts, weights):
        term_n = F.when(p.isNotNull(), p * F.lit(float(w))).otherwise(F.lit(0.0))
        term_d = F.when(p.isNotNull(), F.lit(float(w))).otherwise(F.lit(0.0))
        num = term_n if num is None else num + term_n
        den = term_d if den is None else den + term_d
    mean = F.when(den > 0, num / den)
    return mean if default is None else F.coalesce(mean, default)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius_km: float) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1 = F.radians(lat1)
    p2 = F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2.0 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def x_log2_x(c: Column) -> Column:
    """c * log2(c), 0 for c = 0."""
    return F.when(c > 0, c * F.log2(c)).otherwise(F.lit(0.0))


LN2 = math.log(2.0)
