"""Scoring requests: JSON bodies checked against the request schemas.

Bodies are parsed once into Spark's VARIANT type, so each field's JSON type
(string, number, boolean, null) is known exactly: a number sent as a quoted
string is told apart from a real number without any Python per row.

Two routes exist.  The full route carries 27 fields, four required
(transactionId, customerId, amount, timestamp).  The short route requires
transactionId, amount, location and device, and is widened to the full shape
with its own defaults.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.functions.columns import parse_one_json, INTEGER_PATTERN, parse_bool, parse_number, parse_request_ts, strip_ws

REQUIRED = object()
_NUMERIC_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
_INTEGER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT)$"


@dataclass(frozen=True)
class Field:
    name: str       # JSON key
    column: str     # output column
    kind: str       # "str", "float" or "int"
    default: object  # REQUIRED, a value, or None


# The full request, in schema order (error messages follow this order).
FULL_FIELDS = (
    Field("transactionId", "transaction_id", "str", REQUIRED),
    Field("customerId", "customer_id", "str", REQUIRED),
    Field("amount", "amount", "float", REQUIRED),
    Field("timestamp", "timestamp", "str", REQUIRED),
    Field("merchant", "merchant", "str", "Unknown"),
    Field("location", "location", "str", ""),
    Field("deviceId", "device_id", "str", "unknown"),
    Field("deviceType", "device_type", "str", ""),
    Field("ipAddress", "ip_address", "str", ""),
    Field("ipState", "ip_state", "str", ""),
    Field("ipCountry", "ip_country", "str", ""),
    Field("isProxyIP", "is_proxy_ip", "str", "FALSE"),
    Field("browserType", "browser_type", "str", ""),
    Field("paymentType", "payment_type", "str", ""),
    Field("cardType", "card_type", "str", ""),
    Field("cvvResult", "cvv_result", "str", ""),
    Field("shippingCountry", "shipping_country", "str", ""),
    Field("billingCountry", "billing_country", "str", ""),
    Field("localHour", "local_hour", "int", None),
    Field("transactionType", "transaction_type", "str", ""),
    Field("transactionMethod", "transaction_method", "str", ""),
    Field("digitalItemCount", "digital_item_count", "int", 0),
    Field("physicalItemCount", "physical_item_count", "int", 0),
    Field("accountAge", "account_age", "int", 0),
    Field("accountCountry", "account_country", "str", ""),
    Field("isRegistered", "is_registered", "str", "FALSE"),
    Field("recentRejects", "recent_rejects", "int", 0),
)

# The short request, in schema order.
SHORT_FIELDS = (
    Field("transactionId", "transaction_id", "str", REQUIRED),
    Field("amount", "amount", "float", REQUIRED),
    Field("location", "location", "str", REQUIRED),
    Field("device", "device_id", "str", REQUIRED),
    Field("customerId", "customer_id", "str", "CUST01"),
    Field("merchant", "merchant", "str", "Unknown"),
    Field("timestamp", "timestamp", "str", None),
    Field("deviceType", "device_type", "str", ""),
    Field("ipCountry", "ip_country", "str", ""),
    Field("isProxyIP", "is_proxy_ip", "str", "FALSE"),
    Field("browserType", "browser_type", "str", ""),
    Field("paymentType", "payment_type", "str", ""),
    Field("cvvResult", "cvv_result", "str", ""),
    Field("shippingCountry", "shipping_country", "str", ""),
    Field("billingCountry", "billing_country", "str", ""),
    Field("accountAge", "account_age", "int", 0),
    Field("recentRejects", "recent_rejects", "int", 0),
)

VALIDATED_COLUMNS = (
    "request_id", "valid", "errors", "transaction_id", "customer_id", "amount", "ts", "local_hour",
    "device_id", "merchant", "location", "device_type", "ip_country", "is_proxy_ip", "browser_type",
    "cvv_result", "shipping_country", "billing_country", "account_age", "recent_rejects",
)
EXPANDED_COLUMNS = (
    "request_id", "valid", "errors", "transaction_id", "customer_id", "amount", "ts", "local_hour",
    "device_id", "location", "merchant", "is_proxy_ip", "account_age", "recent_rejects",
)


def _extract(v: Column, f: Field) -> list[Column]:
    """Per field, computed once: its JSON type name, its text, and its number when numeric."""
    path = f"$.{f.name}"
    cols = [
        F.schema_of_variant(F.try_variant_get(v, path, "variant")).alias(f"_t_{f.name}"),
        F.try_variant_get(v, path, "string").alias(f"_s_{f.name}"),
    ]
    if f.kind != "str":
        cols.append(F.try_variant_get(v, path, "double").alias(f"_d_{f.name}"))
    if f.kind == "int":
        cols.append(F.try_variant_get(v, path, "bigint").alias(f"_i_{f.name}"))
    return cols


def _parsed_field(f: Field) -> tuple[Column, Column, Column]:
    """(absent, ok, value) for one field, from the extracted columns."""
    typ = F.col(f"_t_{f.name}")
    as_string = F.col(f"_s_{f.name}")
    absent = typ.isNull() | (typ == "VOID")
    if f.kind == "str":
        value = F.when(typ == "STRING", as_string)
    elif f.kind == "float":
        value = F.when(typ.rlike(_NUMERIC_TYPE), F.col(f"_d_{f.name}")).when(typ == "STRING", parse_number(as_string))
    else:
        d = F.col(f"_d_{f.name}")
        text = strip_ws(as_string)
        wide = (
            F.when(typ.rlike(_INTEGER_TYPE), F.col(f"_i_{f.name}"))
            .when(typ.rlike(_NUMERIC_TYPE) & (d == F.floor(d)), F.floor(d).try_cast("bigint"))
            .when((typ == "STRING") & text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))
        )
        value = F.when(wide.between(-(2**31), 2**31 - 1), wide.cast("int"))
    return absent, value.isNotNull(), value


def _validate(requests: DataFrame, fields: tuple) -> DataFrame:
    # A JSON object may repeat a key; the last one counts.
    requests.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    v = parse_one_json(F.col("body"))
    parsed = requests.withColumn("_v", v)
    # Inlined from a list of one, so that a later filter (on `valid`, say) reads these columns; else Spark
    # moves it below them and parses the body anew for every field that it depends on.
    found = F.struct(
        F.coalesce(F.schema_of_variant(F.col("_v")).startswith("OBJECT"), F.lit(False)).alias("_object"),
        *[c for f in fields for c in _extract(F.col("_v"), f)],
    )
    extracted = parsed.select(*requests.columns, F.inline(F.array(found)))
    errors = []
    values = {}
    for f in fields:
        absent, ok, value = _parsed_field(f)
        if f.default is REQUIRED:
            errors.append(F.when(absent, F.lit(f"missing:{f.name}")))
        errors.append(F.when(~absent & ~ok, F.lit(f"type:{f.name}")))
        if f.default is REQUIRED or f.default is None:
            values[f.column] = F.when(~absent, value)
        else:
            values[f.column] = F.when(absent, F.lit(f.default)).otherwise(value)
    errs = F.when(F.col("_object"), F.array_compact(F.array(*errors))).otherwise(F.array(F.lit("body")))
    # Errors and the validity flag are columns of their own, so each is evaluated once per row.
    checked = extracted.withColumn("errors", errs).withColumn("valid", F.size("errors") == 0)
    return checked.select(
        *requests.columns,
        "errors",
        "valid",
        *[F.when(F.col("valid"), val).alias(c) for c, val in values.items()],
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Full-route requests checked against the full schema, with defaults filled on valid rows.

    Output: request_id, received_at, valid, errors, every full-request field in snake case,
    and ts parsed from the timestamp text (offset dropped, wall clock kept).
    """
    df = _validate(requests.where(F.col("route") == "check"), FULL_FIELDS)
    return df.withColumn("ts", F.when(F.col("valid"), parse_request_ts(F.col("timestamp"))))


def utc_wall_clock(ts: Column) -> Column:
    """A UTC instant as the wall-clock TIMESTAMP_NTZ it shows in UTC, whatever the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def expand_short_requests(requests: DataFrame) -> DataFrame:
    """Short-route requests validated and widened to the full request shape.

    The time is the timestamp text when given and non-empty, else the moment the
    request was received (UTC wall clock); unparseable text gives null.
    """
    df = _validate(requests.where(F.col("route") == "transaction"), SHORT_FIELDS)
    text = F.col("timestamp")
    ts = F.when(text.isNull() | (text == ""), utc_wall_clock(F.col("received_at"))).otherwise(parse_request_ts(text))
    df = df.withColumn("ts", F.when(F.col("valid"), ts)).withColumn("local_hour", F.lit(None).cast("int"))
    # Fields the short route never carries take the full route's defaults.
    fill = {"ip_address": "", "ip_state": "", "card_type": "", "transaction_type": "", "transaction_method": "",
            "account_country": "", "is_registered": "FALSE"}
    df = df.withColumns({c: F.when(F.col("valid"), F.lit(v)) for c, v in fill.items()})
    df = df.withColumns({c: F.when(F.col("valid"), F.lit(0)) for c in ("digital_item_count", "physical_item_count")})
    return df


def validate_any_route(requests: DataFrame) -> DataFrame:
    """Requests of every route with `valid`, `errors` and their parsed fields; unknown routes are invalid."""
    other = requests.where(~F.col("route").isin("check", "transaction") | F.col("route").isNull()).withColumns(
        {"valid": F.lit(False), "errors": F.array(F.lit("route"))}
    )
    return (
        validate_requests(requests)
        .unionByName(expand_short_requests(requests), allowMissingColumns=True)
        .unionByName(other, allowMissingColumns=True)
    )


def as_transactions(validated: DataFrame) -> DataFrame:
    """Valid requests in the canonical transaction shape used by scoring (text booleans parsed)."""
    return (
        validated.where(F.col("valid"))
        .withColumns(
            {
                "is_proxy_ip": parse_bool(F.col("is_proxy_ip")),
                "is_registered": parse_bool(F.col("is_registered")),
                "account_city": F.lit(None).cast("string"),
                "is_fraud": F.lit(None).cast("int"),
                "source": F.lit(None).cast("string"),
                "is_showcase": F.lit(None).cast("boolean"),
            }
        )
        .drop("errors", "valid", "timestamp", "body", "route")
    )
