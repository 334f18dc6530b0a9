"""The canonical transaction table and the names it has in each input."""

from __future__ import annotations

from pyspark.sql import types as T

# Canonical columns (snake case) with their types, in table order.
CANONICAL = (
    ("transaction_id", T.StringType()),
    ("customer_id", T.StringType()),
    ("amount", T.DoubleType()),
    ("ts", T.TimestampNTZType()),
    ("local_hour", T.IntegerType()),
    ("device_id", T.StringType()),
    ("device_type", T.StringType()),
    ("ip_address", T.StringType()),
    ("ip_state", T.StringType()),
    ("ip_country", T.StringType()),
    ("is_proxy_ip", T.BooleanType()),
    ("browser_type", T.StringType()),
    ("payment_type", T.StringType()),
    ("card_type", T.StringType()),
    ("cvv_result", T.StringType()),
    ("location", T.StringType()),
    ("shipping_country", T.StringType()),
    ("billing_country", T.StringType()),
    ("merchant", T.StringType()),
    ("transaction_type", T.StringType()),
    ("transaction_method", T.StringType()),
    ("digital_item_count", T.IntegerType()),
    ("physical_item_count", T.IntegerType()),
    ("account_city", T.StringType()),
    ("account_country", T.StringType()),
    ("account_age", T.IntegerType()),
    ("is_registered", T.BooleanType()),
    ("recent_rejects", T.IntegerType()),
    ("is_fraud", T.IntegerType()),
    ("source", T.StringType()),
    ("is_showcase", T.BooleanType()),
)
CANONICAL_NAMES = tuple(n for n, _ in CANONICAL)
CANONICAL_TYPES = dict(CANONICAL)

# Header names of the labelled history file, in file order, and their canonical names.
HISTORY_HEADER = (
    "transactionId", "customerId", "amount", "timestamp", "localHour", "deviceId", "deviceType",
    "ipAddress", "ipState", "ipCountry", "isProxyIP", "browserType", "paymentType", "cardType",
    "cvvResult", "location", "shippingCountry", "billingCountry", "merchant", "transactionType",
    "transactionMethod", "digitalItemCount", "physicalItemCount", "accountCity", "accountCountry",
    "accountAge", "isRegistered", "recentRejects", "isFraud", "source", "isShowcase",
)
HISTORY_TO_CANONICAL = dict(zip(HISTORY_HEADER, CANONICAL_NAMES))

INT_COLUMNS = ("local_hour", "digital_item_count", "physical_item_count", "account_age", "recent_rejects", "is_fraud")
BOOL_COLUMNS = ("is_proxy_ip", "is_registered", "is_showcase")

# The 29 columns the card feed produces (the canonical set without source and is_showcase),
# with text booleans as the feed writes them.
CONFORMED = tuple(
    (n, T.StringType() if n in ("is_proxy_ip", "is_registered") else t)
    for n, t in CANONICAL
    if n not in ("source", "is_showcase")
)
CONFORMED_NAMES = tuple(n for n, _ in CONFORMED)


def history_text_schema() -> T.StructType:
    """The history file as read: every column text."""
    return T.StructType([T.StructField(n, T.StringType()) for n in HISTORY_HEADER])
