"""Reference SQL (DuckDB dialect) for reading the labelled history.

Used by the tests as an independent statement of what normalize_transactions
returns; `NORMALIZED_CTE` is the common table expression the other reference
queries start from.
"""

# Strip leading/trailing white space the way the Spark reader does.
_STRIP = "trim({c}, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))"
_NUMBER = "^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _num(c: str) -> str:
    s = _STRIP.format(c=c)
    return f"CASE WHEN regexp_full_match({s}, '{_NUMBER}') THEN TRY_CAST({s} AS DOUBLE) END"


def _int(c: str) -> str:
    return f"TRY_CAST(trunc({_num(c)}) AS INTEGER)"


def _bool(c: str) -> str:
    s = f"lower({_STRIP.format(c=c)})"
    return f"CASE {s} WHEN 'true' THEN true WHEN 'false' THEN false END"


_TS = (
    "CASE WHEN regexp_full_match(\"timestamp\", '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?$') "
    "THEN TRY_CAST(replace(\"timestamp\", 'T', ' ') AS TIMESTAMP) END"
)

NORMALIZED_SELECT = f"""
SELECT
  transactionId AS transaction_id, customerId AS customer_id, {_num('amount')} AS amount, {_TS} AS ts,
  {_int('localHour')} AS local_hour, deviceId AS device_id, deviceType AS device_type, ipAddress AS ip_address,
  ipState AS ip_state, ipCountry AS ip_country, {_bool('isProxyIP')} AS is_proxy_ip, browserType AS browser_type,
  paymentType AS payment_type, cardType AS card_type, cvvResult AS cvv_result, location,
  shippingCountry AS shipping_country, billingCountry AS billing_country, merchant,
  transactionType AS transaction_type, transactionMethod AS transaction_method,
  {_int('digitalItemCount')} AS digital_item_count, {_int('physicalItemCount')} AS physical_item_count,
  accountCity AS account_city, accountCountry AS account_country, {_int('accountAge')} AS account_age,
  {_bool('isRegistered')} AS is_registered, {_int('recentRejects')} AS recent_rejects, {_int('isFraud')} AS is_fraud,
  source, {_bool('isShowcase')} AS is_showcase
FROM txn_history
"""

NORMALIZED_CTE = f"normalized AS ({NORMALIZED_SELECT})"

NORMALIZE_TRANSACTIONS_SQL = NORMALIZED_SELECT
