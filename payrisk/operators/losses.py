"""Fraud losses with subtotals for every combination of merchant, country, device type and month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.functions.columns import strip_ws

ATTRIBUTES = ("merchant", "country", "device_type", "month")

#: Reference statement (DuckDB dialect) over `normalized`, the typed history.
FRAUD_LOSSES_SELECT = """
SELECT grouping(merchant) = 0 AS by_merchant, grouping(country) = 0 AS by_country, grouping(device_type) = 0 AS by_device_type, grouping(month) = 0 AS by_month,
       merchant, country, device_type, month, count(*) AS transactions, count(*) FILTER (is_fraud = 1) AS frauds,
       coalesce(sum(amount) FILTER (is_fraud = 1), 0.0) AS loss, count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) FILTER (is_fraud = 1) AS customers_hit
FROM (SELECT *, CASE WHEN upper(trim(ip_country)) NOT IN ('', 'UNKNOWN') THEN upper(trim(ip_country)) END AS country, date_trunc('month', ts)::DATE AS month
      FROM (SELECT DISTINCT * FROM normalized))
GROUP BY CUBE (merchant, country, device_type, month)
"""


def fraud_losses(history: DataFrame) -> DataFrame:
    """Transactions, frauds, loss and customers for each of the 16 subsets of the attributes.

    by_* tell which attributes a row is for; the others are null, and so is a missing value of one that it is
    for. Rows of `history` alike in every column count once. Customers are told apart within each subset, so their
    numbers don't add up. Rows are first summed by customer and attributes, and only those sums are
    repeated for the subsets, so a busy customer or a common value weighs on no task.
    """
    country = F.upper(strip_ws("ip_country"))
    rows = history.distinct().withColumns({"country": F.when(~country.isin("", "UNKNOWN"), country), "month": F.trunc(F.to_date("ts"), "month")})
    fraud = F.col("is_fraud") == 1
    sums = rows.groupBy(*ATTRIBUTES, "customer_id").agg(
        F.count(F.lit(1)).alias("transactions"), F.count_if(fraud).alias("frauds"), F.coalesce(F.sum(F.when(fraud, F.col("amount"))), F.lit(0.0)).alias("loss")
    )
    subsets = sums.withColumn("subset", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(ATTRIBUTES) - 1))))
    named = {f"by_{c}": F.col("subset").bitwiseAND(2**k) != 0 for k, c in enumerate(ATTRIBUTES)}
    subsets = subsets.withColumns(named).withColumns({c: F.when(F.col(f"by_{c}"), F.col(c)) for c in ATTRIBUTES})
    keys = [*named, *ATTRIBUTES]
    totals = [F.sum(c).alias(c) for c in ("transactions", "frauds", "loss")]
    return subsets.groupBy(*keys, "customer_id").agg(*totals).groupBy(*keys).agg(
        *totals, F.count("customer_id").alias("customers"), F.count_if(F.col("customer_id").isNotNull() & (F.col("frauds") > 0)).alias("customers_hit")
    )
