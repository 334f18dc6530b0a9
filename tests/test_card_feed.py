"""The card feed's way to conformed rows, on made-up rows with values worked out by hand."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from payrisk.operators.feeds import SNAPSHOT_ATTRIBUTES, cohort_transactions, conform_card_feed, enrich_with_accounts, fraud_cohort, label_fraud, latest_account_snapshot

CARD = (
    "transactionID string, accountID string, transactionAmountUSD double, localHour double, transactionDate int, transactionTime int, "
    "transactionDeviceId string, transactionDeviceType string, browserType string, paymentInstrumentType string, cardType string, "
    "transactionIPaddress string, ipState string, ipCountryCode string, isProxyIP string, cvvVerifyResult string, paymentBillingCountryCode string, "
    "shippingCity string, shippingCountry string, transactionType string, transactionMethod string, purchaseProductType string, "
    "digitalItemCount double, physicalItemCount double"
)
ACCOUNTS = (
    "accountID string, transactionDate int, accountCity string, accountState string, accountCountry string, accountAge double, "
    "isUserRegistered string, numPaymentRejects1dPerUser double"
)


def test_conformed_card_rows(spark):
    full = ("t1", "a", 12.5, 7.0, 20240105, 90501, "dev", "P", "C", "C", "V", "10.1", "Ohio", "us", "TRUE", "M", "US", "Rome", "IT", "buy", "web", "toys", 1.9, 2.0)
    card = spark.createDataFrame([full, ("t2", "b", *[None] * 22)], CARD)
    accounts = spark.createDataFrame([
        ("a", 20240101, "Old", "O", "XX", 1.0, "FALSE", 9.0), ("a", 20240301, "New", "N", "IT", 40.7, "TRUE", 2.0), ("a", None, "None", "N", "YY", 5.0, "FALSE", 7.0),
    ], ACCOUNTS)
    labelled = label_fraud(card, spark.createDataFrame([("t1",), ("t1",), ("x",)], "transactionID string"))
    first, second = conform_card_feed(enrich_with_accounts(labelled, latest_account_snapshot(accounts))).orderBy("transaction_id").collect()
    given = {
        "customer_id": "a", "amount": 12.5, "ts": datetime(2024, 1, 5, 9, 5, 1), "local_hour": 7, "device_id": "dev", "ip_country": "us", "cvv_result": "M", "card_type": "Unknown",
        "location": "Rome", "merchant": "toys", "digital_item_count": 1, "account_city": "New", "account_country": "IT", "account_age": 40, "recent_rejects": 2, "is_fraud": 1,
    }
    assert {c: first[c] for c in given} == given
    filled = {
        "customer_id": "b", "amount": None, "ts": None, "local_hour": None, "device_id": "unknown", "device_type": "Unknown", "ip_country": "", "is_proxy_ip": "FALSE",
        "location": "", "merchant": "Unknown", "digital_item_count": 0, "account_city": "", "account_age": 0, "is_registered": "FALSE", "is_fraud": 0,
    }
    assert {c: second[c] for c in filled} == filled


def test_rows_of_the_first_fraud_accounts(spark):
    rows = [(f"{a}{k}", a, int(k == 0 and a != "b")) for a, n in (("d", 4), ("a", 3), ("b", 5), ("c", 4), ("e", 6)) for k in range(n)]
    labelled = spark.createDataFrame(rows, "transactionID string, accountID string, is_fraud int")
    cohort = fraud_cohort(labelled)
    assert {tuple(r) for r in cohort.collect()} == {("c", 4, 1), ("d", 4, 1), ("e", 6, 1)}
    assert sorted(r.transactionID for r in cohort_transactions(labelled, cohort, 2).collect()) == [f"{a}{k}" for a in "cd" for k in range(4)]


def test_a_busy_account_is_split_over_tasks(spark, capsys):
    """One made-up account with nearly all rows; sizes from which Spark splits are lowered to fit."""
    sizes = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in sizes}
    card = spark.range(0, 40_000, 1, 8).select(F.when(F.col("id") % 100 > 0, "busy").otherwise(F.col("id").cast("string")).alias("accountID"), F.col("id").alias("n"))
    accounts = spark.range(500).select(
        F.when(F.col("id") == 0, "busy").otherwise((F.col("id") * 100).cast("string")).alias("accountID"), F.lit(20240101).alias("transactionDate"),
        *(F.lit("x").alias(c) for c in SNAPSHOT_ATTRIBUTES),
    )
    try:
        for k, v in sizes.items():
            spark.conf.set(k, v)
        joined = enrich_with_accounts(card, latest_account_snapshot(accounts))
        assert len(joined.collect()) == 40_000
        joined.explain()
        assert "skew=true" in capsys.readouterr().out
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
