"""Card conforming, cohorts and report roll-ups on made-up rows with hand-worked values."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from payrisk.operators import feeds, reports


def test_event_times_need_eight_digits(spark):
    rows = [(20240229, 29), (20230229, 0), (202401011, 0), (101, 0), (20240101, 235959), (20240101, 240000), (None, 5), (20240101, None)]
    found = spark.createDataFrame(rows, "d int, t int").select(feeds.assemble_event_time(F.col("d"), F.col("t")).alias("ts")).collect()
    assert [r.ts for r in found] == [datetime(2024, 2, 29, 0, 0, 29), None, None, None, datetime(2024, 1, 1, 23, 59, 59), None, None, None]


def test_latest_snapshots_enrich_every_row(spark):
    attributes = ", ".join(f"{c} {'double' if c in ('accountAge', 'numPaymentRejects1dPerUser') else 'string'}" for c in feeds.SNAPSHOT_ATTRIBUTES)
    accounts = spark.createDataFrame(
        [("a", 20240105, "New", "S", "US", 5.0, "TRUE", 1.0), ("a", 20240101, "Old", "S", "US", 1.0, "TRUE", 0.0), ("a", None, "None", "S", "US", 9.0, "TRUE", 0.0)],
        f"accountID string, transactionDate int, {attributes}",
    )
    card = spark.createDataFrame([("t1", "a"), ("t1", "a"), ("t2", "b")], "transactionID string, accountID string")
    fraud = spark.createDataFrame([("t1",), ("t1",), (None,)], "transactionID string")
    found = feeds.enrich_with_accounts(feeds.label_fraud(card, fraud), feeds.latest_account_snapshot(accounts)).collect()
    assert sorted((r.transactionID, r.is_fraud, r.accountCity, r.accountAge) for r in found if r.accountID == "a") == [("t1", 1, "New", 5.0)] * 2
    assert [(r.transactionID, r.is_fraud, r.accountCity) for r in found if r.accountID == "b"] == [("t2", 0, None)]


def test_first_cohort_accounts_keep_all_rows(spark):
    rows = [("b", 1), ("b", 0), ("b", 0), ("b", 0), ("a", 0), ("a", 0), ("a", 0), ("a", 1), ("c", 1), ("c", 1), ("c", 1), ("d", 0), ("d", 0), ("d", 0), ("d", 0)]
    labelled = spark.createDataFrame([(f"t{k}", a, f) for k, (a, f) in enumerate(rows)], "transactionID string, accountID string, is_fraud int")
    cohort = feeds.fraud_cohort(labelled)
    assert sorted(r.accountID for r in cohort.collect()) == ["a", "b"]
    assert {r.accountID for r in feeds.cohort_transactions(labelled, cohort, 1).collect()} == {"a"}
    assert feeds.cohort_transactions(labelled, cohort, 1).count() == 4


def test_backtest_roll_up(spark):
    rows = [("BLOCK", 1), ("BLOCK", 0), ("REVIEW", 1), ("ALLOW", 0), ("ALLOW", 1)]
    found = reports.backtest_rollup(spark.createDataFrame(rows, "action string, is_fraud int")).first().asDict()
    assert found["precision"] == 0.5
    assert abs(found["recall"] - 1 / 3) < 1e-9
    assert found["review_rate"] == 0.2


def test_backtest_sample_orders_the_rows_of_chosen_customers_only(spark, capsys):
    rows = [(f"c{k % 6}", k % 2, f"t{k:02}", None if k < 6 else k, "x" if k == 7 else None) for k in range(24)]
    sample = reports.backtest_sample(spark.createDataFrame(rows, "customer_id string, is_fraud int, transaction_id string, ts int, note string"), 2, 1)
    found = sorted((r.customer_id, r.is_fraud, r.transaction_id, r.ts, r.note) for r in sample.collect())
    assert found == [("c0", 0, "t06", 6, None), ("c1", 1, "t07", 7, "x"), ("c3", 1, "t09", 9, None)]
    sample.explain()
    steps = [line for line in capsys.readouterr().out.splitlines() if "min_by" in line or "LeftSemi" in line]
    assert "LeftSemi" in steps[-1]
