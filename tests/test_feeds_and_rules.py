"""Feed conforming, curation picks, labels, decisions and the rule scorecard on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from payrisk.operators import curate, feeds
from payrisk.functions.finite import null_non_finite


def test_event_time_assembly(spark):
    df = spark.createDataFrame([(20240301, 29), (20240301, 256199), (20240231, 101010), (None, 5), (20240301, 235959)], "d int, t int")
    got = [r.ts for r in df.select(feeds.assemble_event_time(F.col("d"), F.col("t")).alias("ts")).collect()]
    assert got == [dt.datetime(2024, 3, 1, 0, 0, 29), None, None, None, dt.datetime(2024, 3, 1, 23, 59, 59)]


def test_upi_time_parsing(spark):
    df = spark.createDataFrame([("5-1-2024", "1:05:09 PM"), ("05-01-2024", "12:05:09 AM"), ("2024-01-05", "1:05:09 PM"), ("31-02-2024", "1:05:09 PM"), ("5-1-2024", "13:05:09 PM")], "d string, t string")
    got = [r.ts for r in df.select(feeds.upi_event_time(F.col("d"), F.col("t")).alias("ts")).collect()]
    assert got == [dt.datetime(2024, 1, 5, 13, 5, 9), dt.datetime(2024, 1, 5, 0, 5, 9), None, None, None]


def test_fraud_cohort_needs_four_rows(spark):
    labelled = spark.createDataFrame(
        [("a", 1), ("a", 0), ("a", 0), ("b", 1), ("b", 1), ("b", 1), ("b", 1), ("c", 0), ("c", 0), ("c", 0), ("c", 0)],
        "accountID string, is_fraud int",
    )
    assert sorted(r.accountID for r in feeds.fraud_cohort(labelled).collect()) == ["b"]


def test_middle_legit_row_is_positional(spark):
    upi = spark.createDataFrame(
        [("T1", "c", 100.0, "X", 0), ("T2", "c", 1.0, "X", 0), ("T3", "c", 50.0, "X", 0), ("T4", "c", 2.0, "X", 0), ("T0", "c", 9.0, "X", 1)],
        "Transaction_ID string, Customer_ID string, amount double, Transaction_City string, fraud long",
    )
    assert [r.Transaction_ID for r in curate.middle_legit_row(upi).collect()] == ["T3"]


def test_rekey_by_city(spark):
    df = spark.createDataFrame([("New Delhi East",), ("Pune ",), (None,)], "c string")
    got = [r.k for r in df.select(feeds.rekey_by_city(F.col("c")).alias("k")).collect()]
    assert got == ["IND_NEW_DELHI_", "IND_PUNE_", None]


def test_null_non_finite_nested(spark):
    df = spark.createDataFrame(
        [(float("nan"), [1.0, float("inf")], {"k": float("-inf")}, (2.0, float("nan")))],
        "a double, b array<double>, c map<string,double>, d struct<x: double, y: double>",
    )
    once = null_non_finite(df)
    r = once.collect()[0]
    assert r.a is None and r.b == [1.0, None] and r.c == {"k": None} and r.d.x == 2.0 and r.d.y is None
    assert null_non_finite(once).collect() == once.collect()
