"""Values that must survive writing, parsing and rounding. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from payrisk.functions.columns import parse_one_json, round4
from payrisk.operators.curate import middle_legit_row
from payrisk.operators.feeds import assemble_event_time, upi_event_time
from payrisk.operators.overlay import parse_verdict
from payrisk.plans.stores import read_hour_store, upsert_hour_profiles_by_week
from payrisk.sources.history import read_transactions, write_transactions


def test_csv_comes_back_as_written(spark, tmp_path):
    texts = ["", None, " n ", 'a "quoted" one', "line\nbreak", "a,b", "\\", '"', "x\t", "\\N ", "'"]
    rows = [(k, t, dt.datetime(2024, 1, 2, 3, 4, 5, 678901), None) for k, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "id int, t string, ts timestamp_ntz, n double")
    write_transactions(frame, f"{tmp_path}/t")
    back = read_transactions(spark, f"{tmp_path}/t", "id int, t string, ts timestamp_ntz, n double")
    assert sorted(back.collect()) == sorted(frame.collect())


def test_middle_row_of_a_large_table(spark):
    n = 300_001
    rows = spark.range(2 * n).select(
        F.format_string("T%011d", "id").alias("Transaction_ID"), F.lit("c").alias("Customer_ID"), F.lit(1.0).alias("amount"),
        F.lit("x").alias("Transaction_City"), (F.col("id") % 2).alias("fraud"),
    )
    found = middle_legit_row(rows.coalesce(1), rows_per_range=20_000).collect()
    assert [r.Transaction_ID for r in found] == [f"T{2 * (n // 2):011d}"]


def test_rounding_keeps_non_finite_values_out(spark):
    values = [float("nan"), float("inf"), float("-inf"), None, 0.00005, -1.23456, 1e300]
    found = spark.createDataFrame([(k, v) for k, v in enumerate(values)], "k int, v double").select("k", round4(F.col("v")).alias("r")).orderBy("k").collect()
    assert [r.r for r in found] == [None, None, None, None, 0.0001, -1.2346, 1e300]


def test_second_sixty_is_no_time(spark):
    row = spark.range(1).select(
        assemble_event_time(F.lit(20240102), F.lit(101060)).alias("a"), assemble_event_time(F.lit(20240102), F.lit(101059)).alias("b"),
        upi_event_time(F.lit("02-01-2024"), F.lit("10:10:60 AM")).alias("c"), upi_event_time(F.lit("02-01-2024"), F.lit("10:10:59 AM")).alias("d"),
    ).first()
    assert row.a is None and row.c is None and row.b == row.d == dt.datetime(2024, 1, 2, 10, 10, 59)


def test_json_must_be_one_value(spark):
    good = '{"decision": "D", "action": "A", "reasoning": "r }{", "more": {"a": {"b": [{"c": 1}]}}}'
    texts = ['{"a": 1}', ' {"a": 1} ', '{"a": 1} x', '{"a": 1}{"b": 2}', '{"a": 1}, {"b": 2}', '{"a": 1', "", None]
    found = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string").select("k", parse_one_json(F.col("t")).isNotNull().alias("ok")).orderBy("k")
    assert [r.ok for r in found.collect()] == [True, True, False, False, False, False, False, False]
    replies = spark.createDataFrame([(0, f"So: {good} ok"), (1, good + good), (2, good[:-1])], "k int, t string")
    assert [r.v is not None for r in replies.select("k", parse_verdict(F.col("t")).alias("v")).orderBy("k").collect()] == [True, False, False]


def test_weekly_batches_add_up_and_a_rerun_changes_nothing(spark, tmp_path):
    rows = [("c", dt.datetime(2024, 1, day, 5), 5) for day in (1, 2, 9, 16)]
    history = spark.createDataFrame(rows, "customer_id string, ts timestamp_ntz, local_hour int")
    for _ in range(2):
        upsert_hour_profiles_by_week(history, f"{tmp_path}/store")
        assert [r["rows"] for r in read_hour_store(spark, f"{tmp_path}/store").collect()] == [4]
