"""As-of joins and the service levels built on them. The rows of single cases are made up."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, duck
from payrisk.operators.as_of import latest_fact
from payrisk.operators.as_of_sql import ACCOUNT_AT_TRANSACTION_SQL
from payrisk.operators.service_levels import rank_values, service_level_report
from payrisk.plans import catalog


@pytest.mark.parametrize("span", [1, 7, 1000])
def test_latest_fact_equals_a_scan(spark, span):
    pick = random.Random(6)
    rows = [(k, pick.choice(["a", "a", "a", "b", "c", None]), pick.choice([None, *range(40)])) for k in range(200)] + [(0, "a", 3)] * 2
    facts = [(pick.choice(["a", "a", "b", None]), pick.choice([None, *range(40)])) for _ in range(25)]
    table, told = spark.createDataFrame(rows, "row int, key string, at int"), spark.createDataFrame(facts, "key string, at int")
    for sign, choose in ((1, max), (-1, min)):
        found = latest_fact(table, told, sign * F.col("at"), sign * F.col("at"), "key", span).collect()
        expected = Counter(
            (row, key, at, choose((a for k, a in facts if k == key is not None and None not in (a, at) and sign * a <= sign * at), default=None))
            for row, key, at in rows
        )
        assert Counter((r.row, r.key, r.at, r.fact.at if r.fact else None) for r in found) == expected
    assert latest_fact(table, told.where("false"), F.col("at"), F.col("at"), "key", span).where("fact is null").count() == len(rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_accounts_as_known_on_the_day(spark, data_root, folder):
    found = catalog.account_at_transaction(spark, str(data_root / folder))
    columns = ("transactionID", "accountID", "transactionDate", "is_fraud", "snapshot_date")
    assert_same_rows(found.select(*columns).toPandas(), duck(ACCOUNT_AT_TRANSACTION_SQL, data_root / folder))
    attributes = found.columns[5:]
    snapshots = catalog.Tables(spark, str(data_root / folder)).raw("account_snapshots")
    whole = found.where("snapshot_date is not null").select("accountID", "snapshot_date", *attributes)
    assert whole.subtract(snapshots.select("accountID", "transactionDate", *attributes)).count() == 0


def test_ranked_values_equal_sorted_ones(spark):
    pick = random.Random(7)
    rows = [(pick.choice(["a", None, "c"]), int(2 ** pick.uniform(0, 50))) for _ in range(400)] + [("one", 5), ("zero", 0), ("zero", 0)]
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    for percent in (50, 95, 100):
        expected = {key: sorted(own)[-(-len(own) * percent // 100) - 1] for key, own in groups.items()}
        found = rank_values(spark.createDataFrame(rows, "key string, value long"), ["key"], percent)
        assert {r.key: r.value for r in found.collect()} == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_service_levels_equal_a_plain_count(spark, data_root, folder):
    tables = catalog.Tables(spark, str(data_root / folder))
    log = catalog.validate_any_route(tables.raw("check_requests")).select("route", F.unix_micros("received_at").alias("at"), "valid", "transaction_id").collect()
    replies = defaultdict(list)
    for r in tables.raw("verdict_replies").select("transaction_id", F.unix_micros("replied_at").alias("at")).collect():
        replies[r.transaction_id].append(r.at)
    days = defaultdict(list)
    for r in log:
        after = [a for a in replies[r.transaction_id] if a >= r.at] if r.valid else []
        days[datetime.fromtimestamp(r.at // 1_000_000, UTC).date(), r.route].append((r.at // 1_000_000, r.valid, min(after) - r.at if after else None))
    expected = {}
    for key, rows in days.items():
        waits = sorted(w for *_, w in rows if w is not None)
        slowest = waits[-(-len(waits) * 95 // 100) - 1] / 1e6 if waits else None
        expected[key] = (len(rows), sum(not v for _, v, _ in rows), len(waits), sum(w < 2_000_000 for w in waits), slowest, max(Counter(s for s, *_ in rows).values()))
    found = catalog.service_level_report(spark, str(data_root / folder)).collect()
    assert {(r.day, r.route): tuple(r[2:]) for r in found} == expected
    assert len(found) == len(expected)


def test_one_reply_answers_several_requests(spark):
    start = datetime(2024, 3, 1, 23, 59, 58, tzinfo=UTC)
    rows = [("check", 0, True, "t"), ("check", 1, True, "t"), ("check", 1, False, "t"), (None, 2, True, "u"), ("check", 4, True, "t")]
    log = spark.createDataFrame([(r, start + timedelta(seconds=s), v, t) for r, s, v, t in rows], "route string, received_at timestamp, valid boolean, transaction_id string")
    replies = spark.createDataFrame([("t", start + timedelta(seconds=2.5)), ("t", start + timedelta(seconds=3)), ("u", start)], "transaction_id string, replied_at timestamp")
    found = {(r.day.day, r.route): tuple(r[2:]) for r in service_level_report(log, replies).collect()}
    assert found == {(1, "check"): (3, 1, 2, 1, 2.5, 2), (2, None): (1, 0, 0, 0, None, 1), (2, "check"): (1, 0, 0, 0, None, 1)}
