"""Reports, stores and request fallback against values worked out in Python. All rows are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from payrisk.config import DIMENSIONS, EngineConfig, SkewParams
from payrisk.operators import feeds, reports
from payrisk.operators.geo import previous_located
from payrisk.operators.profiles import build_index
from payrisk.plans import catalog
from payrisk.sources.audit import latest_audit_records


def test_score_drift_keeps_scores_outside_the_scale(spark):
    weeks = {date(2024, 1, 1): [-12, 0, 9, 10, 55, 250], date(2024, 1, 8): [-1, 99, 100], date(2024, 1, 29): [50]}
    rows = [(datetime(d.year, d.month, d.day, 5) + timedelta(days=k % 7), s) for d, scores in weeks.items() for k, s in enumerate(scores)]
    found = reports.score_drift(spark.createDataFrame([*rows, (None, 3)], "ts timestamp_ntz, risk_score int")).collect()
    shares = {d: Counter(min(9, max(0, s // 10)) for s in scores) for d, scores in weeks.items()}
    assert len(found) == 30
    for r in found:
        own, before = shares[r.week_start], shares.get(r.week_start - timedelta(days=7))
        assert r.rows == own[r.bin] and r.share == pytest.approx(own[r.bin] / own.total())
        if before is None:
            assert r.drift is None
        else:
            assert r.drift == pytest.approx(sum(abs(own[b] / own.total() - before[b] / before.total()) for b in range(10)) / 2)


def test_tuned_bands_equal_a_search_of_all_pairs(spark):
    pick = random.Random(5)
    rows = [(*(round(pick.random() ** 3, 3) for _ in DIMENSIONS), pick.choice([0, 1, None])) for _ in range(300)]
    rows = [(*r[:-1], 1 if max(r[:-1]) > 0.62 and pick.random() < 0.95 else r[-1] and 0) for r in rows]
    found = reports.tune_decision_bands(spark.createDataFrame(rows, ", ".join(f"{d}_risk double" for d in DIMENSIONS) + ", is_fraud int")).collect()
    told = [(max(r[:-1]), r[-1]) for r in rows if r[-1] is not None]
    options = []
    for low in (20, 25, 30, 35, 40, 45, 50):
        for high in (50, 55, 60, 65, 70, 75, 80):
            blocked = [f for top, f in told if top >= high / 100]
            if low < high and blocked and sum(blocked) / len(blocked) >= 0.85:
                reviewed = sum(low / 100 <= top < high / 100 for top, _ in told) / len(told)
                options.append((-sum(blocked) / sum(f for _, f in told), -sum(blocked) / len(blocked), reviewed, low / 100, high / 100))
    recall, precision, reviewed, low, high = min(options)
    assert [(r.low, r.high) for r in found] == [(low, high)]
    assert (found[0].recall, found[0].precision, found[0].review_rate) == pytest.approx((-recall, -precision, reviewed))


def test_devices_by_customer(spark):
    rows = [("a", "x", 1, 3), ("a", "x", 0, 1), ("a", "y", None, 2), ("b", "x", 1, None), ("b", None, 1, 1), ("b", " Unknown ", 1, 1), (None, "x", 1, 1)]
    rows = [(c, d, f, t and datetime(2024, 1, t)) for c, d, f, t in rows]
    history = spark.createDataFrame(rows, "customer_id string, device_id string, is_fraud int, ts timestamp_ntz")
    assert {tuple(r) for r in reports.approx_distinct_devices(history).collect()} == {("a", 3, 2), ("b", 3, 2)}
    assert {tuple(r) for r in reports.device_reputation(history).collect()} == {
        ("a", "x", 2, 1, datetime(2024, 1, 1), datetime(2024, 1, 3), 2),
        ("a", "y", 1, 0, datetime(2024, 1, 2), datetime(2024, 1, 2), 1),
        ("b", "x", 1, 1, None, None, 2),
    }


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_latest_snapshot_is_one_whole_row(spark, data_root, folder):
    accounts = spark.read.parquet(str(data_root / folder / "account_snapshots.parquet"))
    by_account = defaultdict(list)
    for r in accounts.select("accountID", "transactionDate", *feeds.SNAPSHOT_ATTRIBUTES).collect():
        by_account[r[0]].append((r[1], repr(tuple(r[2:]))))
    found = feeds.latest_account_snapshot(accounts).collect()
    assert Counter(r.accountID for r in found) == Counter(list(by_account))
    for r in found:
        latest = max((d for d, _ in by_account[r.accountID] if d is not None), default=None)
        assert r.snapshot_date == latest and (latest, repr(tuple(r[2:]))) in by_account[r.accountID]


def test_latest_audit_record(spark):
    at = datetime(2024, 5, 1, 10, 0, 0, 123456)
    rows = [("t", "r1", at, 0.1), ("t", "r3", at + timedelta(microseconds=1), 0.3), ("t", "r2", at + timedelta(microseconds=1), 0.2), ("u", "r4", at, None)]
    records = spark.createDataFrame(rows, "transaction_id string, request_id string, at timestamp_ntz, risk double").select(
        "transaction_id", "request_id", F.struct(F.col("at").alias("processed_at")).alias("meta"),
        F.struct(F.lit("d").alias("decision"), F.lit("ALLOW").alias("action")).alias("decision"), F.struct(F.col("risk").alias("composite_risk")).alias("summary"),
    )
    found = {r.transaction_id: (r.request_id, r.received_at, r.composite_risk) for r in latest_audit_records(records).collect()}
    assert found == {"t": ("r3", at + timedelta(microseconds=1), 0.3), "u": ("r4", at, None)}


def test_short_requests_fall_back_to_the_rules(spark, data_root):
    folder = str(data_root / "odd")
    found = {r.request_id: r for r in catalog.score_short_requests(spark, folder).collect()}
    rules = {r.request_id: r for r in catalog.rule_scorecard(spark, folder).collect()}
    assert found.keys() == rules.keys()
    for key, r in found.items():
        if r.pipeline_used:
            assert r.composite_risk is not None and r.status in ("FLAGGED", "REVIEW", "CLEAR")
        else:
            assert (r.composite_risk, r.risk_score, r.confidence, r.status) == (None, rules[key].risk_score, rules[key].confidence, rules[key].status)


def test_many_requests_without_history_split_alike(spark):
    """One customer holds most requests and a few old rows; chunks of its timeline find the same earlier places."""
    start = datetime(2024, 1, 1)
    places = spark.createDataFrame([("p", 1.0, 2.0), ("q", 3.0, 4.0)], "location string, lat double, lon double")
    schema = "customer_id string, transaction_id string, ts timestamp_ntz, location string, amount double, local_hour int, device_id string, browser_type string, device_type string"
    old = [("busy", f"h{k}", start + timedelta(hours=9 * k), "pq"[k % 2]) for k in range(4)] + [("calm", "c", start, "p")]
    asked = [("busy", f"h{k}" if k < 4 else f"r{k}", start + timedelta(minutes=37 * k), "p") for k in range(200)] + [("calm", "d", start + timedelta(days=1), "q")]
    history, requests = (spark.createDataFrame([(*r, 1.0, None, None, None, None) for r in rows], schema) for rows in (old, asked))
    whole, split = (
        {tuple(r[:3]): r.prev and r.prev.id for r in previous_located(requests, build_index(history, places, config)).collect()}
        for config in (EngineConfig(), EngineConfig(skew=SkewParams(rows_per_split=7)))
    )
    expected = {(c, t, ts): max(((when, other) for who, other, when, _ in old if who == c and other != t and (when, other) < (ts, t)), default=(None, None))[1] for c, t, ts, _ in asked}
    assert whole == expected
    assert split == expected


def test_customers_and_stage_counts(spark):
    rows = [("t1", "b", 1, True), ("t2", "b", 0, False), (None, "b", None, None), ("t4", "a", 0, True), ("t5", None, 1, False), ("t6", "c", 1, False)]
    history = spark.createDataFrame(rows, "transaction_id string, customer_id string, is_fraud int, is_showcase boolean")
    assert [tuple(r) for r in reports.customer_summary(history, 3).collect()] == [(None, 1, 1), ("a", 1, 0), ("b", 2, 1)]
    assert tuple(reports.stage_counts("all", history, "is_fraud", "customer_id", "is_showcase").first()) == ("all", 6, 3, 3, 2)
    assert tuple(reports.stage_counts("bare", history, None, None, None).first()) == ("bare", 6, None, None, None)
