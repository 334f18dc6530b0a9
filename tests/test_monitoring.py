"""Rolling activity, countries of places and devices, added scorers and monitoring reports, against plain counts."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta

import pytest

from helpers import assert_same_rows, duck
from payrisk.operators.activity import add_summaries, rolling_activity
from payrisk.operators.country_use import IP_CORRELATION_SQL, ip_correlation
from payrisk.operators.monitoring import chargeback_maturity, model_output_report, review_reduction_report
from payrisk.operators.scorers import with_added_scorers
from payrisk.session import work_path
from payrisk.sources.history import normalize_transactions, read_table


def test_rolling_activity_from_summaries_added_one_by_one(spark):
    pick, start = random.Random(3), datetime(2024, 1, 1)
    rows = []
    for k in range(40_000):
        feed = pick.choice(["card", "card", "upi"])
        amount = pick.choice([None, math.nan, math.inf]) if pick.random() < 0.05 else round(pick.lognormvariate(3, 2), 2)
        customer = None if pick.random() < 0.02 else f"{feed}{int(pick.paretovariate(0.6)) % 9_000}"
        rows.append((feed, customer, amount, start + timedelta(days=int(70 * pick.random() ** 2), hours=pick.randrange(24)) if k % 50 else None))
    rows += [("rare", "x", None, start), ("rare", "y", 5.0, start + timedelta(days=29)), ("rare", "y", 9.0, start + timedelta(days=30))]
    store, schema = work_path(spark, "activity"), "source string, customer_id string, amount double, ts timestamp_ntz"
    for name, part in (("first", rows[:25_000]), ("late", rows[25_000:])):
        add_summaries(spark.createDataFrame(part, schema), store, name)
    with pytest.raises(Exception, match="already exists"):
        add_summaries(spark.createDataFrame(rows[:5], schema), store, "late")
    found = rolling_activity(spark, store).collect()
    assert {(r.source, r.day) for r in found} == {(s, t.date()) for s, _, _, t in rows if t}
    for r in found:
        own = [(c, a) for s, c, a, t in rows if s == r.source and t and timedelta(0) <= r.day - t.date() < timedelta(days=30)]
        assert r.transactions == len(own)
        customers = len({c for c, _ in own if c})
        assert abs(r.customers - customers) <= (1 if customers < 20 else 0.05 * customers)
        amounts = sorted(a for _, a in own if a is not None and math.isfinite(a))
        for share, amount in ((0.5, r.median_amount), (0.95, r.p95_amount)):
            if not amounts:
                assert amount is None
                continue
            ranks = [k + 1 for k, a in enumerate(amounts) if a == amount]
            assert min(abs(k - math.ceil(share * len(amounts))) for k in ranks) <= max(1, 0.01 * len(amounts))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_countries_of_places_and_devices_equal_a_self_join(spark, data_root, folder):
    history = normalize_transactions(read_table(spark, f"{data_root}/{folder}/txn_history.parquet"))
    expected = duck(IP_CORRELATION_SQL, data_root / folder)
    assert_same_rows(ip_correlation(history).toPandas(), expected)


def test_repeated_ids_do_not_count_themselves(spark):
    rows = [("a", "US", "Rome", "d1"), ("a", "us ", "Rome", "d1"), ("a", "IT", "Rome", None), ("b", "IT", "Rome", "d1"), ("c", None, "Rome", "unknown"), ("c", "IT", " ", "d1")]
    found = ip_correlation(spark.createDataFrame(rows, "transaction_id string, ip_country string, location string, device_id string"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("a", 1, 0.0, 2, 0.0), ("a", 1, 0.0, 2, 0.0), ("a", 1, 1.0, None, None),
        ("b", 3, 1 / 3, 3, 1 / 3), ("c", 4, None, None, None), ("c", None, None, 3, 1 / 3),
    ], key=str)


def test_added_scorers_raise_but_never_lower(spark):
    """All assessments here are made up."""
    low = (0.1, "Low") * 4
    scored = spark.createDataFrame(
        [(1, "t1", *low), (2, "t2", *low), (3, "t3", *low[:6], None, None), (4, "t4", 0.9, "High", *low[:6])],
        "request_id long, transaction_id string, " + ", ".join(f"{d}_risk double, {d}_label string" for d in ("behavioral", "temporal", "geo", "device")),
    )
    day = datetime(2024, 5, 1)
    given = [
        ("t1", " Network", 0.9, "Medium", day), ("t1", "network", 0.2, None, day - timedelta(1)), ("t1", "bot", 0.8, None, day), ("t1", "GEO", 1.0, "High", day), ("t1", " ", 1.0, "High", day),
        ("t2", "bot", 0.9, None, day), ("t2", "bot", math.nan, None, day + timedelta(1)), ("t2", "late", 1.5, "High", day),
        ("t3", "bot", 0.5, "high", day), ("t4", "bot", 0.0, "Low", day),
    ]
    assessments = spark.createDataFrame(given, "transaction_id string, dimension string, risk double, label string, assessed_at timestamp")
    found = {r.request_id: (r.added, r.composite_risk, r.action) for r in with_added_scorers(scored, assessments).collect()}
    assert found == {
        1: (["bot", "network"], round((0.1 + 0.25 * 1.7) / 1.5, 4), "BLOCK"), 2: ([], 0.1, "ALLOW"),
        3: (["bot"], round((0.075 + 0.125 + 0.125) / 1.25, 4), "ALLOW"), 4: (["bot"], round((0.27 + 0.07) / 1.25, 4), "BLOCK"),
    }


def test_chargebacks_become_known_month_by_month(spark):
    card = [("a", 20240105), ("a", 20240301), ("b", 20240131), ("c", 20240201), ("d", 20240231), ("e", None), ("f", 20240110), ("g", 20240111)]
    fraud = [("a", 20240301), ("a", 20240215), ("b", None), ("f", 20231230), ("x", 20240402), ("c", 20240299)]
    found = chargeback_maturity(spark.createDataFrame(card, "transactionID string, transactionDate int"), spark.createDataFrame(fraud, "transactionID string, chargebackDate int"))
    january, february = date(2024, 1, 1), date(2024, 2, 1)
    assert sorted(map(tuple, found.collect())) == [
        (january, 0, 4, 3, 1, 1 / 3), *((january, k, 4, 3, 2, 2 / 3) for k in (1, 2, 3)), *((february, k, 1, 1, 0, 0.0) for k in (0, 1, 2)),
    ]


def test_model_outputs_by_week(spark):
    """All assessments and replies here are made up."""
    monday = datetime(2024, 1, 1)
    risks = [(" Geo", r, monday + timedelta(days=d)) for r, d in ((0.1, 0), (0.1, 6), (0.5, 3), (math.nan, 1), (None, 1), (0.9, 7), (0.1, 13), (0.2, 28), (-1.0, 35))]
    replies = [('{"decision": "HIGH_RISK", "action": "BLOCK", "reasoning": "r"}', monday), ('{"decision": "odd", "action": "BLOCK", "reasoning": "r"}', monday), (None, monday)]
    found = model_output_report(
        spark.createDataFrame([*risks, ("other", 0.5, monday)], "dimension string, risk double, assessed_at timestamp"),
        spark.createDataFrame(replies, "reply string, replied_at timestamp"),
    )
    first = monday.date()
    rows = {(r.week_start, r.dimension): tuple(r)[2:] for r in found.collect()}
    assert rows.pop((first + timedelta(7), "geo")) == (2, 0, 1, 0, 1, pytest.approx(0.5))
    assert rows == {
        (first, "geo"): (5, 2, 2, 1, 0, None), (first + timedelta(28), "geo"): (1, 0, 1, 0, 0, None), (first + timedelta(35), "geo"): (1, 1, 0, 0, 0, None),
        (first, "verdict"): (3, 2, 0, 0, 1, None),
    }


def test_reviews_saved_by_week(spark):
    monday = datetime(2024, 1, 1)
    rows = [(monday, "REVIEW", "ALLOW", "ALLOWED")] * 3 + [(monday, "REVIEW", "ESCALATE", "REVIEW"), (monday + timedelta(6), "BLOCK", "ALLOW", "ALLOWED"), (monday + timedelta(7), "ALLOW", "REVIEW", "REVIEW")]
    found = review_reduction_report(spark.createDataFrame(rows, "received_at timestamp, rule_action string, action string, status string"))
    assert sorted(map(tuple, found.collect())) == [(date(2024, 1, 1), 5, 4, 1, 0.75, True, 1), (date(2024, 1, 8), 1, 0, 1, None, False, 0)]
