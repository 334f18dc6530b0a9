"""Card testing, shared devices, losses with subtotals and the route with outside models, against plain counts."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from helpers import assert_same_rows, duck
from payrisk.operators.losses import FRAUD_LOSSES_SELECT
from payrisk.operators.patterns import card_testing, shared_device_use
from payrisk.plans import catalog
from payrisk.plans.decisions import DECISION_COLUMNS, decide_with_models
from payrisk.session import work_path
from payrisk.sources.audit import read_audit
from payrisk.sources.history_sql import NORMALIZED_CTE


def test_card_testing_equals_a_scan(spark):
    """Made-up payments on a few accounts, dense enough for ties and broken runs."""
    pick = random.Random(8)
    rows = []
    for k in range(900):
        amount = pick.choice([5.0, 5.0, 9.99, 0.0, 10.0, 50.0, 200.0, 900.0, float("nan"), None, -3.0])
        date, time = 20240101 + pick.randrange(6), pick.choice([pick.randrange(24) * 10000, 256199, None])
        rows.append((f"t{pick.randrange(700)}", pick.choice("abbbbbbc"), amount, date, time, k % 2))
    rows += rows[:40]
    found = card_testing(spark.createDataFrame(rows, "transactionID string, accountID string, transactionAmountUSD double, transactionDate int, transactionTime int, is_fraud int"))

    def at(date, time):
        return None if time in (None, 256199) else datetime.strptime(f"{date}{time:06}", "%Y%m%d%H%M%S")

    once = {(t, a, at(d, s), x, f) for t, a, x, d, s, f in rows if x is not None and x == x and at(d, s)}
    expected = []
    for t, a, ts, amount, fraud in once:
        before = max((u for _, b, u, x, _ in once if b == a and x >= 200 and u < ts), default=datetime.min)
        tests = [(i, u) for i, b, u, x, _ in once if b == a and 0 < x < 10 and before < u < ts and ts - u <= timedelta(days=1)]
        if amount >= 200 and len({i for i, _ in tests}) >= 3:
            expected.append((t, a, ts, amount, len({i for i, _ in tests}), min(u for _, u in tests), fraud))
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert expected


@pytest.mark.parametrize("span_days", [2, 30])
def test_shared_devices_equal_a_scan(spark, span_days):
    pick, start = random.Random(9), datetime(2024, 1, 1)
    rows = [(pick.choice(["a", "b", "c", "d", "CUST01", None, " "]), pick.choice(["x", "y", "z", "unknown", None]), start + timedelta(days=pick.randrange(160))) for _ in range(260)]
    rows += rows[:20] + [("a", "x", None), ("e", "only", start)]
    spells = defaultdict(list)
    for customer, device, ts in sorted({r for r in rows if r[0] in tuple("abcde") and r[1] in ("x", "y", "z", "only") and r[2]}):
        own = spells[device, customer]
        if own and ts - own[-1][1] <= timedelta(days=7):
            own[-1][1] = ts
        else:
            own.append([ts, ts])
    expected = {}
    for device in "xyz":
        own = [s for (d, _), some in spells.items() if d == device for s in some]
        peak = max((sum(a <= at <= b for a, b in own), -at.timestamp()) for at, _ in own)
        expected[device] = (sum(d == device for d, _ in spells), peak[0], datetime.fromtimestamp(-peak[1]))
    found = shared_device_use(spark.createDataFrame(rows, "customer_id string, device_id string, ts timestamp_ntz"), span_days=span_days)
    assert {r.device_id: tuple(r[1:]) for r in found.collect()} == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_losses_equal_grouping_sets(spark, data_root, folder):
    found = catalog.fraud_losses(spark, str(data_root / folder)).toPandas()
    assert_same_rows(found, duck(f"WITH {NORMALIZED_CTE} {FRAUD_LOSSES_SELECT}", data_root / folder))


def test_models_decide_where_they_can(spark, data_root):
    tables = catalog.Tables(spark, str(data_root / "sf0.001"))
    log, history, locations = tables.raw("check_requests"), tables.history(), tables.locations()
    plain = {r.request_id: r for r in catalog.check_fraud_requests(spark, str(data_root / "sf0.001")).collect()}
    ids = sorted({r.transaction_id for r in plain.values()})[:4]
    # Made-up assessments and replies: a risk alone, a risk with a label, an unusable risk, and two verdicts.
    now = datetime(2024, 7, 1)
    assessments = [(ids[0], " Geo", 0.99, None, "far", now), (ids[1], "device", 0.1, "High", None, now), (ids[2], "device", float("nan"), "High", None, now)]
    replies = [(ids[2], 'So: {"decision": "X", "action": "ESCALATE", "reasoning": "odd"}', now), (ids[3], "no idea", now)]
    audit = work_path(spark, "audit")
    found = {r.request_id: r for r in decide_with_models(
        log, history, locations, spark.createDataFrame(assessments, "transaction_id string, dimension string, risk double, label string, reason string, assessed_at timestamp"),
        spark.createDataFrame(replies, "transaction_id string, reply string, replied_at timestamp"), audit_path=audit,
    ).collect()}
    assert found.keys() == plain.keys()
    for key, r in found.items():
        old = plain[key]
        assert r.rule_action == old.action
        if r.transaction_id == ids[0]:
            assert (r.geo_risk, r.action, r.status, r.fallback) == (0.99, "BLOCK", "FLAGGED", True)
        elif r.transaction_id == ids[1]:
            assert (r.device_risk, r.action, r.device_label) == (0.1, "BLOCK", "High")
        elif r.transaction_id == ids[2]:
            assert (r.device_risk, r.decision, r.action, r.status, r.fallback) == (old.device_risk, "X", "ESCALATE", "REVIEW", False)
        else:
            assert all(r[c] == old[c] for c in DECISION_COLUMNS if c in old.__fields__) and r.fallback
    records = {r.request_id: r for r in read_audit(spark, audit).collect()}
    assert {k: r.decision.action for k, r in records.items()} == {k: r.action for k, r in found.items()}
    assert all(("label rule applied" in r.trace[-1]) == found[k].fallback for k, r in records.items())
