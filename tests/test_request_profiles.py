"""Profiles of a few requests: the same as from the whole history's index, without indexing what they can't match."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from payrisk.operators.profiles import build_index
from payrisk.plans import decisions, scoring
from payrisk.plans import requests as request_plans
from test_own_history import made_up_history


def scores(requests, index):
    rounded = [F.round(c, 6).alias(c) for c in scoring.SIGNAL_COLUMNS]
    return scoring.score(requests, index).select("transaction_id", "customer_id", "p_history_rows", "previous_transaction_id", *rounded)


@pytest.fixture(scope="module")
def tables(spark):
    """The made-up history, its places, and requests: known and new ids, one sent twice, an unknown and a missing customer."""
    history = made_up_history(spark)
    some = history.where("customer_id in ('c1', 'c2') and transaction_id < 't040' or customer_id is null and transaction_id < 't020'")
    new = some.withColumn("transaction_id", F.concat(F.lit("new-"), "transaction_id"))
    requests = some.unionByName(some.limit(3)).unionByName(new).unionByName(new.limit(2).withColumn("customer_id", F.lit("nobody")))
    return history, spark.createDataFrame([("Here", 10.0, 20.0), ("There", 30.0, 50.0)], "location string, lat double, lon double"), requests.localCheckpoint()


def assert_same(a, b):
    assert a.count() == b.count() and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_only_what_the_requests_can_match_is_indexed(tables):
    history, places, requests = tables
    part = build_index(history, places, targets=requests.select("customer_id", "transaction_id"))
    assert {r.customer_id for r in part.rows.select("customer_id").distinct().collect()} == {"c1", "c2"}
    key = ("customer_id", "transaction_id")
    shared = history.where("customer_id is not null").select(*key).intersect(requests.select(*key))
    assert shared.count() > 10
    assert_same(part.keys.select(*key), shared)
    assert_same(scores(requests, part), scores(requests, build_index(history, places)))


def test_new_ids_leave_nothing_out(tables):
    history, places, requests = tables
    for some in (requests.where("transaction_id like 'new-%'"), requests.limit(0)):
        part = build_index(history, places, targets=some.select("customer_id", "transaction_id"))
        assert part.keys.isEmpty()


def test_decisions_index_only_the_customers_that_ask(tables, spark, monkeypatch):
    history, places, _ = tables
    # Requests made up for the test; the last one lacks its amount.
    full = {"transactionId": "t001", "customerId": "c1", "amount": 5.0, "timestamp": "2024-01-01T10:00:00"}
    bodies = [full, {**full, "customerId": "nobody"}, {**full, "customerId": "c2", "amount": None}]
    rows = [(k, datetime(2024, 1, 1), "check", json.dumps(body)) for k, body in enumerate(bodies)]
    found = []

    def score(validated, index):
        found.extend(r.customer_id for r in index.rows.select("customer_id").distinct().collect())
        raise RuntimeError("seen")

    monkeypatch.setattr(request_plans, "score_valid_requests", score)
    with pytest.raises(RuntimeError, match="seen"):
        decisions.decide_with_models(spark.createDataFrame(rows, "request_id long, received_at timestamp, route string, body string"), history, places, None, None)
    assert found == ["c1"]
