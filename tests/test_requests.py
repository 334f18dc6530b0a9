"""Request validation and overlays on made-up request bodies and replies."""

from __future__ import annotations

import datetime as dt

from payrisk.operators.overlay import apply_assessments, parse_verdict
from payrisk.sources.requests import expand_short_requests, validate_any_route, validate_requests

NOW = dt.datetime(2024, 3, 1, 12, 0, 0, tzinfo=dt.timezone.utc)

# Made-up request bodies covering valid, missing, mistyped and malformed input.
FULL = [
    (1, '{"transactionId": "T1", "customerId": "C1", "amount": 10.5, "timestamp": "2024-02-10T21:47:17+05:30"}'),
    (2, '{"transactionId": "T2", "customerId": "C1", "amount": "12.50", "timestamp": "2024-02-10 08:00:00", "localHour": "7", "isProxyIP": "TRUE"}'),
    (3, '{"transactionId": "T3", "amount": "12,50", "timestamp": 5}'),
    (4, '{"transactionId": "T4", "customerId": "C1", "amount": 1, "timestamp": "x", "localHour": 7.5, "isProxyIP": true, "extra": 1}'),
    (5, '{"transactionId": "T5"'),
    (6, ''),
    (7, '[1, 2]'),
    (8, '{"transactionId": "T8", "customerId": null, "amount": 3, "timestamp": "2024-01-01 00:00:00", "accountAge": 21.0}'),
]


def frame(spark, rows, route):
    return spark.createDataFrame([(rid, NOW, route, body) for rid, body in rows], "request_id bigint, received_at timestamp, route string, body string")


def test_full_route_errors_and_defaults(spark):
    got = {r.request_id: r for r in validate_requests(frame(spark, FULL, "check")).collect()}
    assert got[1].valid and got[1].errors == [] and got[1].ts == dt.datetime(2024, 2, 10, 21, 47, 17)
    assert got[1].device_id == "unknown" and got[1].merchant == "Unknown" and got[1].is_proxy_ip == "FALSE"
    assert got[1].local_hour is None and got[1].account_age == 0 and got[1].location == ""
    assert got[2].valid and got[2].amount == 12.5 and got[2].local_hour == 7 and got[2].is_proxy_ip == "TRUE"
    assert got[3].errors == ["missing:customerId", "type:amount", "type:timestamp"] and got[3].transaction_id is None
    assert got[4].errors == ["type:isProxyIP", "type:localHour"]
    assert got[5].errors == ["body"] and got[6].errors == ["body"] and got[7].errors == ["body"]
    assert got[8].errors == ["missing:customerId"]


def test_unparseable_time_is_valid_with_null_ts(spark):
    rows = [(1, '{"transactionId": "T", "customerId": "C", "amount": 1, "timestamp": "yesterday"}')]
    r = validate_requests(frame(spark, rows, "check")).collect()[0]
    assert r.valid and r.ts is None


def test_short_route_defaults(spark):
    rows = [
        (1, '{"transactionId": "S1", "amount": 45000, "location": "Dubai", "device": "NEW-1"}'),
        (2, '{"transactionId": "S2", "amount": 5, "location": "x", "device": "d", "timestamp": "2024-01-02T03:04:05", "customerId": "C9"}'),
        (3, '{"transactionId": "S3", "amount": 5, "device": "d", "timestamp": ""}'),
    ]
    got = {r.request_id: r for r in expand_short_requests(frame(spark, rows, "transaction")).collect()}
    assert got[1].valid and got[1].customer_id == "CUST01" and got[1].device_id == "NEW-1"
    assert got[1].ts == dt.datetime(2024, 3, 1, 12, 0, 0)
    assert got[2].ts == dt.datetime(2024, 1, 2, 3, 4, 5) and got[2].customer_id == "C9"
    assert got[3].errors == ["missing:location"]


def test_verdict_parsing(spark):
    replies = [
        ("ok", 'Here you go:\n```json\n{"decision": "HIGH_RISK", "action": "BLOCK", "reasoning": "odd {hour}"}\n```'),
        ("two", '{"decision": "A", "action": "B", "reasoning": "C"}\n{"decision": "A", "action": "B", "reasoning": "C"}'),
        ("single", "{'decision': 'A', 'action': 'B', 'reasoning': 'C'}"),
        ("missing", '{"decision": "A", "action": "B"}'),
        ("none", "no json here"),
        ("null", None),
        ("lower", '{"decision": "x", "action": "block", "reasoning": "r"}'),
    ]
    df = spark.createDataFrame(replies, "k string, reply string").select("k", parse_verdict("reply").alias("v"))
    got = {r.k: r.v for r in df.collect()}
    assert got["ok"].action == "BLOCK" and got["ok"].reasoning == "odd {hour}"
    assert got["two"] is None and got["single"] is None and got["missing"] is None
    assert got["none"] is None and got["null"] is None
    assert got["lower"].action == "block"


def test_assessment_overlay(spark):
    scored = spark.createDataFrame(
        [(1, "T1", 0.1, "Low", 0.2, "Low", 0.3, "Low", 0.9, "High")],
        "request_id long, transaction_id string, behavioral_risk double, behavioral_label string, temporal_risk double, "
        "temporal_label string, geo_risk double, geo_label string, device_risk double, device_label string",
    )
    t0 = dt.datetime(2024, 1, 1)
    # Made-up outside assessments: a later entry wins, invalid risks keep the computed value.
    assessments = spark.createDataFrame(
        [
            ("T1", " Behavioral", 0.7, None, "r", t0),
            ("T1", "behavioral", 0.2, "low", "old", t0 - dt.timedelta(days=1)),
            ("T1", "temporal", 1.5, "High", "bad", t0),
            ("T1", "geo", float("nan"), "High", "bad", t0),
            ("T1", "device", 0.5, "high", "kept case", t0),
            ("T1", "mood", 0.9, "High", "unknown dimension", t0),
        ],
        "transaction_id string, dimension string, risk double, label string, reason string, assessed_at timestamp",
    )
    got = {r.dimension: r for r in apply_assessments(scored, assessments).collect()}
    assert got["behavioral"].risk == 0.7 and got["behavioral"].label == "High" and got["behavioral"].overridden
    assert got["temporal"].risk == 0.2 and not got["temporal"].overridden
    assert got["geo"].risk == 0.3 and not got["geo"].overridden
    assert got["device"].label == "high" and got["device"].overridden
    assert len(got) == 4


def test_a_filter_on_valid_requests_parses_each_body_once(spark, capsys):
    """Spark moves filters towards the input; one on `valid` must not take the parsing of a body with it for every field."""
    validate_any_route(frame(spark, FULL, "check")).where("valid").select("customer_id").explain()
    filters = [line for line in capsys.readouterr().out.splitlines() if "Filter" in line]
    assert filters and not any("parse" in line.lower() and "json" in line.lower() for line in filters)
