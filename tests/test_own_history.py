"""A whole history scored at once: the same values as through the index tables, without dealing rows out again."""

from __future__ import annotations

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from payrisk.operators import own_history
from payrisk.operators.first_use import device_profile
from payrisk.operators.profiles import build_index
from payrisk.operators.skew import stage
from payrisk.plans import scoring
from payrisk.schema import HISTORY_HEADER
from payrisk.sources.history import normalize_transactions


def made_up_history(spark):
    """Made-up rows whose ids, devices, places and hours repeat within and across customers; some values are missing."""
    data = []
    for k in range(300):
        row = dict.fromkeys(HISTORY_HEADER) | {
            "transactionId": f"t{k * 7 % 200:03}", "customerId": f"c{k % 5}" if k % 11 else None, "amount": str(k * 37 % 101 + 0.5),
            "timestamp": f"2024-03-{k * 13 % 28 + 1:02} {k % 24:02}:00:00" if k % 17 else None, "localHour": str(k * 5 % 24) if k % 5 == 1 else None,
            "deviceId": f"d{k * 3 % 8}" if k % 7 else None, "deviceType": ("PC", "Mobile", None)[k % 3], "browserType": ("IE", "Chrome")[k // 9 % 2],
            "location": ("Here", "There", "Nowhere", None)[k // 5 % 4], "isFraud": "0",
        }
        data.append(tuple(row.values()))
    return stage(normalize_transactions(spark.createDataFrame(data, ", ".join(f"{h} string" for h in HISTORY_HEADER))), "made-up")


@pytest.fixture(scope="module")
def indexed(spark):
    history = made_up_history(spark)
    return history, build_index(history, spark.createDataFrame([("Here", 10.0, 20.0), ("There", 30.0, 50.0)], "location string, lat double, lon double"))


def test_the_index_tables_give_the_same_signals(indexed):
    history, index = indexed
    rounded = [F.round(c, 6).alias(c) for c in scoring.SIGNAL_COLUMNS]
    at_once, joined = (
        scoring.score(history, i).select("transaction_id", "customer_id", "p_history_rows", "previous_transaction_id", *rounded)
        for i in (index, replace(index, history=None))
    )
    assert at_once.exceptAll(joined).isEmpty() and joined.exceptAll(at_once).isEmpty()


def test_rows_are_dealt_out_by_customer_only(indexed, capsys):
    history, index = indexed
    scoring.score(history, index).select("transaction_id", "composite_risk").explain()
    plan = capsys.readouterr().out
    dealt = re.findall(r"hashpartitioning\((.*)\)", plan)
    assert dealt and not any("transaction_id" in keys for keys in dealt)


def test_values_read_from_other_columns_are_not_dealt_out(indexed, capsys):
    scoring.score(indexed[0], indexed[1]).select("composite_risk").explain("formatted")
    dealt = re.findall(r"Input \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\(.*REPARTITION_BY_NUM", capsys.readouterr().out)
    names = {column.split("#")[0] for columns in dealt for column in columns.split(", ")}
    assert names and names <= {*indexed[0].columns, "own_lat", "own_lon"}


def test_lists_of_devices_are_joined_last(indexed, capsys):
    """A customer's lists are wide: no row is dealt out again after the join that brings them."""
    device_profile(indexed[0]).explain()
    last = next(line for line in capsys.readouterr().out.splitlines() if "Join" in line)
    assert "customer_id" in last and "transaction_id" not in last


def test_large_histories_are_dealt_into_more_parts(indexed, monkeypatch, capsys):
    """A task sorts the rows that it holds several times, so their number must not grow with the history."""
    monkeypatch.setattr(own_history, "ROWS_PER_TASK", 1)
    own_history.profile_history(indexed[1]).explain()
    known = indexed[0].where("customer_id is not null").count()
    assert f", {known})" in "".join(re.findall(r"hashpartitioning\(customer_id\S*, \d+\)", capsys.readouterr().out))


def test_large_customers_get_the_same_profiles(indexed, monkeypatch):
    index = indexed[1]
    rounded = [F.round(c, 6).alias(c) for c in scoring.SIGNAL_COLUMNS]
    scores = []
    for most in (1_000, 54):
        monkeypatch.setattr(own_history, "MOST_ROWS_OF_CUSTOMER", most)
        scores.append(scoring.score(index.history, index).select("transaction_id", "customer_id", "p_history_rows", "previous_transaction_id", *rounded))
    assert scores[0].exceptAll(scores[1]).isEmpty() and scores[1].exceptAll(scores[0]).isEmpty()


def test_device_lists_are_dealt_out_by_customer_only(indexed, monkeypatch, capsys):
    """Large customers take another way to the same lists, also where an id brings more devices than are shown."""
    found = device_profile(indexed[0], shown=2)
    found.explain()
    dealt = re.findall(r"hashpartitioning\((.*)\)", capsys.readouterr().out)
    assert dealt and not any("transaction_id" in keys or "value" in keys for keys in dealt)
    monkeypatch.setattr(own_history, "MOST_ROWS_OF_CUSTOMER", 54)
    joined = device_profile(indexed[0], shown=2)
    assert found.exceptAll(joined).isEmpty() and joined.exceptAll(found).isEmpty()
