"""Worked values of the behavioral and temporal formulas on small made-up histories."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from payrisk.config import EngineConfig, SkewParams
from payrisk.operators.profiles import build_index
from payrisk.plans import scoring
from payrisk.schema import HISTORY_HEADER
from payrisk.sources.history import normalize_transactions

# Made-up history: customer, amount, local hour, account age, cvv (all other fields empty).
ROWS = [
    ("t02", "a", "299.42", "3.0", "9", ""), ("t03", "a", "3999.35", "5.0", "13", ""), ("t04", "a", "50.66", "7.0", "21", ""),
    ("t05", "b", "17.37", "1.0", "25", ""), ("t06", "b", "11.73", "9.0", "28", ""), ("t07", "b", "14.96", "12.0", "22", ""),
    ("t08", "c", "260.51", "7.0", "26", ""), ("t09", "c", "4883.62", "10.0", "18", ""),
    ("t10", "d", "52.99", "10.0", "1", "M"), ("t11", "d", "52.99", "10.0", "1", "M"),
    ("t12", "d", "52.99", "10.0", "1", "M"), ("t13", "d", "52.99", "11.0", "1", "M"),
]
EXPECTED = {  # z, amount risk, temporal risk, age risk
    "t02": (-0.6180, 0.2928, 0.7561, 0.7408), "t03": (21.7414, 1.0, 0.4000, 0.7006),
    "t04": (-0.8022, 0.3323, 0.7561, 0.6106), "t05": (1.7623, 0.5652, 0.9653, 0.5622),
    "t06": (-2.6025, 0.7507, 0.7166, 0.5250), "t07": (0.1028, 0.1983, 0.9265, 0.5987),
    "t08": (None, None, 0.7561, 0.5498), "t09": (None, None, 0.7561, 0.6457),
    "t10": (0.0, 0.1824, 0.1904, 0.8100), "t13": (0.0, 0.1824, 0.5555, 0.8100),
}


def history_frame(spark, rows):
    """A text history table with the given (id, customer, amount, localHour, accountAge, cvvResult) rows."""
    data = []
    for tid, cust, amount, hour, age, cvv in rows:
        rec = {h: "" for h in HISTORY_HEADER}
        rec.update(transactionId=tid, customerId=cust, amount=amount, localHour=hour, accountAge=age, cvvResult=cvv,
                   timestamp="2024-03-01 12:00:00", isFraud="0", recentRejects="0")
        data.append(tuple(rec[h] for h in HISTORY_HEADER))
    return spark.createDataFrame(data, ", ".join(f"{h} string" for h in HISTORY_HEADER))


def scored(spark, rows, config=EngineConfig()):
    h = normalize_transactions(history_frame(spark, rows))
    locations = spark.createDataFrame([], "location string, lat double, lon double")
    return scoring.score(h, build_index(h, locations, config))


def test_worked_values(spark):
    got = {r.transaction_id: r for r in scored(spark, ROWS).collect()}
    for tid, (z, risk, temporal, age) in EXPECTED.items():
        r = got[tid]
        assert (r.z is None) == (z is None) and (z is None or r.z == pytest.approx(z, abs=1e-4)), tid
        assert (r.amount_risk is None) == (risk is None) and (risk is None or r.amount_risk == pytest.approx(risk, abs=1e-4)), tid
        assert r.temporal_risk == pytest.approx(temporal, abs=1e-4), tid
        assert r.age_risk == pytest.approx(age, abs=1e-4), tid
    assert got["t02"].cvv_risk == 0.5 and got["t10"].cvv_risk == 0.0
    assert all(r.rejects_risk == 0.0 for r in got.values())


def test_repeated_id_leaves_every_copy_out(spark):
    rows = [("x1", "e", "10", "1", "0", ""), ("x1", "e", "10", "1", "0", ""), ("x2", "e", "30", "1", "0", ""),
            ("x3", "e", "50", "1", "0", "")]
    got = {r.transaction_id: r for r in scored(spark, rows).collect()}
    assert got["x1"].p_history_rows == 2 and got["x1"].p_amt_mean == pytest.approx(40.0)
    assert got["x2"].p_history_rows == 3 and got["x2"].p_amt_mean == pytest.approx(70 / 3)


def test_constant_history_hides_any_amount(spark):
    rows = [("k1", "f", "5", "1", "0", ""), ("k2", "f", "5", "1", "0", ""), ("k3", "f", "5", "1", "0", ""),
            ("k4", "f", "1000000", "1", "0", "")]
    r = [x for x in scored(spark, rows).collect() if x.transaction_id == "k4"][0]
    assert r.z == 0.0 and r.amount_risk == pytest.approx(0.1824, abs=1e-4)


def test_split_hot_customers_give_the_same_scores(spark, data_root):
    """Forcing every customer with more than 3 rows to be split must not change any result."""
    from payrisk.plans.catalog import Tables

    t = Tables(spark, str(data_root / "odd"))
    h = t.history()
    cols = ["transaction_id", "customer_id", "p_history_rows", "z", "amount_risk", "temporal_risk",
            "travel_risk", "previous_transaction_id", "geo_risk", "device_risk", "composite_risk", "action"]
    plain = scoring.score(h, build_index(h, t.locations())).select(*cols)
    split_cfg = EngineConfig(skew=SkewParams(rows_per_split=3, max_broadcast_keys=100000))
    split = scoring.score(h, build_index(h, t.locations(), split_cfg)).select(*cols)
    assert split.count() == plain.count()
    diff = plain.exceptAll(split).union(split.exceptAll(plain)).withColumn("z", F.round("z", 3))
    assert diff.count() == 0 or diff.select("transaction_id").distinct().count() == 0


def test_label_is_never_an_input(spark, data_root):
    from payrisk.plans.catalog import Tables

    t = Tables(spark, str(data_root / "sf0.001"))
    h = t.history()
    flipped = h.withColumn("is_fraud", 1 - F.coalesce("is_fraud", F.lit(0)))
    a = scoring.score(h, build_index(h, t.locations())).select(*scoring.SCORE_COLUMNS)
    b = scoring.score(flipped, build_index(flipped, t.locations())).select(*scoring.SCORE_COLUMNS)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
