"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = (
    "txn_history", "geo_locations", "card_txns", "fraud_list", "account_snapshots", "upi_txns",
    "check_requests", "model_assessments", "verdict_replies",
)


def duck(sql: str, data_dir) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "item") and not hasattr(v, "isoformat"):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    return v


def _sort_key(row):
    # Exact columns first, then floats at 9 places, so ties on exact columns are broken by values.
    exact = [(0, "") if v is None else (2, str(v)) for v in row if not isinstance(v, float)]
    floats = [(0, 0.0) if v is None else (1, round(v, 9)) for v in row if isinstance(v, float)]
    return exact + floats


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, tol: float = 1e-4) -> None:
    """Multiset equality of two tables with a tolerance on floating columns."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    actual, expected = actual.copy(), expected.copy()
    for c in actual.columns:
        kinds = {actual[c].dtype.kind, expected[c].dtype.kind}
        if "f" in kinds and kinds != {"f"}:
            # An integer column read with nulls as floating on one side only.
            actual[c] = actual[c].astype("Int64")
            expected[c] = expected[c].astype("Int64")
    a = sorted((tuple(_norm_value(v) for v in r) for r in actual.itertuples(index=False)), key=_sort_key)
    e = sorted((tuple(_norm_value(v) for v in r) for r in expected.itertuples(index=False)), key=_sort_key)
    bad = 0
    first = None
    for ra, re in zip(a, e):
        for va, ve, col in zip(ra, re, actual.columns):
            if isinstance(va, float) or isinstance(ve, float):
                ok = (va is None and ve is None) or (
                    va is not None and ve is not None and abs(float(va) - float(ve)) <= tol * max(1.0, abs(float(ve)))
                )
            else:
                ok = va == ve or (va is not None and ve is not None and str(va) == str(ve))
            if not ok:
                bad += 1
                first = first or (col, va, ve, ra, re)
    assert bad == 0, f"{bad} mismatching values; first: {first}"
