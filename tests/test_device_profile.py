"""Ordered first-use lists against a brute-force computation over every (row, other row) pair."""

from __future__ import annotations

import pandas as pd

from payrisk.plans import catalog


def _brute(h: pd.DataFrame) -> dict:
    out = {}
    for i, r in h.iterrows():
        if r.customer_id is None:
            out.setdefault(r.transaction_id, []).append((0, [], [], []))
            continue
        hist = h[(h.customer_id == r.customer_id) & (h.transaction_id != r.transaction_id)].copy()
        hist["late"] = hist.ts.isna()
        hist = hist.sort_values(["late", "ts", "transaction_id"], kind="stable")

        def firsts(col):
            seen = []
            for v in hist[col]:
                if v is not None and v not in seen:
                    seen.append(v)
            return seen

        out.setdefault(r.transaction_id, []).append(
            (len(hist), firsts("device_id")[:10], firsts("device_type"), firsts("browser_type"))
        )
    return out


def test_device_profile_matches_brute_force(spark, data_root):
    t = catalog.Tables(spark, str(data_root / "odd"))
    h = t.history(staged=False).select("transaction_id", "customer_id", "ts", "device_id", "device_type", "browser_type")
    expected = _brute(h.toPandas().astype(object).where(lambda d: d.notna(), None))
    got = {}
    for r in catalog.device_profile(spark, str(data_root / "odd")).collect():
        got.setdefault(r.transaction_id, []).append((r.history_rows, list(r.device_ids), list(r.device_types), list(r.browsers)))
    assert sorted(got) == sorted(expected)
    for k in expected:
        assert sorted(map(repr, got[k])) == sorted(map(repr, expected[k])), k
