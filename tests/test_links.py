"""Groups of a graph and customers linked by devices and addresses, against a plain search. All rows are made up."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from payrisk.operators import components
from payrisk.operators.components import connected_components
from payrisk.operators.links import linked_customers
from payrisk.plans import catalog


def search(links):
    """The smallest id that a plain search reaches from every id."""
    near, found = defaultdict(set), {}
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    for start in sorted(near):
        open_ = [] if start in found else [start]
        while open_:
            at = open_.pop()
            if at not in found:
                found[at] = start
                open_ += near[at]
    return found


@pytest.mark.parametrize("shape", ["chain", "star", "random", "text"])
def test_groups_equal_a_search(spark, monkeypatch, shape):
    pick, rounds = random.Random(5), []
    links = {
        "chain": [(k, k + 1) for k in range(1000)],
        "star": [(500, k) for k in range(1000) if k != 500],
        "random": [(pick.randrange(600), pick.randrange(600)) for _ in range(400)],
        "text": [(f"c{pick.randrange(90)}", f"c{pick.randrange(90)}") for _ in range(60)],
    }[shape]
    plain = components.stage
    monkeypatch.setattr(components, "stage", lambda df, name, **more: rounds.append(name) or plain(df, name, **more))
    kind = "string" if shape == "text" else "long"
    table = spark.createDataFrame(links + links[:3] + [(links[0][0], None)], f"a {kind}, b {kind}")
    expected = search([(a, b) for a, b in links if a != b])
    assert {r.id: r.component_id for r in connected_components(table).collect()} == expected
    assert rounds.count("links") - 1 <= {"chain": 30, "star": 6}.get(shape, 12)
    assert connected_components(table.where("false")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_linked_customers_equal_a_search(spark, data_root, folder):
    history = catalog.Tables(spark, str(data_root / folder)).history(staged=False)
    rows = history.select("customer_id", "device_id", "ip_address", F.coalesce("is_fraud", F.lit(0)).alias("fraud")).where("customer_id is not null").collect()
    links, customers = [], {r.customer_id for r in rows}
    for r in rows:
        if r.device_id and r.device_id.strip(" \t\n\r\f\v") and r.device_id.strip(" \t\n\r\f\v").lower() != "unknown":
            links.append((("c", r.customer_id), ("d", r.device_id)))
        parts = (r.ip_address or "").split(".")
        if len(parts) == 4 and all(p.isascii() and p.isdigit() and len(p) <= 3 and int(p) <= 255 for p in parts):
            links.append((("c", r.customer_id), ("i", r.ip_address)))
    group = {c: g for (kind, c), (_, g) in search(links).items() if kind == "c"}
    group = {c: group.get(c, c) for c in customers}
    expected = {
        c: (g, sum(x == g for x in group.values()), sum(group[r.customer_id] == g for r in rows), sum(group[r.customer_id] == g and r.fraud == 1 for r in rows))
        for c, g in list(group.items())[:300]
    }
    found = {r[0]: tuple(r[1:]) for r in linked_customers(history).collect()}
    assert found.keys() == customers
    assert {c: found[c] for c in expected} == expected
