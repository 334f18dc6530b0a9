"""Groups of a graph: everything that is linked directly or through others.

Every round merges each vertex into the first one of its neighbourhood. By smallest id alone a
chain of rising ids would lose one link a round, so after two rounds the vertices are ordered by
a hash, and by a new one every two rounds. On average a new order leaves less than three quarters of
them, whatever the graph, so the number of rounds grows with the logarithm of its size. The
second round with an order gathers what the first has put around one vertex.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.operators.skew import stage, unstage


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component_id) for every id in `links` (columns a, b): the smallest id reachable.

    Neighbourhoods are only ever aggregated, so a vertex with very many links burdens no task.
    Links with a null end and links of a vertex to itself join nothing; repeated links count
    once; no links give no rows.
    """
    links = stage(links.where("a <> b").select("a", "b").distinct(), "links", spread=False)
    steps = []
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = len(steps) // 2

        def place(c: str):
            hashed = [F.xxhash64(F.lit(order), c).alias("hash")] if order else []
            return F.struct(*hashed, F.col(c).alias("id"))

        first = F.least(place("a"), F.col("first"))["id"]
        step = both.groupBy("a").agg(F.min(place("b")).alias("first")).select(F.col("a").alias("id"), first.alias("to"))
        steps.append(stage(step, "contraction", spread=False))
        left, right = (steps[-1].select(F.col("id").alias(c), F.col("to").alias(f"{c}_to")) for c in "ab")
        fewer = links.join(left, "a").join(right, "b").where("a_to <> b_to").select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b"))
        fewer = stage(fewer.distinct(), "links", spread=False)
        unstage(links)
        links = fewer
    if not steps:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    # From the last and smallest step back, so that each join is as small as its step.
    found = steps.pop()
    while steps:
        step = steps.pop()
        onward = found.select(F.col("id").alias("to"), F.col("to").alias("end"))
        joined = stage(step.join(onward, "to", "left").select("id", F.coalesce("end", "to").alias("to")), "contraction", spread=False)
        unstage(found)
        unstage(step)
        found = joined
    smallest = found.groupBy("to").agg(F.min(F.least("id", "to")).alias("component_id"))
    return found.join(smallest, "to").select("id", "component_id")
