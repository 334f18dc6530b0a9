"""Approximate nearest neighbours: NN-descent graphs built by Spark joins, and greedy graph search."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from payrisk.llm.storage import save
from payrisk.llm.vectors import distinct_vectors, matrix, usable_vectors

_GRAPH = "shard int, node int, near array<int>, links array<int>, changed int"


def _without_repeats(nodes: np.ndarray) -> np.ndarray:
    """Each row sorted, with -1 for nodes already in it."""
    nodes = np.sort(nodes, axis=1)
    nodes[:, 1:][nodes[:, 1:] == nodes[:, :-1]] = -1
    return nodes


def _reverse(near: np.ndarray, score: np.ndarray, width: int) -> np.ndarray:
    """For each node, the nearest `width` of those that list it; -1 fills."""
    owner = np.repeat(np.arange(len(near)), near.shape[1])
    target, score = near.ravel(), score.ravel()
    order = np.lexsort((-score, target))
    order = order[target[order] >= 0]
    place = np.arange(len(order)) - np.searchsorted(target[order], target[order])
    found = np.full((len(near), width), -1)
    fits = place < width
    found[target[order][fits], place[fits]] = owner[order][fits]
    return found


def _refine(candidates: np.ndarray, old: np.ndarray, unit: np.ndarray, width: int, shard: int) -> pa.Table:
    """The `width` nearest of each node's candidates, as rows of the graph."""
    near, scores = np.full((len(unit), width), -1), np.full((len(unit), width), -2.0)
    for at in range(0, len(unit), 256):
        rows = np.arange(at, min(at + 256, len(unit)))
        options = _without_repeats(np.where(candidates[rows] == rows[:, None], -1, candidates[rows]))
        score = np.where(options < 0, -2.0, np.einsum("ijk,ik->ij", unit[options], unit[rows]))
        best = np.argsort(-score, axis=1, kind="stable")[:, :width]
        near[rows, : best.shape[1]] = np.take_along_axis(options, best, 1)
        scores[rows, : best.shape[1]] = np.take_along_axis(score, best, 1)
    links = np.concatenate([near, _reverse(near, scores, width)], axis=1)
    changed = [len(set(a) - set(b) - {-1}) for a, b in zip(near.tolist(), old.tolist())]
    lists = [pa.array([[n for n in row if n >= 0] for row in table.tolist()], pa.list_(pa.int32())) for table in (near, links)]
    return pa.table([pa.array([shard] * len(unit), pa.int32()), pa.array(range(len(unit)), pa.int32()), *lists, pa.array(changed, pa.int32())], names=["shard", "node", "near", "links", "changed"])


def _padded(column: pa.ChunkedArray, width: int) -> np.ndarray:
    found = np.full((len(column), width), -1)
    for k, row in enumerate(column.to_pylist()):
        found[k, : len(row)] = row[:width]
    return found


def build_graph(nodes: DataFrame, width: int = 16, hop: int = 12, rounds: int = 8, settled: float = 0.01, seed: int = 42) -> DataFrame:
    """Neighbour graph (shard, node, near, links) of `nodes` (shard, node, vector) by NN-descent.

    `near` lists a node's `width` nearest found; `links` adds the nearest of those that list
    it. Each round joins the graph with itself: every node hears of the neighbours of its
    neighbours, through its `hop` first and last links, and keeps the nearest. It ends when less than `settled`
    of the lists' entries have changed, or after `rounds`.
    """

    def first(key: tuple, rows: pa.Table) -> pa.Table:
        unit = matrix(rows.sort_by("node")["vector"])
        random = np.random.default_rng(seed).integers(0, len(unit), (len(unit), 2 * width))
        return _refine(random, np.full((len(unit), width), -1), unit, width, key[0].as_py())

    def again(key: tuple, heard: pa.Table, rows: pa.Table) -> pa.Table:
        rows, heard = rows.sort_by("node"), heard.sort_by("node")
        unit, old = matrix(rows["vector"]), _padded(rows["links"], 2 * width)
        far = heard["far"].combine_chunks()
        owner = np.repeat(heard["node"].to_numpy(), np.diff(far.offsets.to_numpy()))
        place = np.arange(len(owner)) - np.searchsorted(owner, owner)
        told = np.full((len(unit), int(place.max(initial=0)) + 1), -1)
        told[owner, place] = far.flatten().to_numpy()
        return _refine(np.concatenate([old, told], axis=1), _padded(rows["near"], width), unit, width, key[0].as_py())

    graph = save(nodes.groupBy("shard").applyInArrow(first, _GRAPH), "graph")
    total = nodes.count() * width
    for _ in range(rounds):
        offered = F.array_distinct(F.concat(F.slice("links", 1, hop), F.slice(F.reverse("links"), 1, hop)))
        via = graph.select("shard", "node", F.explode(offered).alias("via"))
        heard = via.join(graph.select("shard", F.col("node").alias("via"), offered.alias("far")), ["shard", "via"]).select("shard", "node", "far")
        known = nodes.join(graph.select("shard", "node", "near", "links"), ["shard", "node"])
        graph = save(heard.groupBy("shard").cogroup(known.groupBy("shard")).applyInArrow(again, _GRAPH), "graph")
        if (graph.agg(F.sum("changed")).first()[0] or 0) <= settled * total:
            break
    return graph.select("shard", "node", "near", "links")


def greedy_search(links: np.ndarray, unit: np.ndarray, queries: np.ndarray, found: int, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """(nodes, cosines) of the nearest `found` nodes that a beam search over the graph reaches.

    Every query starts at the same few nodes. It looks at the links of the nearest nodes not
    yet looked at, and ends when the nearest `beam` have all been. -1 fills short rows.
    """
    count = len(queries)
    row = np.arange(count)[:, None]
    seen = np.zeros((count, len(unit) + 1), bool)
    seen[:, -1] = True  # -1 stands for no node
    fresh = np.tile(np.unique(np.linspace(0, len(unit) - 1, 32).astype(int)), (count, 1))
    seen[row, fresh] = True
    nodes, scores, done = np.full((count, beam), -1), np.full((count, beam), -2.0), np.ones((count, beam), bool)
    while True:
        score = np.where(fresh < 0, -2.0, np.einsum("ijk,ik->ij", unit[fresh], queries))
        nodes, scores, done = (np.concatenate(x, axis=1) for x in ((nodes, fresh), (scores, score), (done, fresh < 0)))
        best = np.argsort(-scores, axis=1, kind="stable")[:, :beam]
        nodes, scores, done = (np.take_along_axis(x, best, 1) for x in (nodes, scores, done))
        ahead = np.argsort(done, axis=1, kind="stable")[:, :4]
        open_nodes = np.where(np.take_along_axis(done, ahead, 1), -1, np.take_along_axis(nodes, ahead, 1))
        if (open_nodes < 0).all():
            return nodes[:, :found], scores[:, :found]
        np.put_along_axis(done, ahead, True, 1)
        fresh = np.where(open_nodes[:, :, None] < 0, -1, links[open_nodes]).reshape(count, -1)
        fresh = _without_repeats(np.where(seen[row, fresh], -1, fresh))
        seen[row, fresh] = True


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, shard_rows: int = 2_000, width: int = 16, beam: int = 96, query_rows: int = 1_000, seed: int = 42,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the `k` nearest found of each query, by cosine in double precision.

    `vectors` and `queries` have vec_id and embedding. A vector isn't its own neighbour. Equal
    vectors are indexed once and listed each; ties go to the smaller vec_id; with fewer than
    `k` candidates all are returned. The index is a set of graphs over random shards of about
    `shard_rows` vectors, which bounds a task's memory; queries come in blocks of
    `query_rows` and search every shard. Wider beams find more.

    Rows that `usable_vectors` leaves out take no part on either side. Repeated vec_ids count
    once. An empty table gives an empty result.
    """
    usable = save(usable_vectors(vectors).dropDuplicates(["vec_id"]), "vectors")
    classes = save(distinct_vectors(usable), "vector-classes")
    shards = max(1, -(-classes.count() // shard_rows))
    shard = F.pmod(F.xxhash64(F.lit(seed), "class_id"), F.lit(shards)).cast("int")
    numbered = F.row_number().over(Window.partitionBy("shard").orderBy("class_id")) - 1
    nodes = save(classes.withColumn("shard", shard).select("shard", numbered.alias("node"), "class_id", "vector"), "nodes")
    graph = build_graph(nodes.select("shard", "node", "vector"), width=width, seed=seed)

    one = usable.first()
    asked = save(usable_vectors(queries, len(one.vector) if one else 0).dropDuplicates(["vec_id"]).select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query")), "queries")
    blocks = max(1, -(-asked.count() // query_rows))
    block = F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int")
    every_shard, every_block = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (shards, blocks))
    left = asked.select(every_shard.alias("shard"), block.alias("block"), "query_id", "query").groupBy("shard", "block")
    right = nodes.join(graph.select("shard", "node", "links"), ["shard", "node"]).select("*", every_block.alias("block")).groupBy("shard", "block")

    def search(key: tuple, asked: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("node")
        wanted = matrix(asked["query"])
        if not len(rows) or not len(asked):
            found, scores = np.zeros((0, 1), int), np.zeros((0, 1))
        else:
            found, scores = greedy_search(_padded(rows["links"], 2 * width), matrix(rows["vector"]), wanted, k + 1, beam)
        query, place = np.nonzero(found >= 0)
        return pa.table({
            "query_id": asked["query_id"].combine_chunks().take(pa.array(query)),
            "class_id": rows["class_id"].combine_chunks().take(pa.array(found[query, place])),
            "score": scores[query, place],
        })

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "class_id")
    found = save(
        left.cogroup(right).applyInArrow(search, "query_id long, class_id long, score double")
        .withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1),
        "found",
    )
    wanted = found.select("class_id").distinct().join(classes.select("class_id", "vector"), "class_id")
    own = Window.partitionBy("class_id").orderBy("vec_id")
    members = usable.join(wanted, "vector").select("class_id", "vec_id").withColumn("place", F.row_number().over(own)).where(F.col("place") <= k + 1)
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.drop("place").join(members.drop("place"), "class_id").where("query_id <> vec_id")
        .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
