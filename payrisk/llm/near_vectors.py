"""Near-duplicate embeddings: iterative quantisation, multi-index Hamming tables, exact comparison."""

from __future__ import annotations

import math
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.storage import save
from payrisk.llm.vectors import distinct_vectors, matrix, usable_vectors
from payrisk.operators.components import connected_components


def learn_rotation(sample: np.ndarray, bits: int, seed: int, steps: int = 30) -> np.ndarray:
    """Projection (dimensions x bits) whose signs are balanced codes close to the data.

    Principal directions are rotated so that the signs of the projected sample are as near to
    it as possible: by turns the codes are taken, and the rotation that fits them best.
    """
    _, axes = np.linalg.eigh(np.cov(sample, rowvar=False).reshape(sample.shape[1], -1))
    axes = axes[:, ::-1][:, :bits]
    projected = sample @ axes
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(bits, bits)))[0]
    for _ in range(steps):
        left, _, right = np.linalg.svd(np.where(projected @ rotation >= 0, 1.0, -1.0).T @ projected)
        rotation = (left @ right).T
    return axes @ rotation


def table_plan(rows: int, dimensions: int, threshold: float, recall: float, bucket_rows: int = 256) -> tuple[int, int]:
    """(bits of a key, number of tables) for `recall` of pairs right at `threshold`.

    Keys have so many bits that a bucket of evenly spread vectors holds about `bucket_rows`. A
    pair at angle a agrees in a bit with probability 1 - a / pi, and is found if it agrees in
    all bits of a key in one table.
    """
    key_bits = min(dimensions, max(4, round(math.log2(max(rows, 1) / bucket_rows)))) if rows > bucket_rows else 1
    agree = (1 - math.acos(threshold) / math.pi) ** key_bits
    return key_bits, math.ceil(math.log(1 - recall) / math.log(1 - agree))


def centred_tables(norms: np.ndarray, bits: int, threshold: float, recall: float, most: int) -> int | None:
    """Number of tables for `recall` of pairs right at `threshold` if codes are taken from a centre; None if over `most`.

    `norms` are the distances of sampled vectors from the centre. Two unit vectors right at the
    threshold are equally far apart from wherever they are seen, so the angle between them
    grows as the centre gets nearer: its sine is at most their distance over that of either
    from the centre. Vectors nearer to the centre than to each other count as never found.
    """
    apart = math.sqrt(2 - 2 * threshold)
    sines = np.minimum(1, apart / np.maximum(norms, 1e-12))
    missed = 1 - np.where(sines < 1, 1 - np.arcsin(sines) / math.pi, 0) ** bits
    tables = 1 + bisect_left(range(1, most + 1), recall, key=lambda n: 1 - np.mean(missed**n))
    return tables if tables <= most else None


def _local_links(key: tuple, rows: pa.Table, threshold: float) -> pa.Table:
    """Links between the vectors of one bucket, or of two parts of a large one."""
    table, first, second = key[0].as_py(), key[2].as_py(), key[3].as_py()
    unit, part = matrix(rows["vector"]), rows["part"].to_numpy()
    keys = np.stack(rows["keys"].to_numpy(zero_copy_only=False))
    ids, members = rows["class_id"].to_numpy(), rows["members"].to_numpy()
    near = unit @ unit.T >= threshold
    np.fill_diagonal(near, False)
    if first != second:
        near &= part[:, None] != part[None, :]
    for earlier in range(table):  # pairs that an earlier table has found
        near &= keys[:, earlier][:, None] != keys[:, earlier][None, :]
    linked = np.flatnonzero(near.any(axis=1))
    near = near[np.ix_(linked, linked)]
    ids = ids[linked]
    least = ids.copy()
    while len(ids):
        lower = np.minimum(least, np.where(near, least[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (lower == least).all():
            break
        least = lower
    return pa.table({"class_id": ids, "links": near @ members[linked], "least": least})


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.95, recall: float = 0.9999, sample_rows: int = 10_000, part_rows: int = 1_500, seed: int = 42,
) -> DataFrame:
    """(vec_id, n_links, component_id, kept) per row: how many others have a cosine of `threshold` or more.

    component_id is the smallest vec_id reachable by such links, and `kept` marks it. Equal
    vectors are compared once. The rotations are learned on `sample_rows` vectors chosen by a
    hash; all vectors are coded. Pairs that share a key in a Hamming table are compared on the
    original vectors in double precision, each pair in the first table it shares; `recall` is
    the share found of pairs right at the threshold, and more of closer ones, also if all
    vectors have a direction in common. Large buckets
    are cut into parts of about `part_rows`, and every two parts meet in a task.

    Rows that `usable_vectors` leaves out have no links. Rows that repeat a vec_id count as
    vectors of their own with that id. An empty table gives an empty result.
    """
    usable = save(usable_vectors(vectors), "vectors")
    classes = save(distinct_vectors(usable), "vector-classes")
    rows = classes.count()
    sample = classes.orderBy(F.xxhash64(F.lit(seed), "class_id"), "class_id").limit(sample_rows).select("vector").toArrow()
    sample = matrix(sample["vector"])
    dimensions = sample.shape[1]
    bits, tables = table_plan(rows, dimensions, threshold, recall)
    mean = sample.mean(axis=0) if len(sample) else np.zeros(dimensions)
    # Codes from the mean spread vectors with a common direction over the buckets, for more tables.
    centred = centred_tables(np.linalg.norm(sample - mean, axis=1), bits, threshold, recall, 10 * tables) if len(sample) > 1 else None
    centre, tables = (mean, centred) if centred else (np.zeros(dimensions), tables)
    from_each = dimensions // bits
    if len(sample) > 1:
        learned = [learn_rotation(sample - mean, dimensions, seed + k)[:, : from_each * bits] for k in range(-(-tables // from_each))]
        planes = np.concatenate(learned, axis=1)[:, : tables * bits]
    else:
        planes = np.ones((dimensions, tables * bits))

    def code(batches):
        places = 1 << np.arange(bits, dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                signs = (matrix(batch.column("vector")) - centre) @ planes >= 0
                keys = signs.reshape(batch.num_rows, tables, bits) @ places
                yield batch.append_column("keys", pa.array(list(keys), pa.list_(pa.int64())))

    coded = save(classes.mapInArrow(code, "class_id long, vector array<double>, members long, keys array<long>"), "codes")
    keyed = coded.select("class_id", F.posexplode("keys").alias("table", "key"))
    buckets = keyed.groupBy("table", "key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / part_rows).cast("int")
    spread = (
        coded.select("*", F.posexplode("keys").alias("table", "key")).join(buckets, ["table", "key"])
        .withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("class_id"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("table", "key", F.least("part", "other").alias("first"), F.greatest("part", "other").alias("second"), "part", "class_id", "vector", "members", "keys")
    )
    found = save(
        spread.groupBy("table", "key", "first", "second")
        .applyInArrow(lambda key, rows: _local_links(key, rows, threshold), "class_id long, links long, least long"),
        "vector-links",
    )
    counts = found.groupBy("class_id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("class_id").alias("a"), F.col("least").alias("b")))
    judged = (
        classes.join(counts, "class_id", "left").join(groups.withColumnRenamed("id", "class_id"), "class_id", "left")
        .select("vector", (F.coalesce("links", F.lit(0)) + F.col("members") - 1).alias("n_links"), F.coalesce("component_id", "class_id").alias("component_id"))
    )
    linked = usable.join(judged, "vector").select("vec_id", "n_links", "component_id")
    alone = vectors.select("vec_id").exceptAll(usable.select("vec_id"))
    rest = alone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(rest).withColumn("kept", F.col("vec_id") == F.col("component_id"))
