"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.llm.storage import number_rows, save
from payrisk.operators.components import connected_components

BITS = 64


def fingerprint(text: bytes, shingle_words: int, seed: int) -> int:
    """SimHash of a text: bit i is set if it is set in over half of the shingles' hashes.

    A-Z are lower-cased; words are runs without ASCII white space. Repeated shingles count
    each time; a text of fewer words is one shingle; a text without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    runs = [words[i:] for i in range(shingle_words)] if len(words) >= shingle_words else [[b" ".join(words)]]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, seed) for s in map(b" ".join, zip(*runs))], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)]
        ones += np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 3, seed: int = 42) -> DataFrame:
    """(doc_id, fingerprint as BIGINT) of every whole text; a null text counts as empty."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py() or b"", shingle_words, seed) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], names=["doc_id", "fingerprint"])

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(hashed, "doc_id long, fingerprint long")


def _ring(segments: int) -> list[tuple[int, int]]:
    """(first bit, width) of each segment."""
    cuts = [BITS * i // segments for i in range(segments + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _chain_mask(ring: list[tuple[int, int]], start: int, length: int) -> int:
    """Mask, as a signed long, of `length` consecutive segments of the ring from `start` on."""
    mask = 0
    for k in range(length):
        at, width = ring[(start + k) % len(ring)]
        mask |= ((1 << width) - 1) << at
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def near_fingerprints(prints: DataFrame, max_distance: int = 2, segments: int = 5, crowd: int = 64) -> DataFrame:
    """Links (a, b) that join all distinct `fingerprint` values at `max_distance` (1 or 2) or fewer bits.

    Pigeonring principle: if two fingerprints differ in at most t bits, then some chain of
    consecutive segments of the ring starts where, for every length l, the first l segments
    differ in at most l * t / segments bits. The lengths whose budget is below one bit must
    be equal, which makes an equality join; the longer chains prune its pairs before the full
    distance is looked at.

    A chain value that more than `crowd` fingerprints share isn't joined with itself. Its
    members are linked through the values one bit away from them: two fingerprints at
    distance 2 or less have such a value in common, and all that have one in common are at
    distance 2 or less. So each links to the smallest of them, and no pair is listed. With
    `max_distance` 1 the pairs are only linked when one of them is that value.
    """
    if max_distance not in (1, 2):
        raise ValueError("max_distance must be 1 or 2")
    ring = _ring(segments)
    equal = (segments - 1) // max_distance
    chains = F.array(*[
        F.struct(F.lit(i).alias("start"), F.col("fingerprint").bitwiseAND(F.lit(_chain_mask(ring, i, equal))).alias("chain"))
        for i in range(segments)
    ])
    keyed = prints.select("fingerprint", F.inline(chains))
    shared = keyed.groupBy("start", "chain").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    members = save(keyed.join(shared, ["start", "chain"]), "chains")

    def differing(mask: int | Column) -> Column:
        return F.bit_count(F.col("a").bitwiseXOR(F.col("b")).bitwiseAND(F.lit(mask)))

    few = members.where(F.col("members") <= crowd)
    pairs = few.withColumnRenamed("fingerprint", "a").join(
        few.select("start", "chain", F.col("fingerprint").alias("b")), ["start", "chain"]
    ).where("a < b")
    for length in range(equal + 1, segments):
        budget = length * max_distance // segments
        mask = F.element_at(F.array(*[F.lit(_chain_mask(ring, i, length)) for i in range(segments)]), F.col("start") + 1)
        pairs = pairs.where(differing(mask) <= budget)
    pairs = pairs.where(differing(-1) <= max_distance).select("a", "b")

    flips = [F.col("fingerprint").bitwiseXOR(F.lit(1 << k if k < BITS - 1 else -(1 << k))) for k in range(BITS)]
    crowded = members.where(F.col("members") > crowd).select("fingerprint").distinct()
    around = crowded.select("fingerprint", F.explode(F.array("fingerprint", *flips)).alias("centre"))
    if max_distance == 1:
        around = around.where("fingerprint <> centre").join(crowded.select(F.col("fingerprint").alias("centre")), "centre")
        return pairs.unionByName(around.select(F.col("fingerprint").alias("a"), F.col("centre").alias("b")))
    least = around.groupBy("centre").agg(F.min("fingerprint").alias("b"), F.max("fingerprint").alias("most")).where("b < most")
    return pairs.unionByName(around.join(least, "centre").where("fingerprint <> b").select(F.col("fingerprint").alias("a"), "b").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, seed: int = 42) -> DataFrame:
    """(doc_id, fingerprint, component_id) per document: the smallest doc_id reachable by near fingerprints.

    Null and empty texts have fingerprint 0 and are linked like any other. Rows that repeat
    a doc_id are kept, each with the fingerprint of its own text. An empty table gives an
    empty result; other columns are ignored.
    """
    prints = save(fingerprints(docs, shingle_words, seed), "fingerprints")
    classes = save(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-classes")
    links = near_fingerprints(classes.select("fingerprint"), max_distance)
    a, b = (classes.select(F.col("fingerprint").alias(c), F.col("first_id").alias(f"{c}_id")) for c in "ab")
    groups = connected_components(links.join(a, "a").join(b, "b").select(F.col("a_id").alias("a"), F.col("b_id").alias("b")))
    labelled = classes.join(groups.withColumnRenamed("id", "first_id"), "first_id", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id")
    )
    return prints.join(labelled, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first_of_group(docs: DataFrame, **settings) -> DataFrame:
    """One row of each group of near-duplicates: the one with the smallest doc_id, and any one of those that repeat it.

    Rows are told apart by a number of their own, so copies with the same doc_id or none go,
    and different texts that share a doc_id are judged each. Rows without a doc_id come last.
    """
    numbered, row = number_rows(docs)
    groups = near_duplicates(numbered.select(F.col(row).alias("doc_id"), "text"), **settings).select(F.col("doc_id").alias(row), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("nameless"), F.col("doc_id"), F.col(row))
    first = numbered.select("doc_id", row).join(groups, row).groupBy("component_id").agg(F.min(order)[row].alias(row))
    later = save(numbered.select(row).join(first, row, "left_anti"), "later-copies")
    return numbered.join(later, row, "left_anti").select(docs.columns)
