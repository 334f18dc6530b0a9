"""Packing by an exact round trip, and mixing against the target shares."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from payrisk.llm.mixing import in_mixed_order, mix
from payrisk.llm.packing import best_fit_decreasing, pack, token_pieces

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.mark.parametrize("size", [16, 2048])
def test_sequences_hold_every_document_whole(spark, documents, size):
    pieces = token_pieces(documents, f"{FOLDER}/byte_bpe_50k.tiktoken", size)
    rows = pack(pieces.withColumn("offset", F.lit("replaced")), size, group_rows=10).collect()
    reference = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    for doc in documents.collect():
        own = sorted((r for r in rows if r.doc_id == doc.doc_id), key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own)))
        assert [r.start for r in own] == [sum(r.length for r in own[:k]) for k in range(len(own))]
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == [*reference.encode(doc.text or "", add_special_tokens=False).ids, 0]
        assert len(own) == -(-len(ids) // size) and all(r.length == size for r in own[1:])
    for sequence in {r.sequence_id for r in rows}:
        own = sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(r.length for r in own[:k]) for k in range(len(own))]
        assert sum(r.length for r in own) <= size
    assert pack(pieces.where("false"), size).count() == 0


def test_very_long_runs_are_encoded_whole(spark):
    texts = ["x" + "\n " * 600_000 + "y", " " * 1_200_000, "a b" * 70_000 + "\u3000" * 100_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    reference = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    found = token_pieces(docs, f"{FOLDER}/byte_bpe_50k.tiktoken").orderBy("doc_id", "piece").collect()
    for doc_id, text in enumerate(texts):
        ids = np.frombuffer(b"".join(r.ids for r in found if r.doc_id == doc_id), "<u4").tolist()
        assert ids == [*reference.encode(text, add_special_tokens=False).ids, 0]


def test_added_tokens_inside_texts_keep_their_ids(spark):
    end = "<|endoftext|>"
    texts = [end, f"a {end} b", f"a  \n {end}{end}  b", f"<|endoftext{end}|>", "<|ENDOFTEXT|>", " " * 200_000 + end + "\n" * 200_000, f"it's{end}'s"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    reference = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    found = token_pieces(docs, f"{FOLDER}/byte_bpe_50k.tiktoken").orderBy("doc_id", "piece").collect()
    for doc_id, text in enumerate(texts):
        ids = np.frombuffer(b"".join(r.ids for r in found if r.doc_id == doc_id), "<u4").tolist()
        assert ids == [*reference.encode(text, add_special_tokens=False).ids, 0]


def test_best_fit_equals_a_scan_of_all_bins():
    lengths = np.random.default_rng(3).integers(1, 65, 500)
    room, expected = [], {}
    for item in np.argsort(-lengths, kind="stable"):
        fits = [r for r in room if r >= lengths[item]]
        at = room.index(min(fits)) if fits else len(room)
        room += [64] * (not fits)
        expected[item] = room[at]
        room[at] -= lengths[item]
    bins, offsets = best_fit_decreasing(lengths, 64)
    assert bins.max() + 1 == len(room)
    assert all(64 - offsets[item] == space for item, space in expected.items())


@pytest.mark.parametrize("weights", [
    {"a": 5.0, "b": 2.0, "c": 2.0, "d": 1.0}, {"a": 1.0, "b": 2.0}, {"a": 1.0, "b": math.e},
    {**dict.fromkeys("abcdefgh", 0.11), "i": 0.07, "j": 0.03, "k": 0.02},
])
def test_every_slot_is_within_a_block_of_the_targets(spark, weights):
    """Up to the slot in which the first source runs out."""
    total = sum(weights.values())
    sizes = {s: int(9_000 * w / total) + 40 * k for k, (s, w) in enumerate(weights.items())}
    docs = spark.createDataFrame([(s, k) for s, n in sizes.items() for k in range(n)], "source string, k int")
    docs = docs.select(F.concat("source", "k").alias("doc_id"), "source", F.lit("x" * 9).alias("text"))
    found = mix(docs, spark.createDataFrame(list(weights.items()), "source string, weight double"), block_chars=10, round_blocks=64).collect()
    assert sorted(r.slot for r in found) == list(range(sum(sizes.values())))
    taken = {r.slot: r.source for r in found}
    done = dict.fromkeys(weights, 0)
    full = math.ceil(min(sizes[s] * total / w for s, w in weights.items())) - 1
    assert full > 8_900
    for slot in range(full):
        done[taken[slot]] += 1
        assert all(abs(done[s] - (slot + 1) * w / total) < 1 for s, w in weights.items()), (slot, done)
    for s in weights:
        own = sorted((r for r in found if r.source == s), key=lambda r: r.place)
        assert [r.place for r in own] == list(range(0, 10 * len(own), 10))
        assert [r.slot for r in own] == sorted(r.slot for r in own)


def test_mixed_order_keeps_odd_rows(spark, documents):
    docs = documents.withColumn("slot", F.lit(1))
    nameless = docs.limit(2).withColumn("doc_id", F.lit(None).cast("long"))
    given = docs.unionByName(docs.limit(2)).unionByName(nameless)
    found = in_mixed_order(given, block_chars=500, round_blocks=8)
    assert found.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in found.collect()) == Counter((r.doc_id, r.text) for r in given.collect())
    assert mix(docs.where("false")).count() == 0


def test_sequences_follow_the_order_of_the_documents(spark):
    """Made-up pieces, stored in another order than they are to be read in."""
    pieces = spark.range(600).select((F.col("id") * 7 % 600).alias("place"), (F.col("id") % 9 + 1).alias("length"))
    rows = pack(pieces, 10, group_rows=100, order="place").collect()
    first, last = {}, {}
    for r in rows:
        first[r.sequence_id] = min(r.place, first.get(r.sequence_id, r.place))
        last[r.sequence_id] = max(r.place, last.get(r.sequence_id, r.place))
    assert len(rows) == 600 and [first[s] for s in sorted(first)] == sorted(first.values())
    assert max(last[s] - first[s] for s in first) < 100
