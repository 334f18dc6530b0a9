"""SimHash groups and repeated passages against brute force over all pairs and windows."""

from __future__ import annotations

import re

import pytest
import xxhash
from pyspark.sql import functions as F

from payrisk.llm.repeated_passages import remove_repeated_passages
from payrisk.llm.simhash import fingerprints, keep_first_of_group, near_duplicates, near_fingerprints

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def simhash(text: str | None) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(links: dict) -> dict:
    """Smallest key reachable, for a dict of neighbour sets."""
    found = {}
    for start in sorted(links):
        todo = [start] if start not in found else []
        while todo:
            at = todo.pop()
            if at not in found:
                found[at] = start
                todo += links[at]
    return found


def test_groups_equal_brute_force(spark, documents):
    rows = documents.collect()
    prints = {r.doc_id: simhash(r.text) for r in rows}
    links = {a: {b for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2} for a in prints}
    found = near_duplicates(documents).collect()
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == components(links)
    kept = keep_first_of_group(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(components(links).values()))


@pytest.mark.parametrize("distance", [1, 2])
@pytest.mark.parametrize("crowd", [3, 1000])
def test_crowded_chains_link_alike(spark, distance, crowd):
    """A dense ball of fingerprints, scattered ones and a chain, by joins and by shared centres."""
    centre = 0x0123456789ABCDEF
    values = {centre ^ (1 << a) ^ (1 << b) for a in range(0, 64, 5) for b in range(0, 64, 7)} | {centre}
    values |= {xxhash.xxh64_intdigest(str(k)) for k in range(50)} | {(1 << k) - 1 for k in range(0, 64, 2)}
    signed = {v - (1 << 64) if v >> 63 else v for v in values}
    found = near_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), distance, crowd=crowd).collect()
    assert all((r.a ^ r.b).bit_count() <= distance or ((r.a ^ r.b) % (1 << 64)).bit_count() <= distance for r in found)
    linked = {v: set() for v in signed}
    for r in found:
        linked[r.a].add(r.b)
        linked[r.b].add(r.a)
    near = {a: {b for b in signed if ((a ^ b) % (1 << 64)).bit_count() <= distance} for a in signed}
    assert components(linked) == components(near)


def kept_words(texts: dict, window: int) -> dict:
    seen, found = set(), {}
    for doc_id in sorted(texts):
        words = WORD.findall(texts[doc_id] or "")
        gone = set()
        for s in range(len(words) - window + 1):
            key = tuple(words[s : s + window])
            if key in seen:
                gone.update(range(s, s + window))
            seen.add(key)
        found[doc_id] = (len(words), len(gone), [w for i, w in enumerate(words) if i not in gone])
    return found


@pytest.mark.parametrize("window", [20, 7, 3])
def test_repeated_passages_equal_brute_force(spark, documents, window):
    expected = kept_words({r.doc_id: r.text for r in documents.collect()}, window)
    found = remove_repeated_passages(documents, window)
    assert found.columns == [*documents.columns, "n_words", "n_removed"]
    rows = found.collect()
    assert {r.doc_id: (r.n_words, r.n_removed, WORD.findall(r.text or "")) for r in rows} == expected
    before = {r.doc_id: r for r in documents.collect()}
    assert all(r.text == before[r.doc_id].text for r in rows if not r.n_removed)


def test_repeated_rows_and_empty_tables(spark, documents):
    twice = documents.unionByName(documents)
    once, again = near_duplicates(documents).collect(), near_duplicates(twice).collect()
    assert sorted(again) == sorted([*once, *once])
    assert remove_repeated_passages(twice).count() == twice.count()
    none = documents.where("false")
    assert near_duplicates(none).count() == fingerprints(none).count() == remove_repeated_passages(none).count() == 0


def test_one_row_of_each_group_stays_whatever_its_doc_id(spark):
    a, b, c, d = (" ".join(f"{name}{k}" for k in range(80)) for name in "abcd")
    rows = [(1, a), (1, a), (2, b), (2, a), (None, c), (None, c), (3, c), (None, d), (None, d)]
    kept = keep_first_of_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, d), (1, a), (2, b), (3, c)]


def test_very_long_texts_and_words(spark):
    """Words longer than a hashing block, and a text of several blocks, repeated in another document."""
    long = "x" * 3_000_000 + " " + " ".join(f"n{k}" for k in range(300_000))
    docs = spark.createDataFrame([(1, long), (2, "start " + long)], "doc_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_removed, r.size) for r in remove_repeated_passages(docs).select("*", F.length("text").alias("size")).collect()}
    assert found == {1: (300_001, 0, len(long)), 2: (300_002, 300_001, 6)}


def test_patterns_of_two_letters_are_told_apart(spark):
    """Long words in which two letters follow the parity of set bits: powers of any factor cancel for them."""
    one = "".join("ab"[k.bit_count() % 2] for k in range(2048))
    other = "".join("ba"[k.bit_count() % 2] for k in range(2048))
    shared = [f"w{k}" for k in range(19)]
    docs = spark.createDataFrame([(1, " ".join([*shared, one])), (2, " ".join([*shared, other]))], "doc_id long, text string")
    assert [r.n_removed for r in remove_repeated_passages(docs).collect()] == [0, 0]


def test_passages_are_cut_by_row_whatever_the_ids(spark):
    passage, one, other = (" ".join(f"{name}{k}" for k in range(40)) for name in "pxy")
    rows = [(1, passage), (2, f"{one} {passage}"), (2, other), (None, f"short {passage}"), (None, None)]
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 9, (r.text or "").strip(), r.n_removed) for r in found.collect()) == [(1, passage, 0), (2, one, 40), (2, other, 0), (9, "", 0), (9, "short", 40)]
