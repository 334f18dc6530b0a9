"""Held-out accuracy of the quality and language models, and the effect of host evidence."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from payrisk.llm.language import declared_in_markup, identify_language, keep_identified, suffix_language
from payrisk.llm.quality import judge_quality

#: Common words of three languages, for made-up texts.
WORDS = {
    "en": "the of and to in is that it was for with his they this have from which when there their".split(),
    "fr": "le la les des une dans pour que qui sur avec plus elle nous vous mais sont cette être était".split(),
    "de": "der die und das nicht von sie ist des sich mit dem dass auch eine wird nach über größe einem".split(),
}


def text(language: str, seed: int, size: int = 40) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS[language]) for _ in range(size))


@pytest.fixture(scope="module")
def told(spark):
    """Texts of which two thirds declare their language, from hosts with one language each."""
    rows = [(k, text(language, k), language if k % 3 else None, f"{language}.example") for k in range(600) for language in [("en", "fr", "de")[k // 3 % 3]]]
    return spark.createDataFrame(rows, "doc_id long, text string, declared string, host string")


def test_language_of_held_out_texts(spark, told):
    found = identify_language(told).join(told, "doc_id").where("declared is null").collect()
    assert len(found) == 200
    assert all(r.language == r.host[:2] for r in found)


def test_languages_are_known_however_rare_they_are(spark):
    """One in 400 documents is German, and 60 more languages have 20 documents each, with made-up words."""
    rows = [(k, text("en", k, 12), "en") for k in range(12_000)] + [(20_000 + k, text("de", k), "de" if k < 30 else None) for k in range(40)]
    made = {f"x{n}": ["".join(random.Random(f"{n} {w}").choices("abcdefghijklmnopqrstuvwxyz", k=6)) for w in range(20)] for n in range(60)}
    rows += [(30_000 + 100 * n + k, " ".join(random.Random(k).choices(words, k=40)), name) for n, (name, words) in enumerate(made.items()) for k in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, declared string")
    found = {r.doc_id: r.language for r in identify_language(docs).where("doc_id >= 20000").collect()}
    assert found == {doc_id: declared or "de" for doc_id, _, declared in rows if doc_id >= 20_000}


def test_other_evidence_decides_short_texts_and_noise_is_rejected(spark, told):
    odd = [
        (1001, "x", "de", None), (1002, "x", None, "fr.example"), (1003, "", "de", "de.example"), (1004, None, "fr", "fr.example"), (1005, "123 .. 456", "en", None),
        (1006, " ".join("".join(random.Random(k).choices("qxzjkvwy", k=7)) for k in range(300)), None, None), (1007, text("en", 9, 30_000), "xx", "new.example"), (1001, "x", "de", None),
    ]
    docs = told.unionByName(spark.createDataFrame(odd, told.schema)).withColumn("language", F.lit("clash"))
    found = {r.doc_id: r.language for r in identify_language(docs).where("doc_id > 1000").collect()}
    assert found == {1001: "de", 1002: "fr", 1003: None, 1004: None, 1005: None, 1006: None, 1007: "en"}
    assert identify_language(docs).count() == docs.count()
    feed = docs.withColumnsRenamed({"declared": "lang", "host": "source"})
    kept = keep_identified(feed)
    assert kept.columns == feed.columns
    assert kept.count() == docs.count() - 4
    assert identify_language(docs.where("false")).count() == 0


def test_markup_and_suffix(spark):
    rows = [('<!DOCTYPE html><HTML class="a" lang="de-AT">', "http://a.fr/x.de"), ("<html><p lang='en'>", "https://b.example.com"), (None, None), ("<html lang=fr>", "http://c.at:80/")]
    found = spark.createDataFrame(rows, "html string, url string").select(declared_in_markup(F.col("html")), suffix_language(F.col("url"))).collect()
    assert [tuple(r) for r in found] == [("de", "fr"), (None, None), (None, None), ("fr", "de")]


def test_quality_of_held_out_texts(spark):
    rows = []
    for k in range(1_200):
        good = k % 4 != 0
        words = text("en", k) if good else " ".join(f"{w}$$$" if k % 8 else f"{w} {w} buy" for w in text("en", k).split())
        rows.append((k, words, "good.example" if good else "bad.example", "p", int(good)))
    rows += [(5000, "short", "good.example", "p", 1), (5001, "short", "bad.example", "p", 0), (5002, None, None, None, 1), (5003, "", "good.example", None, 1), (5003, "", "good.example", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, host string, path string, keep int")
    labels = docs.where("doc_id < 1200 and doc_id % 3 = 0").select("doc_id", F.col("keep").alias("good"))
    found = judge_quality(docs, labels)
    assert found.count() == docs.count()
    by_id = {r.doc_id: r for r in found.collect()}
    assert sum(by_id[k].keep == bool(r[4]) for k, r in enumerate(rows[:1200]) if k % 3) >= 0.99 * 800
    assert by_id[5000].text_score == by_id[5001].text_score
    assert by_id[5000].probability > by_id[5001].probability
    assert {r.text_score for r in judge_quality(docs, labels.where("good = 1")).collect()} == {0.5}
    assert judge_quality(docs.where("false"), labels).count() == 0
