"""Collocations against a literal count of every phrase. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from payrisk.llm.collocations import collocations


def expected(rows, least, top):
    """Every phrase counted one by one."""
    found, totals = Counter(), Counter()
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, 5):
                found.update((lang or "und", tuple(words[i : i + k])) for i in range(len(words) - k + 1))
    candidates = {key: a for key, a in found.items() if len(key[1]) > 1 and a >= least}
    out = []
    for (lang, words), a in candidates.items():
        cuts = [(2_000_000 * a // (found[lang, words[:k]] + found[lang, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        held = any(
            other == lang and len(longer) > len(words) and 100 * b >= 80 * a
            and any(longer[i : i + len(words)] == words for i in range(len(longer)))
            for (other, longer), b in candidates.items()
        )
        if not held:
            out.append((lang, " ".join(words), a, found[lang, words[:k]], found[lang, words[k:]], totals[lang], score))
    ranked = []
    for lang in totals:
        own = sorted((r for r in out if r[0] == lang), key=lambda r: (-r[6], -r[2], r[1].encode()))
        ranked += [(lang, rank, *r[1:]) for rank, r in enumerate(own[:top], 1)]
    return sorted(ranked)


@pytest.mark.parametrize("block, top", [(8 << 20, 2000), (300, 7)])
def test_phrases_equal_a_literal_count(spark, block, top):
    # Small blocks and buckets make one language's edges meet from many tasks.
    pick = random.Random(4)
    words = ["The", "the", "of", "new", "york", "città", "x", "A\x00b", "日本", "be", "to", "or", "not"]
    rows = [
        (pick.choice([" ", "\t", "  "]).join(pick.choice(words[: 4 + k % 9]) + pick.choice(["", "", "", ".", ",", "\n", "!?"]) for _ in range(60)), ("en", "fr", None, "und")[k % 4])
        for k in range(120)
    ]
    rows += [("New York City Hall is in new york city", "en")] * 40 + [("again again again again again again", "en")] * 5
    rows += [(None, "en"), ("", "fr"), (" \t\n.", None), ("one", "de"), ("a " * 3000, "fr")]
    docs = spark.createDataFrame([(t, lang, 0, "b") for t, lang in rows], "text string, lang string, n int, bucket string").repartition(5)
    found = sorted(map(tuple, collocations(docs, least=12, top=top, block_bytes=block, bucket_bytes=16 * block).collect()))
    assert found == expected(rows, 12, top)
    assert collocations(docs.where("false")).count() == 0
