"""Helpers of the training-data tests. All texts in these tests are made up."""

from __future__ import annotations

import random

import pytest


def prose(words: int, seed: int, vocabulary: int = 400) -> str:
    """Made-up text of so many words."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefghij") for _ in range(2 + pick.randrange(5))) if pick.random() < 0.5 else f"w{pick.randrange(vocabulary)}" for _ in range(words))


@pytest.fixture(scope="session")
def documents(spark):
    """Documents with copies, near copies, shared passages and odd rows, and two columns more."""
    passage, base = prose(60, 1), [prose(120, s) for s in range(10, 20)]
    texts = [
        *base, base[0], base[0] + " tail", base[1].upper(), f"{prose(40, 30)} {passage}\n{prose(40, 31)}", f"{passage} {prose(30, 32)}", f"{prose(5, 33)}\t{passage}",
        " ".join(["again"] * 50), f"{passage} {passage}", None, "", "   \n\t", "one", "two words", "é ü ß x", prose(19, 34), prose(20, 35), prose(20, 35), prose(6000, 36),
        None, "",
    ]
    rows = [(3 * k + 1, t, ("en", "fr", None)[k % 3], ("a", "a", "b", None)[k % 4], -1, "live", 7) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, live string, position int")
