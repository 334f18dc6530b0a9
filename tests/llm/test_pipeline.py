"""The whole pipeline on documents whose ids repeat or are missing. All texts are made up."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline

#: Words of two made-up feeds in English and French.
WORDS = {
    "en": "the of and to in is that it was for on are with they this have from one had by word but what some we can out other were all there when up use your how said each she".split(),
    "fr": "le la les des une est que dans qui pour sur pas plus avec son mais nous comme tout fait elle bien sans peut sont deux aussi leur temps encore moins autre toujours ici".split(),
}


def sentence(lang: str, seed: int, words: int = 60) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS[lang]) for _ in range(words))


def test_every_row_is_judged_alone(spark, tmp_path):
    rows = [(k, sentence(lang, k), lang, lang) for k, lang in enumerate(["en", "fr"] * 40)]
    passage = sentence("en", 900, 50)
    odd = [
        (3, sentence("en", 901), "en", "en"), (3, "0 1 2 3 !!", "en", "en"),  # a good and a rejected text that share an id
        (None, sentence("fr", 902), "fr", "fr"), (None, "#### 77", None, None), (None, None, None, None),
        (200, passage, "en", "en"), (201, f"{sentence('en', 903)} {passage}", "en", "en"), (201, sentence("en", 904, 200), "en", "en"),
        (202, rows[0][1], "en", "en"),  # a copy
    ]
    kept = [r[1] for r in rows] + [odd[k][1] for k in (0, 2, 5, 7)] + [sentence("en", 903)]
    docs = [(i, t, lang, source, len(t or "")) for i, t, lang, source in rows + odd]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(str(tmp_path / "documents.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    assert all(r.piece == 0 for r in found)
    texts = [tokenizer.decode(np.frombuffer(r.ids, "<u4")[:-1].tolist()).strip() for r in found]
    assert sorted(texts) == sorted(kept)
