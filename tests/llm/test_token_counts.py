"""Token counts against one call of the library for the whole text. All texts are made up."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from payrisk.llm.token_counts import count_tokens, piece_ids, read_pieces
from tests.llm.conftest import prose

MODEL = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"


@pytest.fixture(scope="module")
def pieces():
    return read_pieces(Path(MODEL).read_bytes())


def texts():
    pick = random.Random(2)
    yield from (prose(400, s) for s in range(4))
    yield from ("a" * 3000, "ab" * 2000, " " * 2500, "x" + " " * 2100 + "y", "\n " * 900, "😀" * 700, "é日本▁ " * 400, "=-" * 999 + " " + "z" * 999, "<s> </s> <0x0A><unk>" * 99)
    for alphabet in ("ab", "ab ", "aeinrst ", " ▁a", "😀é a", "日本語の文"):
        yield from ("".join(pick.choice(alphabet) for _ in range(pick.randrange(900, 2500))) for _ in range(6))


@pytest.mark.parametrize("chunk, overlap", [(40, 4), (97, 16), (1000, 8)])
def test_chunks_give_the_ids_of_the_whole_text(pieces, chunk, overlap):
    encoder, sizes = pieces
    for text in texts():
        assert piece_ids(text, encoder, sizes, chunk, overlap).tolist() == encoder.encode(text), text[:80]


def test_every_row_is_counted(spark, documents, pieces):
    encoder, _ = pieces
    docs = documents.unionByName(documents.limit(2)).withColumn("n_tokens", F.lit("replaced"))
    found = count_tokens(docs, MODEL, limit=100).collect()
    expected = [(r.doc_id, len((r.text or "").encode()), n := len(encoder.encode(r.text or "")), n > 100) for r in docs.collect()]
    assert sorted(map(tuple, found)) == sorted(expected)
    assert count_tokens(docs.where("false"), MODEL).count() == 0
