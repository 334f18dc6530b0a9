"""Token alignment against a literal count of all linked pairs. All texts are made up."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from payrisk.llm.alignment import align_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = f"{FOLDER}/byte_bpe_50k.tiktoken", f"{FOLDER}/piece_bpe_32k.model"


def letters_to_bytes():
    """The byte that each letter of a byte-level vocabulary stands for: printable ones themselves, the others from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


def expected(rows):
    level, a = letters_to_bytes(), Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=FILES[1])
    documents, counts = [], Counter()
    for _, text in rows:
        text = text or ""
        ids = a.encode(" " + text, add_special_tokens=False).ids if text else [], b.encode(text)
        spelled = [bytes(level[c] for c in a.id_to_token(i)) for i in ids[0]], [
            bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]
        ]
        groups = []
        if text and b"".join(spelled[0]) == b"".join(spelled[1]) == (" " + text).encode():
            ends = [[sum(map(len, side[: k + 1])) for k in range(len(side))] for side in spelled]
            start = 0
            for cut in sorted(set(ends[0]) & set(ends[1])):
                groups.append([[i for i, e in zip(side, own) if start < e <= cut] for side, own in zip(ids, ends)])
                start = cut
        links = [(x, y) for left, right in groups for x in left for y in right]
        counts.update(set(links))
        documents.append((groups, links))
    best = defaultdict(int)
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    for (doc_id, _), (groups, links) in zip(rows, documents):
        shown = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        yield (
            doc_id, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links),
            sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links),
            hashlib.sha256(shown.encode()).hexdigest() if groups else "",
        )


@pytest.mark.parametrize("run_pairs, fan_in", [(1 << 21, 128), (300, 3)])
def test_links_equal_a_literal_count(spark, documents, run_pairs, fan_in):
    # Small runs need several levels of merges and split the pairs of a document.
    odd = ["▁ has a mark of the model", "a b\x00c <|endoftext|></s>", "😀😀 日本語", " " * 70 + "x\n\n\n\t\ty", "=-=-" * 60, " lead", "don't won't"]
    docs = documents.where("length(text) < 3000 or text is null").select("doc_id", "text").unionByName(
        spark.createDataFrame([(500 + k, t) for k, t in enumerate(odd)] + [(None, "no id"), (500, "again an id")], "doc_id long, text string")
    )
    found = align_tokens(docs.withColumns({"run": F.lit(1), "key": F.lit("k")}).repartition(3), *FILES, run_pairs=run_pairs, fan_in=fan_in).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected([tuple(r) for r in docs.collect()]), key=str)


def test_no_documents_and_no_tokens(spark):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert sorted(map(tuple, align_tokens(docs, *FILES).collect())) == [(1, 0, 0, 0, 0, 0, 0, ""), (2, 0, 0, 0, 0, 0, 0, "")]
    assert align_tokens(docs.where("false"), *FILES).count() == 0
