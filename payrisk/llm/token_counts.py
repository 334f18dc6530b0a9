"""Token counts of whole texts, with bounded memory however long a text is.

Byte-pair encoding merges within what ends up as one token. So if every two neighbouring
tokens of a sequence are neighbours in the encoding of some text, the sequence is the encoding
of its own text. A long text is encoded in overlapping chunks on this ground: where both
encodings of an overlap hold the same token at the same place, one may go over into the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

#: Characters encoded at a time, and those that two chunks share at first.
CHUNK, OVERLAP = 1 << 17, 1 << 9


@lru_cache(maxsize=2)
def read_pieces(model: bytes) -> tuple[SentencePieceProcessor, np.ndarray]:
    """The encoder of a model file's content, and how many characters each id starts."""
    encoder = SentencePieceProcessor(model_proto=model)
    sizes = [
        int(int(encoder.id_to_piece(i)[3:5], 16) & 0xC0 != 0x80) if encoder.is_byte(i) else len(encoder.id_to_piece(i))
        for i in range(encoder.get_piece_size())
    ]
    return encoder, np.array(sizes, np.int64)


def piece_ids(text: str, encoder: SentencePieceProcessor, sizes: np.ndarray, chunk: int = CHUNK, overlap: int = OVERLAP) -> np.ndarray:
    """Ids of a whole text, equal to those of one call of the encoder.

    The encoder puts a space before each text. A later chunk starts after a space where it can, so
    that this space stands for the one in the text. Where no token of the overlap agrees, the
    chunk starts further back, at the text's start at the latest.
    """
    ids = np.array(encoder.encode(text[:chunk]), np.int32)
    starts = np.cumsum(sizes[ids]) - sizes[ids] - 1  # the added space is at -1
    done = min(chunk, len(text))
    while done < len(text):
        shared, end = overlap, min(len(text), done + chunk)
        while True:
            begin = max(0, done - shared)
            space = text.find(" ", begin, done)
            begin = 0 if begin == 0 else space + 1 if space >= 0 else begin
            more = np.array(encoder.encode(text[begin:end]), np.int32)
            at = np.cumsum(sizes[more]) - sizes[more] + begin - 1
            if begin == 0:
                ids, starts = more, at
                break
            own = np.flatnonzero(starts >= begin - 1)
            # Bytes that go on with a character start nothing, so they can't be the meeting point.
            old, new = own[sizes[ids[own]] > 0], np.flatnonzero(sizes[more] > 0)
            if text[begin - 1] != " ":
                new = new[at[new] >= begin]
            _, left, right = np.intersect1d(starts[old], at[new], assume_unique=True, return_indices=True)
            same = np.flatnonzero(ids[old[left]] == more[new[right]])
            if len(same):
                left, right = old[left[same[0]]], new[right[same[0]]]
                ids, starts = np.concatenate([ids[:left], more[right:]]), np.concatenate([starts[:left], at[right:]])
                break
            shared *= 4
            end = min(len(text), max(end, done + shared))
        done = end
    return ids


def count_tokens(docs: DataFrame, model: str, limit: int = 4096) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of `docs` (doc_id, text).

    `model` is the path of a sentencepiece model, read here and sent along with the job. Counts are
    those of the library for the whole text, without marks for its begin and end. A null text is
    empty and has no tokens. Repeated rows come out each, other columns are left out, and an empty
    table gives an empty one.
    """
    with open(model, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sizes = read_pieces(shared.value)
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array((len(text.encode()) for text in texts), pa.int64()),
                    pa.array((len(piece_ids(text, encoder, sizes)) for text in texts), pa.int64()),
                ],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
