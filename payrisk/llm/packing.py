"""Packing of tokenised documents into training sequences, best fit first."""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.storage import save, unused

#: How the byte-level vocabulary splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""
#: A run of white space of this length is encoded apart: the pattern's look-ahead fails on a million characters.
LONG_RUN = 100_000
_SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_LONG_SPACE = re.compile(rf"(?<!{_SPACE}){_SPACE}{{{LONG_RUN},}}")
_PIECES = "doc_id long, piece int, start long, length long, ids binary"


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Token ids of a whole text, however long its runs of white space are."""
    ids, at = [], 0
    for run in _LONG_SPACE.finditer(text) if len(text) >= LONG_RUN else ():
        end = run.end() - (run.end() < len(text))  # the last character belongs to the word after it
        ids += encoding.encode_ordinary(text[at : run.start()]) + encoding.encode_ordinary(text[run.start() : end])
        at = end
    return ids + encoding.encode_ordinary(text[at:])


def encode_marked(encoding: tiktoken.Encoding, text: str, added: dict[str, int]) -> list[int]:
    """Token ids of a text in which each of the `added` tokens stands for its own id, the longest first."""
    if not any(token in text for token in added):
        return encode(encoding, text)
    parts = re.split("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")", text)
    return [i for k, part in enumerate(parts) for i in ([added[part]] if k % 2 else encode(encoding, part))]


def added_tokens(tokenizer: str) -> dict[str, int]:
    """Ids of the tokens that a tokenizer's JSON file adds to its vocabulary, such as the end of a text."""
    with open(tokenizer, encoding="utf-8") as file:
        found = json.load(file)["added_tokens"]
    if any(token[option] for token in found for option in ("single_word", "lstrip", "rstrip")):
        raise ValueError(f"{tokenizer} has added tokens that match by their surroundings")
    return {token["content"]: token["id"] for token in found}


def token_pieces(docs: DataFrame, vocabulary: str, sequence_tokens: int = 2048, end_id: int = 0, order: str | None = None) -> DataFrame:
    """(doc_id, piece, start, length, ids): the token ids of whole documents, cut only where they must be.

    `vocabulary` is the path of a rank file (a base64 token and its id per line). It and the
    added tokens of the tokenizer's JSON file, which has the same name but for the ending
    .json, are read here and sent along with the job. An added token inside a text gets its own id. Every document ends with `end_id`; a null text counts as empty, so each row gives
    one piece or more. A document longer than a sequence is cut into pieces of
    `sequence_tokens` from its end on, so its first piece may be shorter. `start` counts the
    document's ids before the piece; `ids` holds unsigned 32-bit little-endian ids. Pieces keep
    their document's `order`, a LONG column, if one is named.
    """
    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    added = added_tokens(os.path.splitext(vocabulary)[0] + ".json")
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    kept = [order] if order else []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=shared.value, special_tokens={})
        for batch in batches:
            rows = []
            for doc_id, text, *place in zip(batch.column(0).to_pylist(), batch.column(1), *(c.to_pylist() for c in batch.columns[2:])):
                ids = np.array([*encode_marked(encoding, text.as_py() or "", added), end_id], "<u4")
                first = len(ids) % sequence_tokens or sequence_tokens
                cuts = [0, *range(first, len(ids) + 1, sequence_tokens)]
                rows += [(doc_id, k, a, b - a, ids[a:b].tobytes(), *place) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * len(kept))
            columns = zip(*rows) if rows else [()] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "piece", "start", "length", "ids", *kept])

    return docs.select("doc_id", "text", *kept).mapInArrow(run, ", ".join([_PIECES, *(f"`{c}` long" for c in kept)]))


class OpenBins:
    """Open bins by remaining capacity, under a segment tree that finds the tightest fit in logarithmic time."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.bins: list[list[int]] = [[] for _ in range(self.leaves)]
        self.filled = bytearray(2 * self.leaves)  # 1: some bin is open below this node

    def _mark(self, node: int) -> None:
        self.filled[node] = bool(self.bins[node - self.leaves])
        while node > 1:
            node >>= 1
            above = self.filled[2 * node] | self.filled[2 * node + 1]
            if above == self.filled[node]:
                return
            self.filled[node] = above

    def add(self, number: int, remaining: int) -> None:
        self.bins[remaining].append(number)
        if len(self.bins[remaining]) == 1:
            self._mark(remaining + self.leaves)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (bin, remaining capacity) of the tightest bin that holds `length`; None if none does."""
        node = length + self.leaves
        while not self.filled[node]:
            while node & 1:  # a right child: nothing larger below its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.filled[2 * node] else 2 * node + 1
        remaining = node - self.leaves
        number = self.bins[remaining].pop()
        if not self.bins[remaining]:
            self._mark(node)
        return number, remaining


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of every item: the longest first, each into the tightest open bin that holds it."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    tree, opened = OpenBins(capacity), 0
    for item in np.argsort(-lengths, kind="stable"):
        length = int(lengths[item])
        found = tree.take(length)
        if found is None:
            found = (opened, capacity)
            opened += 1
        number, remaining = found
        bins[item], offsets[item] = number, capacity - remaining
        if remaining > length:
            tree.add(number, remaining - length)
    return bins, offsets


def pack(pieces: DataFrame, sequence_tokens: int = 2048, group_rows: int = 100_000, order: str | None = None) -> DataFrame:
    """`pieces` with sequence_id and offset (LONG): its place in a sequence of at most `sequence_tokens`.

    Only (key, length) pairs go to the packing tasks. They are dealt at random into groups of
    about `group_rows`, which are packed on their own: a task's memory is bounded, and each
    group leaves at most a few sequences unfilled. Offsets have no gaps. An empty table gives
    an empty one; equal rows are packed once each.

    With `order`, a LONG column from 0 on, groups are stretches of that order instead, and sequences are
    numbered by the first of their pieces: read by sequence_id, they follow the order of the documents.
    """
    key = unused("packing_key", pieces.columns)
    pieces = save(pieces.withColumn(key, F.monotonically_increasing_id()), "pieces")
    groups = max(1, -(-pieces.count() // group_rows))

    def place(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("key", ignore_index=True)
        bins, offsets = best_fit_decreasing(rows["length"].to_numpy(), sequence_tokens)
        if order:
            first = pd.Series(rows["place"].to_numpy()).groupby(bins).min().to_numpy()
            bins = np.argsort(np.argsort(first, kind="stable"), kind="stable")[bins]
        return pd.DataFrame({"key": rows["key"], "sequence_id": bins + (int(group[0]) << 32), "offset": offsets})

    group, place_in_order = F.pmod(F.xxhash64(key), F.lit(groups)), F.lit(0)
    if order:
        places = (pieces.agg(F.max(order)).first()[0] or 0) + 1
        group, place_in_order = F.floor(F.col(order) / places * groups), F.col(order)
    placed = (
        pieces.select(group.alias("group"), F.col(key).alias("key"), F.col("length").cast("long"), place_in_order.alias("place"))
        .groupBy("group").applyInPandas(place, "key long, sequence_id long, offset long")
    )
    kept = [c for c in pieces.columns if c not in (key, "sequence_id", "offset")]
    return pieces.select(key, *kept).join(placed.withColumnRenamed("key", key), key).select(*kept, "sequence_id", "offset")
