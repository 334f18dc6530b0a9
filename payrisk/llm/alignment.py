"""How the tokens of two tokenizers correspond over a corpus.

The documents of every token pair are counted as an external sort would: tasks write sorted,
compressed runs of pairs, dealt out by radix of the first side's id. Heap merges of a bounded number
of runs add them up, over as many levels as there are runs for. A merge goes through the pairs first
side first, so it knows the best partner of an id when it leaves it, and hands every run the counts
of the run's own pairs. The runs then give each document its share.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.numbers import pack, starts_of, unpack
from payrisk.llm.packing import SPLIT_PATTERN, encode
from payrisk.llm.storage import save
from payrisk.llm.token_counts import piece_ids, read_pieces

#: Pairs of documents in a run, bytes of text aligned at a time, radix buckets, and runs merged at once.
RUN_PAIRS, BLOCK_BYTES, BUCKETS, FAN_IN = 1 << 21, 1 << 20, 64, 128

_DOCUMENT = (("key", pa.int64()), ("doc_id", pa.int64()), *((c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")), ("groups_sha256", pa.string()))
_RUN = (("run", pa.int64()), ("bucket", pa.int32()), ("pairs", pa.binary()), ("docs", pa.binary()), ("uses", pa.binary()))
_SCHEMA = pa.schema([*_DOCUMENT, *_RUN])


class Side:
    """The bytes of every token id of one tokenizer."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.tokens = pa.array(tokens, pa.large_binary())
        self.sizes = np.array([len(t) for t in tokens], np.int64)

    def text(self, ids: np.ndarray) -> bytes:
        return self.tokens.take(pa.array(ids)).buffers()[2].to_pybytes() if len(ids) else b""


class Aligner:
    """Encodes texts with both tokenizers and cuts them where tokens of both end."""

    def __init__(self, ranks: dict[bytes, int], model: bytes) -> None:
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces, self.starts = read_pieces(model)
        self.a = Side([t for t, _ in sorted(ranks.items(), key=lambda item: item[1])])
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.b = Side([bytes([int(n[3:5], 16)]) if self.pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)])
        most = max(len(self.a.sizes), len(self.b.sizes))
        self.shown = pa.array([b"%d%c" % (i, mark) for i in range(most) for mark in b",|;"], pa.large_binary())
        self.per_bucket = -(-len(self.a.sizes) // BUCKETS)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of both sides; None where a side's tokens don't spell the text."""
        if not text:
            return None
        whole = (" " + text).encode()
        sides = np.array(encode(self.encoding, " " + text), np.int64), piece_ids(text, self.pieces, self.starts).astype(np.int64)
        return sides if self.a.text(sides[0]) == whole == self.b.text(sides[1]) else None

    def align(self, found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[list[tuple], tuple[np.ndarray, ...]]:
        """Of some encoded documents: their figures, and (document, group, id, count) columns of both sides."""
        a, b = (np.concatenate(side) for side in zip(*found))
        ends_a, ends_b = np.cumsum(self.a.sizes[a]), np.cumsum(self.b.sizes[b])
        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
        in_a, in_b = np.bincount(group_a), np.bincount(group_b)
        tokens = np.cumsum([[0, 0], *((len(x), len(y)) for x, y in found)], axis=0)
        first = np.append(group_a[tokens[:-1, 0]], len(cuts))
        links = np.add.reduceat(in_a * in_b, first[:-1])
        # The ids of a group's A side come before those of its B side.
        codes = np.empty(len(a) + len(b), np.int64)
        codes[np.arange(len(a)) + (np.cumsum(in_b) - in_b)[group_a]] = 3 * a + (np.diff(group_a, append=-1) != 0)
        codes[np.arange(len(b)) + np.cumsum(in_a)[group_b]] = 3 * b + 2 * (np.diff(group_b, append=-1) != 0)
        shown = self.shown.take(pa.array(codes))
        at, data = np.frombuffer(shown.buffers()[1], np.int64)[tokens.sum(axis=1)], memoryview(shown.buffers()[2])
        figures = [
            (len(x), len(y), int(first[k + 1] - first[k]), int(links[k]), hashlib.sha256(data[at[k] : at[k + 1] - 1]).hexdigest())
            for k, (x, y) in enumerate(found)
        ]
        return figures, (np.repeat(np.arange(len(found)), np.diff(first)), *_counted(group_a, a), *_counted(group_b, b))

    def linked(self, doc_of, group_a, a, count_a, group_b, b, count_b, most: int = RUN_PAIRS) -> Iterator[tuple[np.ndarray, ...]]:
        """(pair, document, links) of every pair of ids that share a group, some `most` at a time.

        A pair's number has the bucket first, then the A id, then the B id. All pairs of an A id and
        a document come at once.
        """
        in_b = np.bincount(group_b, minlength=len(doc_of))
        first_b = np.cumsum(in_b) - in_b
        times = in_b[group_a]
        turns = -(-int(times.sum()) // most)
        for turn in range(turns):
            own = np.flatnonzero(a % turns == turn) if turns > 1 else np.arange(len(a))
            left = np.repeat(own, times[own])
            right = np.arange(len(left)) - np.repeat(np.cumsum(times[own]) - times[own], times[own]) + first_b[group_a[left]]
            side = a[left] % BUCKETS * self.per_bucket + a[left] // BUCKETS
            yield side * len(self.b.sizes) + b[right], doc_of[group_a[left]], count_a[left] * count_b[right]


def _counted(groups: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(group, id, count) of the distinct ids of every group."""
    keys, counts = np.unique(groups << 20 | ids, return_counts=True)
    return keys >> 20, keys & (1 << 20) - 1, counts


def _sorted_run(number: int, keys: np.ndarray, pairs: np.ndarray, docs: np.ndarray, links: np.ndarray, bucket_size: int) -> Iterator[dict]:
    """Rows of a run: the distinct pairs of every bucket with their documents, and one row that tells which documents they are."""
    order = np.lexsort((docs, pairs))
    pairs, docs, links = pairs[order], docs[order], links[order]
    new = starts_of(pairs, docs)
    pairs, docs, links = pairs[new], docs[new], np.add.reduceat(links, new)
    new = starts_of(pairs)
    counts, pairs = np.diff(new, append=len(pairs)), pairs[new]
    own, docs = np.unique(docs, return_inverse=True)
    yield {"run": number, "pairs": pack(keys[own]), "docs": pack(counts), "uses": pack(np.concatenate([docs, links]))}
    cuts = starts_of(pairs // bucket_size)
    for at, end in zip(cuts, np.append(cuts[1:], len(pairs))):
        yield {"run": number, "bucket": int(pairs[at] // bucket_size), "pairs": pack(np.diff(pairs[at:end], prepend=0)), "docs": pack(counts[at:end])}


def _merged(runs: list[tuple[np.ndarray, np.ndarray]], side: int) -> Iterator[tuple[list[tuple[int, int, int]], np.ndarray, np.ndarray]]:
    """Heap merge of sorted (pairs, counts): per first id the stretches of the runs that hold it, their pairs and summed counts."""
    cuts = [np.append(starts_of(pairs // side), len(pairs)).tolist() for pairs, _ in runs]
    ids = [(pairs[c[:-1]] // side).tolist() for (pairs, _), c in zip(runs, cuts)]
    heap = [(own[0], run, 0) for run, own in enumerate(ids) if own]
    heapq.heapify(heap)
    while heap:
        first, held = heap[0][0], []
        while heap and heap[0][0] == first:
            _, run, k = heap[0]
            held.append((run, cuts[run][k], cuts[run][k + 1]))
            if k + 1 < len(ids[run]):
                heapq.heapreplace(heap, (ids[run][k + 1], run, k + 1))
            else:
                heapq.heappop(heap)
        pairs = np.concatenate([runs[run][0][at:end] for run, at, end in held])
        counts = np.concatenate([runs[run][1][at:end] for run, at, end in held])
        order = np.argsort(pairs, kind="stable")
        new = starts_of(pairs[order])
        yield held, pairs[order][new], np.add.reduceat(counts[order], new)


def _opened(table: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    return [(np.cumsum(unpack(p)), unpack(d)) for p, d in zip(table["pairs"].to_pylist(), table["docs"].to_pylist())]


def _answers(table: pa.Table, counts: list[np.ndarray]) -> pa.Table:
    return pa.table({"run": table["run"], "bucket": table["bucket"], "counts": pa.array(map(pack, counts), pa.binary())})


def corpus_counts(runs: DataFrame, side: int, fan_in: int = FAN_IN) -> DataFrame:
    """(run, bucket, counts): for every pair of a run, in order, twice its corpus-wide documents, plus 1 if its first id has no better pair.

    `runs` has run, bucket, pairs (differences) and docs. `side` is the number of pairs for each first id.
    """
    dealt = 1 + runs.select("run").distinct().count() // fan_in
    answer = "run long, bucket int, counts binary"

    def finish(table: pa.Table) -> pa.Table:
        opened = _opened(table)
        counts = [np.empty(len(pairs), np.int64) for pairs, _ in opened]
        for held, pairs, sums in _merged(opened, side):
            told = 2 * sums + (sums == sums.max())
            for run, at, end in held:
                counts[run][at:end] = told[np.searchsorted(pairs, opened[run][0][at:end])]
        return _answers(table, counts)

    if dealt == 1:
        return runs.groupBy("bucket").applyInArrow(finish, answer)

    def merge(table: pa.Table) -> pa.Table:
        parts = [(pairs, sums) for _, pairs, sums in _merged(_opened(table), side)]
        pairs, sums = (np.concatenate(column) for column in zip(*parts))
        return pa.table({
            "run": table["part"][:1], "bucket": table["bucket"][:1],
            "pairs": pa.array([pack(np.diff(pairs, prepend=0))], pa.binary()), "docs": pa.array([pack(sums)], pa.binary()),
        })

    def hand_on(table: pa.Table, above: pa.Table) -> pa.Table:
        whole, counts = np.cumsum(unpack(above["pairs"][0].as_py())), unpack(above["counts"][0].as_py())
        return _answers(table, [counts[np.searchsorted(whole, pairs)] for pairs, _ in _opened(table)])

    parts = runs.withColumn("part", F.pmod(F.xxhash64("run"), F.lit(dealt)))
    merged = save(parts.groupBy("bucket", "part").applyInArrow(merge, "run long, bucket int, pairs binary, docs binary"), "merged-runs")
    above = merged.select("run", "bucket", "pairs").join(corpus_counts(merged, side, fan_in), ["run", "bucket"]).withColumnRenamed("run", "part")
    return parts.groupBy("bucket", "part").cogroup(above.groupBy("bucket", "part")).applyInArrow(hand_on, answer)


def align_tokens(docs: DataFrame, ranks_file: str, model_file: str, run_pairs: int = RUN_PAIRS, fan_in: int = FAN_IN) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) for every row of `docs` (doc_id, text).

    Side A encodes a space and the text by the byte-level vocabulary in `ranks_file`, side B the text by
    the sentencepiece model, which puts the space before it itself. Strings of special tokens are
    plain text. Where tokens of both sides end at the same byte, a group ends; all A and B tokens of a
    group are linked. A pair of ids counts once for each row of `docs` that links it. `n_best` counts
    a row's links whose pair no other pair of the same A id beats, ties included; `count_sum` adds up
    the counts of its links. `groups_sha256` digests the ids group by group.

    Texts that are null or empty, or that one side's tokens don't spell exactly, give zeros and an empty
    digest. Repeated rows count and come out each; other columns are left out.
    """
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(model_file, "rb") as file:
        model = file.read()
    shared = docs.sparkSession.sparkContext.broadcast((ranks, model))
    side = read_pieces(model)[0].get_piece_size()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number, held, size = Aligner(*shared.value), TaskContext.get().partitionId() << 32, [], 0

        def batch(rows: list[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(rows, _SCHEMA)

        def run() -> pa.RecordBatch:
            nonlocal number, held, size
            keys, pairs, owners, links = zip(*held)
            owners = np.concatenate([o + at for o, at in zip(owners, np.cumsum([0, *map(len, keys)]))])
            rows = _sorted_run(number, np.concatenate(keys), np.concatenate(pairs), owners, np.concatenate(links), aligner.per_bucket * side)
            number, held, size = number + 1, [], 0
            return batch(list(rows))

        for rows in _blocks(batches):
            found = [(key, doc_id, aligner.encode(text)) for key, doc_id, text in rows]
            yield batch([{"key": k, "doc_id": d, "n_a": 0, "n_b": 0, "n_groups": 0, "n_links": 0, "groups_sha256": ""} for k, d, ids in found if ids is None])
            found = [row for row in found if row[2] is not None]
            if not found:
                continue
            figures, columns = aligner.align([ids for _, _, ids in found])
            names = _SCHEMA.names[: len(_DOCUMENT)]
            yield batch([dict(zip(names, (key, doc_id, *own))) for (key, doc_id, _), own in zip(found, figures)])
            keys = np.array([key for key, _, _ in found], np.int64)
            for pairs, owners, links in aligner.linked(*columns, most=run_pairs):
                held.append((keys, pairs, owners, links))
                size += len(pairs)
                if size >= run_pairs:
                    yield run()
        if held:
            yield run()

    def share(uses: pa.Table, counts: pa.Table) -> pa.Table:
        told = np.concatenate([unpack(c) for c in counts.sort_by("bucket")["counts"].to_pylist()])
        told = np.repeat(told, unpack(uses["docs"][0].as_py()))
        docs, links = unpack(uses["uses"][0].as_py()).reshape(2, -1)
        order = np.argsort(docs, kind="stable")
        first = starts_of(docs[order])
        sums = [np.add.reduceat(c[order], first) for c in (links * (told & 1), links * (told >> 1))]
        return pa.table(dict(zip(("key", "n_best", "count_sum"), (unpack(uses["pairs"][0].as_py()), *sums))))

    schema = ", ".join(f"{f.name} { {pa.int64(): 'long', pa.int32(): 'int', pa.string(): 'string', pa.binary(): 'binary'}[f.type] }" for f in _SCHEMA)
    numbered = docs.select(F.monotonically_increasing_id().alias("key"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    read_once = save(numbered.mapInArrow(read, schema), "aligned-documents")
    counts = corpus_counts(read_once.where("bucket is not null").select("run", "bucket", "pairs", "docs"), side, fan_in)
    uses = read_once.where("uses is not null").select("run", "pairs", "docs", "uses")
    shares = uses.groupBy("run").cogroup(counts.groupBy("run")).applyInArrow(share, "key long, n_best long, count_sum long")
    # A document with very many pairs is in several runs.
    shares = shares.groupBy("key").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    figures = read_once.where("key is not null").select(*(name for name, _ in _DOCUMENT)).join(shares, "key", "left")
    return figures.fillna(0, ["n_best", "count_sum"]).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int, int, str]]]:
    """Rows with about BLOCK_BYTES characters of text."""
    rows, size = [], 0
    for batch in batches:
        for key, doc_id, text in zip(*batch.columns):
            rows.append((key.as_py(), doc_id.as_py(), text.as_py() or ""))
            size += len(rows[-1][2])
            if size >= BLOCK_BYTES or len(rows) >= BLOCK_BYTES >> 4:
                yield rows
                rows, size = [], 0
    if rows:
        yield rows
