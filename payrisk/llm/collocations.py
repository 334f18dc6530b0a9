"""Collocations: phrases whose words occur together more often than apart.

The words of every piece of text are a walk through a de Bruijn graph: its edges are phrases of
four words, and the first three words of an edge are the node it leaves. Only edges are counted.
A shorter phrase occurs as often as flow leaves its node; the last words of a piece leave
by edges to an end mark, which corrects the flow where no fourth word follows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.llm.numbers import pack, unpack
from payrisk.llm.storage import save

LONGEST = 4
#: Bytes of text whose graph a task builds at a time, and bytes of text for each bucket of edges.
BLOCK_BYTES, BUCKET_BYTES = 8 << 20, 8 << 20
#: Ids that stand for no word: after the end of a piece, and for whatever follows a shorter phrase.
END, ANY, FIRST_WORD = 0, 1, 2
_MARKS = (b"\n", b"\r")

_LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))
_BLANK, _PIECE_END = 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = _BLANK
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = _PIECE_END


def _sums(rows: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First row and total count of every stretch of sorted rows that agree in their first `width` columns."""
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:, :width] != rows[:-1, :width]).any(axis=1)
    firsts = np.flatnonzero(new)
    return firsts, np.add.reduceat(counts, firsts) if len(firsts) else counts[:0]


def _distinct(rows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows of ids, sorted, with the sums of their counts."""
    if not len(rows):
        return rows, counts
    base = int(rows.max()) + 1
    key, size = rows[:, 0].astype(np.int64), base
    for column in rows.T[1:]:
        if size * base >= 1 << 63:
            found, key = np.unique(key, return_inverse=True)
            size = len(found)
        key, size = key * base + column, size * base
    order = np.argsort(key, kind="stable")
    rows = rows[order]
    firsts, sums = _sums(rows, counts[order], LONGEST)
    return rows[firsts], sums


def local_graph(texts: list[bytes]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """(words, rows, counts): the weighted edges of some texts and the flow through their shorter phrases.

    A row holds four ids: FIRST_WORD + k for the k-th word, END after a piece's last word, and ANY
    in the rows of phrases of up to two words, down to the empty one, which counts all words.
    """
    raw = np.frombuffer(b"\n".join(texts).translate(_LOWER), np.uint8)
    kind = _KIND[raw]
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = kind == 0
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    words = pa.Array.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(raw[inside[1:-1]])]
    ).dictionary_encode()
    ids, piece = words.indices.to_numpy() + FIRST_WORD, np.cumsum(kind == _PIECE_END)[starts]
    walk = np.full((len(ids), LONGEST), END, np.int32)
    walk[:, 0] = ids
    for k in range(1, min(LONGEST, len(ids))):
        same = piece[k:] == piece[:-k]
        walk[:-k, k][same] = ids[k:][same]
    rows, counts = _distinct(walk, np.ones(len(walk), np.int64))
    found = [(rows, counts)]
    for width in range(LONGEST - 2, -1, -1):  # phrases of three words are the nodes themselves
        firsts, flow = _sums(rows, counts, width)
        shorter = rows[firsts].copy()
        shorter[:, width:] = ANY
        whole = (shorter != END).all(axis=1)
        found.append((shorter[whole], flow[whole]))
    return words.dictionary.to_pylist(), *(np.concatenate(column) for column in zip(*found))


def _runs(words: list[bytes], rows: np.ndarray, counts: np.ndarray, buckets: int) -> Iterator[tuple[int, bytes, bytes]]:
    """(bucket, words, edges): rows dealt out by node, so that all edges that leave it meet."""
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in (*_MARKS, *words)], np.uint64)
    node = np.zeros(len(rows), np.uint64)
    for column in rows.T[: LONGEST - 1]:
        node = (node ^ hashes[column]) * np.uint64(0x9E3779B97F4A7C15)
        node ^= node >> np.uint64(32)
    bucket = (node % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=buckets))
    for at, end in zip(cuts, cuts[1:]):
        own = order[at:end]
        used, ids = np.unique(np.concatenate([[END, ANY], rows[own].T.ravel()]), return_inverse=True)
        yield (
            int(bucket[own[0]]),
            zstandard.compress(b" ".join(words[w - FIRST_WORD] for w in used[FIRST_WORD:]), 3),
            pack(np.concatenate([ids[2:], counts[own]])),
        )


def _blocks(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[tuple[str, list[bytes]]]:
    """(lang, texts) of about `block_bytes`; longer texts are cut at ends of pieces."""
    held: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1)):
            text, at = text.as_py() or b"", 0
            while at < len(text):
                end = at + block_bytes
                while end < len(text) and _KIND[text[end]] != _PIECE_END:
                    end += 1
                held.setdefault(lang.as_py(), []).append(text[at:end])
                size += min(end, len(text)) - at
                at = end
                if size >= block_bytes:
                    yield from held.items()
                    held, size = {}, 0
    yield from held.items()


def phrase_counts(docs: DataFrame, least: int, block_bytes: int = BLOCK_BYTES, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """(lang, phrase, n) of all phrases of up to four words that occur `least` times, and each language's words as phrase ''.

    Every task turns blocks of text into local graphs, and every bucket adds up the edges of some
    nodes. Where all flow leaves a node by one edge, the two are one path and travel as one row.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // bucket_bytes

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, block in _blocks(batches, block_bytes):
            for run in _runs(*local_graph(block), buckets):
                yield pa.RecordBatch.from_pydict(dict(zip(("lang", "bucket", "words", "edges"), ([v] for v in (lang, *run)))))

    def add_up(runs: pa.Table) -> pa.Table:
        words, rows, counts, offset = [], [], [], 0
        for packed, edges in zip(runs["words"].to_pylist(), runs["edges"].to_pylist()):
            own = zstandard.decompress(packed)
            if own:
                words.append(pc.split_pattern(pa.array([own], pa.binary()), " ").flatten())
            numbers = unpack(edges).reshape(LONGEST + 1, -1)
            rows.append(np.where(numbers[:-1] < FIRST_WORD, numbers[:-1], numbers[:-1] + offset).T.astype(np.int32))
            counts.append(numbers[-1])
            offset += len(words[-1]) if own else 0
        coded = pa.chunked_array(words, pa.binary()).combine_chunks().dictionary_encode()
        names, merged = coded.dictionary.to_pylist(), np.concatenate([[END, ANY], coded.indices.to_numpy() + FIRST_WORD]).astype(np.int32)
        rows, counts = _distinct(merged[np.concatenate(rows)], np.concatenate(counts))
        firsts, flow = _sums(rows, counts, LONGEST - 1)
        # An edge that takes all flow of its node stands for both.
        alone = np.zeros(len(rows), bool)
        alone[firsts] = (flow == counts[firsts]) & (rows[firsts, -1] >= FIRST_WORD)
        nodes = rows[firsts].copy()
        nodes[:, -1] = ANY
        paths = [(rows, counts, np.where(alone, LONGEST - 1, LONGEST), rows[:, -1] >= FIRST_WORD)]
        paths.append((nodes, flow, np.minimum((nodes >= FIRST_WORD).sum(axis=1), LONGEST - 1), (nodes != END).all(axis=1) & ~alone[firsts]))
        out = [
            (b" ".join(names[w - FIRST_WORD] for w in row if w >= FIRST_WORD).decode("utf-8", "replace"), int(shortest), int(n))
            for some, sums, lengths, shown in paths
            for row, n, shortest in zip(*(column[shown & ((sums >= least) | (some[:, 0] == ANY))] for column in (some, sums, lengths)))
        ]
        columns = zip(*out) if out else [()] * 3
        langs = pa.array([runs["lang"][0].as_py()] * len(out), pa.string())
        return pa.Table.from_arrays([langs, *(pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int32(), pa.int64())))], names=["lang", "path", "shortest", "n"])

    paths = (
        texts.mapInArrow(build, "lang string, bucket long, words binary, edges binary")
        .groupBy("lang", "bucket").applyInArrow(add_up, "lang string, path string, shortest int, n long")
    )
    words = F.split("path", " ")
    lengths = F.when(F.col("path") == "", F.array(F.lit(0))).otherwise(F.sequence("shortest", F.size(words)))
    return paths.select("lang", "n", words.alias("words"), F.explode(lengths).alias("k")).select(
        "lang", F.array_join(F.slice("words", 1, F.col("k")), " ").alias("phrase"), "n"
    )


def _parts(words: Column, size: Column, shortest: int) -> Column:
    """All shorter phrases of `shortest` words or more that lie inside a phrase."""
    return F.flatten(F.transform(F.sequence(F.lit(shortest), size - 1), lambda k: F.transform(
        F.sequence(F.lit(1), size - k + 1), lambda at: F.array_join(F.slice(words, at, k), " "))))


def collocations(
    docs: DataFrame, least: int = 30, share_percent: int = 80, top: int = 2000,
    block_bytes: int = BLOCK_BYTES, bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the strongest phrases of two to four words of every language.

    `docs` has text and lang; other columns don't matter. A-Z counts as lower case. Pieces end at
    `.,;:!?` and line ends, words at spaces and tabs. `a` counts all occurrences of a phrase,
    overlaps included, `l` and `r` those of its two parts at the weakest cut, `n` the words of the
    language; the score is 2,000,000 * a / (l + r), rounded down. A phrase that occurs less than
    `least` times is no candidate. One that mostly occurs inside a longer candidate, which has
    `share_percent` of its count or more, is left out. Null and empty texts hold no words, a null
    lang counts as `und`, repeated rows count each, and an empty table gives no rows.
    """
    counts = save(phrase_counts(docs, least, block_bytes, bucket_bytes), "phrase-counts")
    total = counts.where("phrase = ''").groupBy("lang").agg(F.sum("n").alias("n"))
    known = counts.where("phrase <> ''")
    words = F.split("phrase", " ")
    found = known.where("instr(phrase, ' ') > 0").select("lang", "phrase", F.col("n").alias("a"), words.alias("words"), F.size(words).alias("k"))
    cut = F.explode(F.sequence(F.lit(1), F.col("k") - 1)).alias("cut")
    halves = found.select("lang", "phrase", "a", "words", "k", cut).select(
        "lang", "phrase", "a", "cut",
        F.array_join(F.slice("words", 1, F.col("cut")), " ").alias("first"),
        F.array_join(F.slice("words", F.col("cut") + 1, F.col("k")), " ").alias("rest"),
    )
    scored = (
        halves.join(known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
        .join(known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
        .withColumn("score", F.expr("cast(2000000 as decimal(8, 0)) * cast(a as decimal(19, 0)) div (cast(l as decimal(19, 0)) + r)"))
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
    )
    longer = found.where("k > 2").select("lang", F.explode(_parts(F.col("words"), F.col("k"), 2)).alias("phrase"), F.col("a").alias("within"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("within").alias("within"))
    inside = F.expr(f"cast(100 as decimal(3, 0)) * within >= cast({share_percent} as decimal(3, 0)) * a")
    kept = scored.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(inside, F.lit(False)))
    kept = kept.select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")
    best = (F.desc("score"), F.desc("a"), "phrase")
    # The best of every share of a language first, so that no task sorts all its phrases.
    dealt = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)
    ranked = (
        kept.withColumn("rank", F.row_number().over(dealt)).where(F.col("rank") <= top)
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    )
    return ranked.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
