"""Removal of passages that repeat across or within documents, by level-wise doubling."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.storage import discard, save, unused
from payrisk.llm.words import text_groups, window_hashes, words_of

#: Word hashes of a document's runs of words (unsigned 64 bits), and position and length of each run (32 bits), little-endian.
_PARTS = "doc_id long, words binary, runs binary"
_HASHED = "doc_id long, position int, hash long"
#: Bytes of word hashes looked at together, unless one document holds more.
_PART_BYTES = 1 << 21


def _first(keys: np.ndarray) -> np.ndarray:
    """True where a value (or row of values) appears for the first time."""
    order = np.lexsort(keys)
    ordered = keys[:, order]
    new = np.ones(len(order), bool)
    new[1:] = (ordered[:, 1:] != ordered[:, :-1]).any(axis=0)
    found = np.zeros(len(order), bool)
    found[order] = new  # lexsort is stable, so the earliest of equal ones leads
    return found


def _windows(owner: np.ndarray, positions: np.ndarray, length: int) -> np.ndarray:
    """Indices at which `length` consecutive words of one document begin."""
    starts = np.arange(max(0, len(owner) - length + 1))
    last = starts + length - 1
    return starts[(owner[starts] == owner[last]) & (positions[last] - positions[starts] == length - 1)]


def _anchors(hashes: np.ndarray, windows: np.ndarray, window: int, length: int) -> np.ndarray:
    """For each window, the index of its shorter window of `length` words with the least hash.

    It depends on the window's words alone, so equal windows choose alike, and neighbouring
    windows mostly share their choice.
    """
    short = window_hashes(hashes, length)
    if not len(windows):
        return windows
    view = np.lib.stride_tricks.sliding_window_view(short, window - length + 1)
    found = np.empty(len(windows), np.int64)
    for at in range(0, len(windows), 1 << 16):
        part = windows[at : at + (1 << 16)]
        found[at : at + (1 << 16)] = part + view[part].argmin(axis=1)
    return found


def _batch(ids: pa.Array, owner: np.ndarray, positions: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [ids.take(pa.array(owner)), pa.array(positions.astype(np.int32)), pa.array(hashes.view(np.int64))],
        names=["doc_id", "position", "hash"],
    )


def _hashed_texts(docs: DataFrame, window: int, length: int) -> DataFrame:
    """The anchors of `length` words of all windows of the whole texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_groups(batch.column(1)):
                owner, starts, _, words = words_of(texts)
                positions = np.arange(len(owner)) - np.searchsorted(owner, owner)
                chosen = np.unique(_anchors(words, _windows(owner, positions, window), window, length))
                hashes = window_hashes(words, length)
                yield _batch(batch.column(0), owner[chosen] + first, positions[chosen], hashes[chosen])

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, _HASHED)


def _part_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The document parts in groups of about `_PART_BYTES`, which bounds the arrays made of them."""
    for batch in batches:
        if batch.num_rows:
            sizes = pc.binary_length(batch.column("words")).to_numpy(zero_copy_only=False).astype(np.int64)
            cuts = [0, *(np.flatnonzero(np.diff(np.cumsum(sizes) // _PART_BYTES)) + 1).tolist(), batch.num_rows]
            for first, end in zip(cuts, cuts[1:]):
                yield batch.slice(first, end - first)


def _read_parts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, position, hash) of every word of a batch of document parts."""
    words = [np.frombuffer(x.as_py(), "<u8") for x in batch.column("words")]
    runs = np.concatenate([np.frombuffer(x.as_py(), "<i4").reshape(-1, 2) for x in batch.column("runs")]).astype(np.int64)
    begins = np.cumsum(runs[:, 1]) - runs[:, 1]
    positions = np.repeat(runs[:, 0] - begins, runs[:, 1]) + np.arange(runs[:, 1].sum())
    return np.repeat(np.arange(len(words)), [len(w) for w in words]), positions, np.concatenate(words).astype(np.uint64)


def _hashed_parts(parts: DataFrame, window: int, length: int) -> DataFrame:
    """The anchors of `length` words of all windows that the parts still hold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _part_groups(batches):
            owner, positions, words = _read_parts(batch)
            chosen = np.unique(_anchors(words, _windows(owner, positions, window), window, length))
            yield _batch(batch.column(0), owner[chosen], positions[chosen], window_hashes(words, length)[chosen])

    return parts.mapInArrow(run, _HASHED)


def _runs(positions: np.ndarray) -> np.ndarray:
    """(first position, length) of each run of consecutive positions."""
    begins = np.flatnonzero(np.diff(positions, prepend=-2) != 1)
    return np.stack([positions[begins], np.diff(begins, append=len(positions))], axis=1)


def _surviving(batch_ids, owner, positions, words, live, window, length) -> pa.RecordBatch:
    """The words of those windows whose anchor is among the live positions, by document."""
    windows = _windows(owner, positions, window)
    anchors = _anchors(words, windows, window, length)
    stride = int(positions.max(initial=0)) + 2
    lived = np.isin(owner[anchors] * stride + positions[anchors], np.concatenate([np.zeros(0, np.int64), *(k * stride + p for k, p in enumerate(live))]))
    edges = np.zeros(len(words) + 1, np.int32)
    np.add.at(edges, windows[lived], 1)
    np.add.at(edges, windows[lived] + window, -1)
    kept = np.flatnonzero(np.cumsum(edges[:-1]) > 0)
    cuts = np.searchsorted(owner[kept], np.arange(len(live) + 1))
    rows = np.flatnonzero(np.diff(cuts))
    pieces = [kept[cuts[k] : cuts[k + 1]] for k in rows]
    return pa.RecordBatch.from_arrays(
        [
            batch_ids.take(pa.array(rows)),
            pa.array([words[p].astype("<u8").tobytes() for p in pieces], pa.binary()),
            pa.array([_runs(positions[p]).astype("<i4").tobytes() for p in pieces], pa.binary()),
        ],
        names=["doc_id", "words", "runs"],
    )


def _live_positions(column: pa.Array) -> list[np.ndarray]:
    return [np.asarray(x.values.to_numpy(zero_copy_only=False), np.int64) for x in column]


def _parts_of_texts(docs: DataFrame, window: int, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            live = _live_positions(batch.column(2))
            for first, texts in text_groups(batch.column(1)):
                owner, _, _, words = words_of(texts)
                positions = np.arange(len(owner)) - np.searchsorted(owner, owner)
                yield _surviving(batch.column(0).slice(first, len(texts)), owner, positions, words, live[first : first + len(texts)], window, length)

    return docs.mapInArrow(run, _PARTS)


def _parts_of_parts(parts: DataFrame, window: int, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _part_groups(batches):
            yield _surviving(batch.column(0), *_read_parts(batch), _live_positions(batch.column("live")), window, length)

    return parts.mapInArrow(run, _PARTS)


def _by_document(rows: DataFrame) -> DataFrame:
    """The positions of each document as an array, at most one for each of its words."""
    return rows.groupBy("doc_id").agg(F.collect_set("position").alias("live"))


def _repeated(hashed: DataFrame) -> DataFrame:
    """The positions by document of those hashes that occur more than once, saved.

    The repeated hashes are written before the join: so it has a shuffle of its own, in which
    Spark splits the partition of a very frequent hash.
    """
    seen = save(hashed.groupBy("hash").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("hash"), "repeated-hashes")
    live = save(_by_document(hashed.join(seen, "hash")), "live-positions")
    discard(seen)
    return live


def repeated_windows(docs: DataFrame, window: int = 20, shortest: int = 5, turns: int = 4) -> DataFrame:
    """(doc_id, live): the positions at which a window starts whose words also start earlier.

    Earlier means a smaller doc_id, or the same document and an earlier position. Windows
    are first told apart by `shortest` of their words. Only those repeated at one length are
    looked at with twice that length, until the whole window is compared. At each shorter
    length a window is represented by the part with the least hash, which equal windows
    choose alike, so no repetition is lost. Whole windows are compared in `turns` slices of
    their hashes, which divides the disk space that their shuffle takes.
    """
    length = min(shortest, window)
    hashed = save(_hashed_texts(docs, window, length), "short-windows")
    live = _repeated(hashed)
    discard(hashed)
    texts = docs.select("doc_id", F.col("text").cast("binary"))
    parts = save(_parts_of_texts(texts.join(live.hint("shuffle_hash"), "doc_id"), window, length), "repeated-parts")
    discard(live)
    while 2 * length < window:
        length *= 2
        hashed = save(_hashed_parts(parts, window, length), "longer-windows")
        live = _repeated(hashed)
        discard(hashed)
        fewer = save(_parts_of_parts(parts.join(live, "doc_id"), window, length), "repeated-parts")
        discard(live)
        discard(parts)
        parts = fewer

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _part_groups(batches):
            owner, positions, words = _read_parts(batch)
            starts = _windows(owner, positions, window)
            hashes = window_hashes(words, window)[starts]
            new = _first(np.stack([hashes, owner[starts].astype(np.uint64)]))
            found = _batch(batch.column(0), owner[starts], positions[starts], hashes)
            yield found.append_column("again", pa.array(~new))

    whole = save(parts.mapInArrow(compared, _HASHED + ", again boolean"), "whole-windows")
    discard(parts)
    later = [whole.where("again").select("doc_id", "position")]
    for turn in range(turns):
        own = whole.where(F.pmod("hash", F.lit(turns)) == turn)
        first = own.groupBy("hash").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id < last_id")
        first = save(first.select("hash", "first_id"), "first-windows")
        elsewhere = own.where("not again").join(first, "hash").where("doc_id > first_id")
        later.append(save(elsewhere.select("doc_id", "position"), "later-windows"))
        discard(first)
    found = save(_by_document(reduce(DataFrame.unionByName, later)), "later-positions")
    for table in (whole, *later[1:]):
        discard(table)
    return found


def remove_repeated_passages(docs: DataFrame, window: int = 20, shortest: int = 5) -> DataFrame:
    """`docs` with `text` cleaned, and n_words and n_removed (LONG) added.

    Every word is cut, with the white space after it, that a window of `window` words covers
    whose words also start earlier (see `repeated_windows`). Words are runs without ASCII
    white space; all windows are judged on the text as given. A text of fewer words, an empty
    or a null text stays as it is (n_words 0 for null). Rows that repeat a doc_id are documents of
    their own, one after the other; those without a doc_id come last. Columns named n_words
    or n_removed are replaced; an empty table gives an empty one.
    """
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return _clean(docs, window, shortest)
    row, named = unused("row_number", docs.columns), unused("named", docs.columns)
    order = F.asc_nulls_last("doc_id"), F.xxhash64("text")
    numbered = save(docs.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(row, F.monotonically_increasing_id()), "documents-in-order")
    cleaned = _clean(numbered.withColumnsRenamed({"doc_id": named, row: "doc_id"}), window, shortest)
    return cleaned.drop("doc_id").withColumnRenamed(named, "doc_id").select(*(c for c in docs.columns if c not in ("n_words", "n_removed")), "n_words", "n_removed")


def _clean(docs: DataFrame, window: int, shortest: int) -> DataFrame:
    """`remove_repeated_passages` for rows with a doc_id of their own."""
    found = repeated_windows(docs, window, shortest)
    kept = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    repeated = unused("repeated", kept)
    joined = docs.select(kept).join(found.withColumnRenamed("live", repeated).hint("shuffle_hash"), "doc_id", "left").select(*kept, repeated)
    schema = docs.select(kept).schema.add("n_words", "long").add("n_removed", "long")
    at = kept.index("text")

    def clean(text: bytes, starts: np.ndarray, ends: np.ndarray, live: np.ndarray) -> tuple[bytes, int]:
        edges = np.zeros(len(starts) + window + 1, np.int64)
        np.add.at(edges, live, 1)
        np.add.at(edges, live + window, -1)
        gone = np.cumsum(edges)[: len(starts)] > 0
        turns = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
        cuts = [0, *(int(starts[k]) if k < len(starts) else len(text) for k in turns), len(text)]
        return b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2])), int(gone.sum())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, removed = [], [], []
            live = batch.column(len(kept))
            for first, group in text_groups(batch.column(at).cast(pa.binary())):
                owner, starts, ends, _ = words_of(group)
                cuts = np.searchsorted(owner, np.arange(len(group) + 1))
                for k, text in enumerate(group):
                    own = slice(cuts[k], cuts[k + 1])
                    gone = 0
                    if live[first + k].is_valid:
                        text, gone = clean(text, starts[own], ends[own], live[first + k].values.to_numpy(zero_copy_only=False))
                    texts.append(text)
                    counts.append(int(cuts[k + 1] - cuts[k]))
                    removed.append(gone)
            columns = batch.columns[: len(kept)]
            columns[at] = pa.array([t if old.is_valid else None for t, old in zip(texts, columns[at])], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64()), pa.array(removed, pa.int64())], names=schema.names)

    return joined.mapInArrow(run, schema)
