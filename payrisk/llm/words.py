"""Word positions and 64-bit hashes of texts and of word windows, vectorised over many texts."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Odd multiplier of the polynomial hash of a window's words.
WORD_FACTOR = 0xC2B2AE3D27D4EB4F
#: Bytes hashed at a time; longer texts are cut at white space.
BLOCK = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


@lru_cache(maxsize=8)
def _powers(factor: int, length: int) -> np.ndarray:
    powers = np.full(length, factor, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _mixed(values: np.ndarray) -> np.ndarray:
    """A 64-bit number for each of some others that looks random."""
    for shift, times in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(times)
    return values ^ (values >> np.uint64(31))


def _word_hashes(block: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of every word: the mixed sum of random numbers, one for each byte at its place in the word.

    Powers of one factor would not do: modulo 2**64 some patterns of two letters cancel for all factors.
    """
    lengths = ends - starts
    at = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    sums = np.zeros(len(at) + 1, np.uint64)
    letters = block[at + np.repeat(starts, lengths)].astype(np.uint64)
    np.cumsum(_mixed((at.astype(np.uint64) << np.uint64(8) | letters) + np.uint64(0x9E3779B97F4A7C15)), out=sums[1:])
    last = np.cumsum(lengths)
    return _mixed(sums[last] - sums[last - lengths] + lengths.astype(np.uint64))


def _spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, factor: int) -> np.ndarray:
    """Mixed polynomial hash of values[start:end] for every span, modulo 2**64."""
    size = 1 << max(10, int(len(values)).bit_length())
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(factor, size)[: len(values)], out=sums[1:])
    found = (sums[ends] - sums[starts]) * _powers(pow(factor, -1, 1 << 64), size)[starts]
    found += (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    return _mixed(found)


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the `length` word hashes from each position on, for all positions that have so many."""
    starts = np.arange(max(0, len(words) - length + 1))
    return _spans(words, starts, starts + length, WORD_FACTOR)


def split_words(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, hashes) of the runs of bytes without ASCII white space in a byte array."""
    parts, at = [], 0
    while at < len(text):
        end = min(len(text), at + BLOCK)
        while end < len(text) and not _SPACE[text[end]]:
            ahead = np.flatnonzero(_SPACE[text[end : end + BLOCK]])
            end = end + int(ahead[0]) if len(ahead) else min(len(text), end + BLOCK)
        block = text[at:end]
        inside = np.zeros(len(block) + 2, np.int8)
        inside[1:-1] = ~_SPACE[block]
        edges = np.flatnonzero(np.diff(inside))
        starts, ends = edges[::2], edges[1::2]
        parts.append((starts + at, ends + at, _word_hashes(block, starts, ends)))
        at = end
    if not parts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return tuple(np.concatenate(column) for column in zip(*parts))


def text_groups(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """(first row, texts) of consecutive rows holding about a block of bytes; null texts are empty."""
    group, first, size = [], 0, 0
    for row, text in enumerate(texts):
        group.append(text.as_py() or b"")
        size += len(group[-1])
        if size >= BLOCK:
            yield first, group
            group, first, size = [], row + 1, 0
    if group:
        yield first, group


def words_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, end, hash) of every word of several texts; starts and ends count from their text's first byte."""
    joined = np.frombuffer(b"\n".join(texts), np.uint8)
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    starts, ends, hashes = split_words(joined)
    owner = np.searchsorted(begins, starts, "right") - 1
    return owner, starts - begins[owner], ends - begins[owner], hashes
