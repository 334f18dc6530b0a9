"""Arrays of whole numbers as small binary values, for tables that hold sorted runs."""

from __future__ import annotations

import numpy as np
import zstandard


def pack(numbers: np.ndarray) -> bytes:
    """Compressed 64-bit numbers. First bytes of all numbers come first, so equal high bytes take no room."""
    return zstandard.compress(np.ascontiguousarray(numbers, "<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 3)


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<i8").ravel()


def starts_of(*columns: np.ndarray) -> np.ndarray:
    """Where a new value begins in any of some sorted columns."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return np.flatnonzero(new)
