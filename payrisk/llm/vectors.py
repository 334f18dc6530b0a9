"""What the embedding jobs share: usable vectors and classes of equal ones."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(vectors: DataFrame, length: int | None = None) -> DataFrame:
    """(vec_id, vector as array of doubles) of the rows whose `embedding` can be compared.

    Left out are null and zero vectors, those with null or non-finite components, and those
    of another length than `length`, by default that of most (the shorter if two are as frequent).
    """
    vector = F.transform(F.col("embedding").cast("array<double>"), lambda x: x + F.lit(0.0))
    sound = vectors.select("vec_id", vector.alias("vector")).where(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    )
    if length is None:
        usual = sound.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
        length = usual.length if usual else 0
    return sound.where(F.size("vector") == length)


def distinct_vectors(usable: DataFrame) -> DataFrame:
    """(class_id, vector, members): each distinct vector once, under its smallest vec_id."""
    return usable.groupBy("vector").agg(F.min("vec_id").alias("class_id"), F.count(F.lit(1)).alias("members")).select("class_id", "vector", "members")


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A list column of equally long vectors as unit rows in double precision."""
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if not len(rows):
        return np.zeros((0, 1))
    found = rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), -1)
    found = found / np.abs(found).max(axis=1, keepdims=True)  # squares of very large or small components stay finite
    return found / np.linalg.norm(found, axis=1, keepdims=True)
