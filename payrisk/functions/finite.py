"""Null out NaN and infinite floating values, nested fields included.

Results are labelled and written only after this pass: `NaN > 0.66` is true in
Spark and JSON writers print "NaN", so a non-finite risk would otherwise turn
into a High label or an unreadable audit record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _has_float(dt: T.DataType) -> bool:
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        return True
    if isinstance(dt, T.StructType):
        return any(_has_float(f.dataType) for f in dt.fields)
    if isinstance(dt, T.ArrayType):
        return _has_float(dt.elementType)
    if isinstance(dt, T.MapType):
        return _has_float(dt.valueType)
    return False


def finite_or_null(c: Column, dt: T.DataType) -> Column:
    """Rebuild `c` of type `dt` with every non-finite float replaced by null."""
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)
    if not _has_float(dt):
        return c
    if isinstance(dt, T.StructType):
        rebuilt = F.struct(*[finite_or_null(c.getField(f.name), f.dataType).alias(f.name) for f in dt.fields])
        return F.when(c.isNotNull(), rebuilt)
    if isinstance(dt, T.ArrayType):
        return F.transform(c, lambda e: finite_or_null(e, dt.elementType))
    if isinstance(dt, T.MapType):
        return F.transform_values(c, lambda _k, v: finite_or_null(v, dt.valueType))
    return c


def null_non_finite(df: DataFrame) -> DataFrame:
    """Every NaN, +Infinity or -Infinity becomes null; everything else is unchanged."""
    cols = [
        finite_or_null(F.col(f"`{f.name}`"), f.dataType).alias(f.name) if _has_float(f.dataType) else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ]
    return df.select(*cols)
