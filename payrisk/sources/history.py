"""Reading and writing transaction tables.

The labelled history arrives as text (a CSV export or a Parquet copy of it).
`normalize_transactions` gives it the canonical typed schema by column name,
so extra columns are ignored and absent optional ones become typed nulls.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrisk import schema as S
from payrisk.functions.columns import (
    parse_bool,
    parse_history_ts,
    parse_number,
    parse_truncated_int,
)


#: CSV that comes back as written: nulls, empty strings, outer white space, quotes, line breaks and microseconds.
CSV_OPTIONS = {
    "header": "true", "nullValue": "\\N", "emptyValue": '""', "escape": '"', "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether the path exists on its own file system; without a scheme, on the cluster's default one."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet table, or a CSV table with a header when the path ends in .csv.

    Fails with FileNotFoundError when the path does not exist.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    if path.rstrip("/").lower().endswith(".csv"):
        return read_transactions(spark, path, schema)
    return spark.read.parquet(path)


def read_history(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Scan the first history table that exists in a priority list; fail if none does."""
    tried = []
    for p in paths:
        tried.append(p)
        if path_exists(spark, p):
            return read_table(spark, p)
    raise FileNotFoundError(f"no history table among {tried}")


def _text(df: DataFrame, header: str) -> F.Column:
    """A column by header name (or accepted alias) as text, or a typed null when absent."""
    names = {c: c for c in df.columns}
    canonical = S.HISTORY_TO_CANONICAL[header]
    for candidate in (header, canonical):
        if candidate in names:
            return F.col(f"`{candidate}`").cast("string")
    if header == "deviceId" and "device" in names:
        return F.col("device").cast("string")
    return F.lit(None).cast("string")


def normalize_transactions(df: DataFrame) -> DataFrame:
    """Give a text history table the 31 canonical typed columns, nulling what does not parse.

    amount: a decimal number as DOUBLE; ts: 'yyyy-MM-dd' 'T'/space 'HH:mm:ss[.f]' as
    TIMESTAMP_NTZ; integer columns truncated toward zero; booleans from 'true'/'false'
    in any case; other text unchanged.
    """
    out = []
    for header in S.HISTORY_HEADER:
        name = S.HISTORY_TO_CANONICAL[header]
        raw = _text(df, header)
        if name == "amount":
            c = parse_number(raw)
        elif name == "ts":
            c = parse_history_ts(raw)
        elif name in S.INT_COLUMNS:
            c = parse_truncated_int(raw)
        elif name in S.BOOL_COLUMNS:
            c = parse_bool(raw)
        else:
            c = raw
        out.append(c.cast(S.CANONICAL_TYPES[name]).alias(name))
    return df.select(*out)


def load_first_history(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """The normalized history from the first table that exists, even if it has no rows."""
    return normalize_transactions(read_history(spark, paths))


def load_history(spark: SparkSession, path: str) -> DataFrame:
    """Read and normalize the labelled history at `path`."""
    return normalize_transactions(read_table(spark, path))


def write_transactions(df: DataFrame, path: str, fmt: str = "csv") -> None:
    """Overwrite a transaction table: CSV with a header (the exchange format) or Parquet."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    else:
        writer.parquet(path)


def read_transactions(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """A CSV table that `write_transactions` wrote, as it was; without a schema all columns are text."""
    reader = spark.read.options(**(CSV_OPTIONS | {"emptyValue": "", "multiLine": "true"}))
    return (reader.schema(schema) if schema else reader).csv(path)
