"""Size-checked broadcasts and hot-key splitting.

A broadcast is used only for a side whose row count has been measured and is
below a limit; above it the same join runs as a shuffle join.  Hot customers
(more rows than one task should hold) get several split buckets so that
per-customer windows run in parallel.
"""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.config import SkewParams
from payrisk.session import work_path

#: Folders that `stage` has made in this process, by the table that it returned.
_staged: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def spread_partitions(df: DataFrame) -> DataFrame:
    """Spread an input round-robin over the cluster's parallelism when it has fewer partitions.

    A large input already has enough splits and is left as it is; a single big file
    would otherwise run every per-row step of the plan in one task.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df


def stage(df: DataFrame, name: str, spread: bool = True) -> DataFrame:
    """Write an intermediate table once as Parquet under the shared work folder and read it back.

    Used for inputs that many branches of a plan read (the normalized history):
    the parsing runs once, lineage is cut, and later scans prune columns.  An
    input with fewer partitions than the cluster's parallelism is spread
    round-robin first, so a single large file does not serialise the plan.
    """
    spark = df.sparkSession
    if spread:
        df = spread_partitions(df)
    path = work_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    staged = spark.read.parquet(path)
    _staged[staged] = path
    return staged


def unstage(staged: DataFrame) -> None:
    """Delete the files of a table that `stage` returned, once nothing will read it any more."""
    context = staged.sparkSession.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(_staged.pop(staged))
    path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Write `df` once, count it, and mark it for broadcast only if it has at most `max_rows` rows."""
    df = stage(df, "dim", spread=False)
    return F.broadcast(df) if df.count() <= max_rows else df


def hot_customers(customer_rows: DataFrame, skew: SkewParams) -> DataFrame:
    """(customer_id, splits) for customers with more than `rows_per_split` rows.

    `customer_rows` has columns customer_id and rows.  The result is bounded by
    total_rows / rows_per_split and is broadcast behind a size check.
    """
    hot = customer_rows.where(F.col("rows") > F.lit(skew.rows_per_split)).select(
        "customer_id",
        F.ceil(F.col("rows") / F.lit(float(skew.rows_per_split))).cast("int").alias("splits"),
    )
    return broadcast_if_small(hot, skew.max_broadcast_keys)


def split_bucket(splits: Column, key: Column) -> Column:
    """Bucket of a row within its customer: a hash of `key` over the customer's splits, 0 when not split."""
    return F.when(splits > 1, F.pmod(F.xxhash64(key), splits.cast("long")).cast("int")).otherwise(F.lit(0))


def with_time_chunks(rows: DataFrame, hot: DataFrame, skew: SkewParams) -> DataFrame:
    """`rows` with `chunk`: a hot customer's timeline cut at full hours into chunks of about `rows_per_split` rows."""
    hour = F.floor(F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("ts")) / 3.6e9)
    rows = rows.withColumn("hour", hour)
    earlier = Window.partitionBy("customer_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.join(hot, "customer_id").groupBy("customer_id", "hour").agg(F.count(F.lit(1)).alias("n"))
    before = F.coalesce(F.sum("n").over(earlier), F.lit(0))
    chunks = hours.select("customer_id", "hour", F.floor(before / skew.rows_per_split).cast("int").alias("chunk"))
    chunks = broadcast_if_small(chunks, skew.max_broadcast_keys)
    return rows.join(chunks, ["customer_id", "hour"], "left").withColumn("chunk", F.coalesce("chunk", F.lit(0)))
