"""Rolling activity from stored daily summaries: exact counts, distinct customers and amount quantiles as sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Registers of a distinct-count sketch, as a power of two: a standard error of 0.8 %.
CUSTOMER_SKETCH_BITS = 14
#: Size of a quantile sketch: ranks are off by about 0.3 % of the rows.
AMOUNT_SKETCH_SIZE = 1_000


def summarize_days(transactions: DataFrame) -> DataFrame:
    """One summary per source and day of `ts`; rows without a time have no day and are left out.

    Sketches are built where the rows are and merged, so a busy day or source holds up no task. Null
    customers aren't counted, and null or non-finite amounts have no part in `amounts` and its sketch.
    """
    amount = F.when(F.abs("amount") < float("inf"), F.col("amount"))
    return (
        transactions.where(F.col("ts").isNotNull()).withColumns({"day": F.to_date("ts"), "amount": amount})
        .groupBy("source", "day").agg(
            F.count(F.lit(1)).alias("transactions"), F.count("amount").alias("amounts"),
            F.hll_sketch_agg("customer_id", CUSTOMER_SKETCH_BITS).alias("customer_sketch"),
            F.kll_sketch_agg_double("amount", AMOUNT_SKETCH_SIZE).alias("amount_sketch"),
        )
    )


def add_summaries(transactions: DataFrame, store: str, batch: str) -> None:
    """Add the summaries of new transactions to the store, without reading what it holds.

    Late rows of a day that has a summary already are merged with it when the store is read. A batch is
    written once: a name that is there already stops with an error, so nothing counts twice.
    """
    summarize_days(transactions).write.parquet(f"{store}/batch={batch}")


def rolling_activity(spark: SparkSession, store: str, days: int = 30) -> DataFrame:
    """Per source and day: transactions, customers, and median and 95th percentile of amounts over the last `days` days.

    Answered from the stored summaries alone. A task takes one source's days, whose number doesn't grow with the
    transactions. Quantiles are null where a range has no amounts.
    """
    daily = spark.read.parquet(store).groupBy("source", "day").agg(
        F.sum("transactions").alias("transactions"), F.sum("amounts").alias("amounts"),
        F.hll_union_agg("customer_sketch").alias("customer_sketch"), F.kll_merge_agg_double("amount_sketch", AMOUNT_SKETCH_SIZE).alias("amount_sketch"),
    )
    last = Window.partitionBy("source").orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    merged = daily.select(
        "source", "day", F.sum("transactions").over(last).alias("transactions"), F.sum("amounts").over(last).alias("amounts"),
        F.hll_sketch_estimate(F.hll_union_agg("customer_sketch").over(last)).alias("customers"),
        F.kll_merge_agg_double("amount_sketch", AMOUNT_SKETCH_SIZE).over(last).alias("sketch"),
    )
    quantile = lambda p: F.when(F.col("amounts") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(p)))
    return merged.select("source", "day", "transactions", "customers", quantile(0.5).alias("median_amount"), quantile(0.95).alias("p95_amount"))
