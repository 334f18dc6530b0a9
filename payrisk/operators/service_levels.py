"""Daily service levels: volume, invalid requests and the time until the model's reply."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrisk.operators.as_of import latest_fact
from payrisk.operators.skew import stage

#: A reply is on time below this many microseconds.
TARGET_US = 2_000_000
_DAY_US = 86_400_000_000
_DIGIT_BITS, _DIGITS = 15, 4


def rank_values(values: DataFrame, keys: list[str], percent: int) -> DataFrame:
    """(keys, value): for each group the smallest value that at least `percent` of its values don't exceed.

    `values` has the keys and `value`, a whole number from 0 to 2**60. The value is found digit by digit from
    counts, so a group is never gathered or sorted, whatever its size. Keys may be null.
    """
    groups = [F.coalesce(F.col(k).cast("string"), F.lit("\0")) for k in keys]
    values = values.withColumn("group", F.struct(*(g.alias(k) for g, k in zip(groups, keys))))
    found = values.groupBy("group").agg(
        F.count(F.lit(1)).alias("n"), *(F.first(k).alias(k) for k in keys)
    ).select("group", *keys, F.expr(f"(n * {percent} + 99) div 100").alias("rank"), F.lit(0).cast("long").alias("head"))
    for digit in reversed(range(_DIGITS)):
        shift = digit * _DIGIT_BITS
        heads = values.join(found.select("group", "head"), "group").where(F.shiftright("value", shift + _DIGIT_BITS) == F.col("head"))
        counts = heads.groupBy("group", F.shiftright("value", shift).alias("next")).agg(F.count(F.lit(1)).alias("n"))
        running = counts.withColumn("upto", F.sum("n").over(Window.partitionBy("group").orderBy("next")))
        reached = running.join(found, "group").where("upto >= rank").groupBy("group").agg(
            F.min(F.struct("next", (F.col("rank") - F.col("upto") + F.col("n")).alias("rank"))).alias("at")
        )
        found = stage(found.select("group", *keys).join(reached, "group").select("group", *keys, "at.rank", F.col("at.next").alias("head")), "ranks", spread=False)
    return found.select(*keys, F.col("head").alias("value"))


def service_level_report(validated: DataFrame, replies: DataFrame) -> DataFrame:
    """Service levels for every UTC day and route of the request log.

    `validated` has every request with route, received_at, valid and transaction_id. A valid request's answer
    is the earliest of `replies` (transaction_id, replied_at) for its transaction that isn't before it;
    one reply can answer several requests. Latencies are in seconds, and the 95th percentile is exact.
    """
    us = F.unix_micros("received_at")
    requests = stage(
        validated.select(F.timestamp_seconds(F.floor(us / _DAY_US) * 86_400).alias("midnight"), "route", us.alias("received_us"), "valid", F.when(F.col("valid"), F.col("transaction_id")).alias("transaction_id")),
        "request-times", spread=False,
    )
    told = replies.select("transaction_id", F.unix_micros("replied_at").alias("replied_us"))
    answered = latest_fact(requests, told, -F.col("received_us"), -F.col("replied_us"), "transaction_id", _DAY_US)
    answered = stage(answered.withColumn("value", F.col("fact.replied_us") - F.col("received_us")).drop("fact"), "answers", spread=False)
    keys = ["midnight", "route"]
    levels = answered.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(~F.col("valid")).alias("invalid"), F.count("value").alias("answered"),
        F.count_if(F.col("value") < TARGET_US).alias("on_time"),
    )
    seconds = requests.groupBy(*keys, F.floor(F.col("received_us") / 1_000_000).alias("second")).count()
    peaks = seconds.groupBy(*keys).agg(F.max("count").alias("peak_per_second"))
    slowest = rank_values(answered.where("value is not null").select(*keys, "value"), keys, 95).select(*keys, (F.col("value") / 1e6).alias("p95_seconds"))
    # Put together by grouping, as a route may be null.
    parts = levels.unionByName(peaks, allowMissingColumns=True).unionByName(slowest, allowMissingColumns=True)
    columns = ("requests", "invalid", "answered", "on_time", "p95_seconds", "peak_per_second")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("midnight") / 86_400).cast("int"))
    return parts.groupBy(*keys).agg(*(F.max(c).alias(c) for c in columns)).select(day.alias("day"), "route", *columns)
