"""Spending velocity from accepted requests: hourly event-time windows per customer, each emitted once.

A watermark of seven days bounds the state: a request further behind the latest time of
earlier batches may be dropped, and a window is emitted, and its state freed, when the
watermark passes its end. `end_input` moves the watermark on when no more requests come, which
emits the windows still open. Each micro-batch writes to a folder named by its id, so a
replayed batch replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.sources.requests import utc_wall_clock

_ACCEPTED = "customer_id string, ts timestamp_ntz, amount double"
_EPOCH = "1970-01-01 00:00:00"


def hourly_spend(accepted: DataFrame, lateness: str = "7 days") -> DataFrame:
    """Requests and amount per customer and hour of a stream of accepted requests."""
    # Event time as an instant (wall clock read as UTC), as watermarks require; converted back on output.
    event = F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), F.col("ts")))
    return (
        accepted.where("ts is not null and amount is not null")
        .withColumn("event_time", event)
        .withWatermark("event_time", lateness)
        .groupBy("customer_id", F.window("event_time", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("requests"), F.sum("amount").alias("amount"))
        .select("customer_id", utc_wall_clock(F.col("w.start")).alias("window_start"), "requests", "amount")
    )


def start_velocity_stream(spark: SparkSession, accepted: str, out: str, checkpoint: str, lateness: str = "7 days"):
    """Read the accepted table as it grows and write each final window once."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Filtered here: within the stream Spark would drop such rows before they move the watermark.
        batch.where("customer_id is not null").write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    return (
        hourly_spend(spark.readStream.schema(_ACCEPTED).parquet(accepted), lateness)
        .writeStream.outputMode("append")
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def end_input(spark: SparkSession, accepted: str, days: int = 9) -> None:
    """Add a row without a customer, `days` after the latest request, so that the next run emits all open windows."""
    last = spark.read.schema(_ACCEPTED).parquet(accepted).agg(F.max("ts").alias("ts"))
    marker = last.select(F.lit(None).cast("string").alias("customer_id"), (F.col("ts") + F.make_dt_interval(F.lit(days))).alias("ts"), F.lit(0.0).alias("amount"))
    marker.write.mode("overwrite").parquet(f"{accepted}/batch={2**31 - 1}")


def final_windows(spark: SparkSession, out: str) -> DataFrame:
    """The windows emitted so far."""
    return spark.read.parquet(out).select("customer_id", "window_start", "requests", "amount")
