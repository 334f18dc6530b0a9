"""Requests matched with the model's replies as both arrive.

Each accepted request waits for the first reply to its transaction. One that gets none in time
comes out as timed out, so that the fallback rule can take over. Both streams have a watermark:
the join keeps a request or reply only as long as the other side can still match it. Either
stream may run ahead, as time moves on with the slower one. Each micro-batch writes to a folder
named by its id, so a replayed batch replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_ACCEPTED = "request_id long, route string, transaction_id string, received_at timestamp"
_REPLIES = "transaction_id string, replied_at timestamp"
#: The route of the row that ends the input.
_END = "end"
#: What its reply answers; a reply to nothing would be dropped before it moves the watermark.
_NO_TRANSACTION = "\0"


def match_replies(requests: DataFrame, replies: DataFrame, limit_seconds: int = 120, lateness: str = "1 minute") -> DataFrame:
    """(request_id, route, transaction_id, replied_at, timed_out) for every row of a stream of requests.

    The reply is the earliest of the transaction from `received_at` to `limit_seconds` after it, whatever it
    says; `replied_at` is null if there is none. A row comes out once no earlier reply can still come. Rows
    that arrive more than `lateness` behind the latest of their stream may be missed.
    """
    asked = requests.withWatermark("received_at", lateness)
    told = replies.select(F.col("transaction_id").alias("reply_to"), "replied_at").withWatermark("replied_at", lateness)
    in_time = F.expr(f"reply_to = transaction_id AND replied_at >= received_at AND replied_at <= received_at + INTERVAL {limit_seconds} SECONDS")
    first = asked.join(told, in_time, "left").groupBy("request_id", "route", "transaction_id", "received_at").agg(F.min("replied_at").alias("replied_at"))
    return first.select("request_id", "route", "transaction_id", "replied_at", F.col("replied_at").isNull().alias("timed_out"))


def start_matching_stream(spark: SparkSession, accepted: str, replies: str, out: str, checkpoint: str, limit_seconds: int = 120):
    """Read both tables as they grow and write each request once, with its reply or as timed out."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.where(F.col("route") != _END).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    found = match_replies(spark.readStream.schema(_ACCEPTED).parquet(accepted), spark.readStream.schema(_REPLIES).parquet(replies), limit_seconds)
    return (
        found.writeStream.outputMode("append").foreachBatch(handle)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


def end_input(spark: SparkSession, accepted: str, replies: str) -> None:
    """Add a row to both tables, a day after the latest of either, so that the next run settles all waiting requests."""
    asked, told = spark.read.schema(_ACCEPTED).parquet(accepted), spark.read.schema(_REPLIES).parquet(replies)
    latest = asked.select(F.col("received_at").alias("at")).unionByName(told.select(F.col("replied_at").alias("at"))).agg((F.max("at") + F.expr("INTERVAL 1 DAY")).alias("at"))
    latest.select(F.lit(0).cast("long").alias("request_id"), F.lit(_END).alias("route"), F.lit(None).cast("string").alias("transaction_id"), F.col("at").alias("received_at")).write.mode("overwrite").parquet(f"{accepted}/batch={2**31 - 1}")
    latest.select(F.lit(_NO_TRANSACTION).alias("transaction_id"), F.col("at").alias("replied_at")).write.mode("append").parquet(replies)
