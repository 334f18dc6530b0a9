"""Streaming request jobs: validation routing and scoring against fixed history profiles.

Both read request files as they land (a file source with a fixed schema) and
handle each micro-batch in `foreachBatch`.  Every output of a batch is written
to a folder named by the batch id with overwrite, so when a restart replays a
batch from the checkpoint, it replaces what the interrupted attempt wrote:
each request ends up exactly once in the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrisk.operators.profiles import HistoryIndex
from payrisk.operators.skew import spread_partitions, stage, unstage
from payrisk.plans.requests import score_valid_requests
from payrisk.sources.audit import AUDIT_OPTIONS, audit_records
from payrisk.sources.requests import validate_any_route, validate_requests

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("route", T.StringType()),
    T.StructField("body", T.StringType()),
])

STREAM_SCORE_COLUMNS = ("request_id", "transaction_id", "customer_id", "composite_risk", "decision", "action", "status")


def read_request_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(REQUEST_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id}"


def start_validation_stream(spark: SparkSession, landing: str, accepted: str, quarantine: str, checkpoint: str):
    """Route valid requests with their parsed fields to `accepted`, and others with body and errors to `quarantine`."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        v = stage(validate_any_route(spread_partitions(batch)), "validated-batch", spread=False)
        v.where(F.col("valid")).drop("body").write.mode("overwrite").parquet(_batch_path(accepted, batch_id))
        v.where(~F.col("valid")).select(*batch.columns, "valid", "errors").write.mode("overwrite").parquet(_batch_path(quarantine, batch_id))
        unstage(v)

    return (
        read_request_stream(spark, landing)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def start_scoring_stream(
    spark: SparkSession,
    landing: str,
    index: HistoryIndex,
    scored: str,
    audit: str,
    quarantine: str,
    checkpoint: str,
    source: str = "stream",
):
    """Score full-route requests as they land; append scored rows, audit records and quarantine."""
    # The index tables are already stored once (see profiles.build_index) and are only read here.
    def handle(batch: DataFrame, batch_id: int) -> None:
        # Written and read back: scoring reads them in many places, and with the parsing in each the plan outgrows the driver.
        validated = stage(validate_requests(spread_partitions(batch)), "validated-batch", spread=False)
        validated.where(~F.col("valid")).select("request_id", "received_at", "route", "body", "errors").write.mode(
            "overwrite"
        ).parquet(_batch_path(quarantine, batch_id))
        out = score_valid_requests(validated, index)
        out = stage(out, f"stream-batch-{batch_id}", spread=False)
        out.write.mode("overwrite").parquet(_batch_path(scored, batch_id))
        audit_records(out, source).write.mode("overwrite").options(**AUDIT_OPTIONS).json(
            _batch_path(audit, batch_id)
        )
        unstage(validated)
        unstage(out)

    return (
        read_request_stream(spark, landing)
        .where(F.col("route") == "check")
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
