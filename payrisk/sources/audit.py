"""The audit store: one nested JSON record per scored request, appended, read back latest-first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrisk.functions.finite import null_non_finite

_NODE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("risk", T.DoubleType()),
    T.StructField("label", T.StringType()),
    T.StructField("reason", T.StringType()),
])

AUDIT_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("meta", T.StructType([
        T.StructField("source", T.StringType()),
        T.StructField("processed_at", T.TimestampType()),
        T.StructField("history_rows", T.LongType()),
    ])),
    T.StructField("transaction", T.StructType([
        T.StructField("transaction_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("ts", T.TimestampNTZType()),
    ])),
    T.StructField("signals", T.StructType([
        T.StructField(n, T.DoubleType())
        for n in ("z", "amount_risk", "cvv_risk", "age_risk", "rejects_risk", "temporal_risk", "geo_risk", "device_risk")
    ])),
    T.StructField("decision", T.StructType([
        T.StructField("decision", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("reasoning", T.StringType()),
    ])),
    T.StructField("trace", T.ArrayType(T.StringType())),
    T.StructField("nodes", T.ArrayType(_NODE)),
    T.StructField("summary", T.StructType([
        T.StructField("composite_risk", T.DoubleType()),
        T.StructField("risk_score", T.IntegerType()),
        T.StructField("status", T.StringType()),
    ])),
])
RECORD_COLUMNS = ("transaction_id", "request_id", "meta", "transaction", "signals", "decision", "trace", "nodes")


def trace_lines() -> Column:
    """One line per scoring step, ending with the decision."""
    return F.array(
        F.format_string("Behavioral: risk=%s", F.coalesce(F.col("behavioral_risk").cast("string"), F.lit("null"))),
        F.format_string("Temporal: risk=%s", F.coalesce(F.col("temporal_risk").cast("string"), F.lit("null"))),
        F.format_string("Geo: risk=%s", F.coalesce(F.col("geo_risk").cast("string"), F.lit("null"))),
        F.format_string("Device: risk=%s", F.coalesce(F.col("device_risk").cast("string"), F.lit("null"))),
        F.format_string("Decision=%s, Action=%s", F.col("decision"), F.col("action")),
    )


def audit_records(scored: DataFrame, source: str = "history") -> DataFrame:
    """Nested audit records from scored requests (scored with evidence and explanation columns).

    Needs request_id, received_at, the profile row count, signals, decision columns and `nodes`.
    """
    df = scored.select(
        "transaction_id",
        "request_id",
        F.struct(
            F.lit(source).alias("source"),
            F.col("received_at").alias("processed_at"),
            F.col("p_history_rows").cast("long").alias("history_rows"),
        ).alias("meta"),
        F.struct("transaction_id", "customer_id", "amount", "ts").alias("transaction"),
        F.struct(
            "z", "amount_risk", "cvv_risk", "age_risk", "rejects_risk", "temporal_risk", "geo_risk", "device_risk"
        ).alias("signals"),
        F.struct("decision", "action", "reasoning").alias("decision"),
        F.col("trace") if "trace" in scored.columns else trace_lines().alias("trace"),
        "nodes",
        F.struct("composite_risk", "risk_score", "status").alias("summary"),
    )
    return null_non_finite(df)


#: JSON that keeps null fields, so every record has the full shape, and microseconds.
AUDIT_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_audit(records: DataFrame, path: str) -> None:
    """Append records as JSON."""
    records.write.mode("append").options(**AUDIT_OPTIONS).json(path)


def read_audit(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(AUDIT_SCHEMA).options(**AUDIT_OPTIONS).json(path)


def latest_audit_records(records: DataFrame) -> DataFrame:
    """Per transaction id, the record with the latest processing time (ties: larger request_id)."""
    return (
        records.groupBy("transaction_id")
        .agg(
            F.max_by(
                F.struct(
                    "request_id", "meta.processed_at", "decision.decision", "decision.action", "summary.composite_risk"
                ),
                F.struct("meta.processed_at", "request_id"),
            ).alias("r"),
        )
        .select(
            "transaction_id",
            F.col("r.request_id").alias("request_id"),
            F.col("r.processed_at").alias("received_at"),
            F.col("r.decision").alias("decision"),
            F.col("r.action").alias("action"),
            F.col("r.composite_risk").alias("composite_risk"),
        )
    )
