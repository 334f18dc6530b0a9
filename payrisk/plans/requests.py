"""Request routes as batch plans: validate, score against a fixed history, audit, fall back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.config import DEFAULT_CONFIG, DIMENSIONS, EngineConfig
from payrisk.operators.decision import rule_scorecard, with_explanation
from payrisk.operators.evidence import with_evidence
from payrisk.operators.overlay import apply_assessments
from payrisk.operators.profiles import HistoryIndex, build_index
from payrisk.operators.skew import spread_partitions, stage
from payrisk.plans import scoring
from payrisk.sources.audit import audit_records, write_audit
from payrisk.sources.requests import as_transactions, expand_short_requests, validate_requests

CHECK_COLUMNS = (
    "transaction_id", "customer_id", "behavioral_risk", "temporal_risk", "geo_risk", "device_risk",
    "decision", "action", "composite_risk", "risk_score", "confidence", "status",
)


def write_quarantine(validated: DataFrame, path: str) -> None:
    """Append invalid requests with their errors to the quarantine table."""
    bad = validated.where(~F.col("valid")).select("request_id", "received_at", "route", "body", "errors")
    bad.write.mode("append").parquet(path)


def score_valid_requests(validated: DataFrame, index: HistoryIndex) -> DataFrame:
    """Score valid requests (full shape) with evidence, explanation and request metadata kept."""
    txns = as_transactions(validated)
    scored = scoring.score(txns, index, evidence=True)
    return with_explanation(scored)


def check_fraud_requests(
    requests: DataFrame,
    history: DataFrame,
    locations: DataFrame,
    audit_path: str | None = None,
    quarantine_path: str | None = None,
    source: str = "history",
    config: EngineConfig = DEFAULT_CONFIG,
    index: HistoryIndex | None = None,
) -> DataFrame:
    """Full-route requests: validate, quarantine the invalid, score the valid, append audit records.

    The scored rows are written once to the work folder and read back, so the audit
    write and the returned table do not score twice.
    """
    validated = stage(validate_requests(spread_partitions(requests)), "validated-requests", spread=False)
    if quarantine_path:
        write_quarantine(validated, quarantine_path)
    index = index or build_index(history, locations, config, targets=as_transactions(validated).select("customer_id", "transaction_id"))
    scored = stage(score_valid_requests(validated, index), "scored-requests", spread=False)
    if audit_path:
        write_audit(audit_records(scored, source), audit_path)
    return scored


def score_short_requests(
    requests: DataFrame,
    history: DataFrame,
    locations: DataFrame,
    require_assessments: bool = False,
    assessments: DataFrame | None = None,
    config: EngineConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Short-route requests: expand, score, and use the rule scorecard where full scoring cannot run.

    A row cannot run when its time is missing, or, with `require_assessments`, when a
    dimension lacks a usable outside assessment.
    """
    expanded = stage(
        expand_short_requests(spread_partitions(requests)).where(F.col("valid")), "expanded-requests", spread=False
    )
    index = build_index(history, locations, config)
    rules = {"risk_score": "r_score", "confidence": "r_confidence", "status": "r_status"}
    ruled = rule_scorecard(as_transactions(expanded)).withColumnsRenamed(rules)
    scored = scoring.score(ruled, index)
    error = F.col("ts").isNull()
    if require_assessments and assessments is not None:
        scored = stage(scored, "scored-short-requests", spread=False)
        overlay = apply_assessments(scored, assessments, config.bands)
        covered = overlay.groupBy("request_id").agg(F.count_if("overridden").alias("_covered"))
        scored = scored.join(covered, "request_id", "left")
        error = error | (F.coalesce(F.col("_covered"), F.lit(0)) < len(DIMENSIONS))
    out = scored.withColumn("_error", error)
    ok = ~F.col("_error")
    return out.select(
        "request_id",
        "transaction_id",
        "customer_id",
        ok.alias("pipeline_used"),
        F.when(ok, F.col("composite_risk")).alias("composite_risk"),
        F.when(ok, F.col("risk_score")).otherwise(F.col("r_score")).alias("risk_score"),
        F.when(ok, F.col("confidence")).otherwise(F.col("r_confidence")).alias("confidence"),
        F.when(ok, F.col("status")).otherwise(F.col("r_status")).alias("status"),
    )
