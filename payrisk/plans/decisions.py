"""The whole scoring route with outside models: computed scores, their assessments, their verdict, one audit record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.config import DEFAULT_CONFIG, DIMENSIONS, EngineConfig
from payrisk.operators.decision import with_decision, with_explanation, with_summary
from payrisk.operators.overlay import FALLBACK_NOTE, apply_assessments, apply_verdicts
from payrisk.operators.skew import stage
from payrisk.plans.requests import check_fraud_requests
from payrisk.sources.audit import audit_records, trace_lines, write_audit

DECISION_COLUMNS = (
    "request_id", "transaction_id", *(f"{d}_risk" for d in DIMENSIONS), "decision", "action", "fallback", "rule_action",
    "composite_risk", "risk_score", "confidence", "status",
)


def decide_with_models(
    requests: DataFrame, history: DataFrame, locations: DataFrame, assessments: DataFrame, replies: DataFrame,
    audit_path: str | None = None, quarantine_path: str | None = None, config: EngineConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Every valid full request with the decision that holds in the end.

    Usable assessments replace the computed risks and labels. A usable reply decides; otherwise the label rule does,
    on the labels after the assessments, `fallback` is true and the audit record's trace says so. Summary and
    audit follow the final risks and action. `rule_action` is what the computed labels alone would have done.
    """
    scored = check_fraud_requests(requests, history, locations, quarantine_path=quarantine_path, config=config).withColumnRenamed("action", "rule_action")
    overlaid = apply_assessments(scored.select("request_id", "transaction_id", *(f"{d}_{c}" for d in DIMENSIONS for c in ("risk", "label"))), assessments, config.bands)
    parts = ("risk", "label", "reason")
    wide = overlaid.groupBy("request_id").agg(*(F.max(F.when(F.col("dimension") == d, F.col(c))).alias(f"new_{d}_{c}") for d in DIMENSIONS for c in parts))
    judged = scored.join(wide, "request_id").withColumns({
        **{f"{d}_{c}": F.col(f"new_{d}_{c}") for d in DIMENSIONS for c in ("risk", "label")},
        **{f"{d}_reason": F.coalesce(f"new_{d}_reason", f"{d}_reason") for d in DIMENSIONS},
    })
    decided = apply_verdicts(with_decision(judged), replies)
    note = F.when(F.col("fallback"), F.array(F.lit(FALLBACK_NOTE))).otherwise(F.array().cast("array<string>"))
    final = with_explanation(with_summary(decided, config)).withColumn("trace", F.concat(trace_lines(), note))
    final = stage(final.drop(*(f"new_{d}_{c}" for d in DIMENSIONS for c in parts)), "decided-requests", spread=False)
    if audit_path:
        write_audit(audit_records(final, "models"), audit_path)
    return final
