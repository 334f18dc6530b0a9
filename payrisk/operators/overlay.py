"""Outside judgements layered over computed scores.

Model or analyst assessments per (transaction, dimension) and free-text
verdict replies arrive as tables.  Each is reduced to the latest entry per key
with a partial aggregation (max_by), then joined to the scored rows; invalid or
missing entries keep the computed values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.functions.columns import parse_one_json
from payrisk.config import DEFAULT_CONFIG, DIMENSIONS, Bands
from payrisk.operators.decision import label


#: What the trace says where no reply could be used.
FALLBACK_NOTE = "Verdict reply unusable; label rule applied"


def latest_assessments(assessments: DataFrame) -> DataFrame:
    """Latest assessment per (transaction_id, dimension) for the four known dimensions."""
    dim = F.lower(F.trim(F.col("dimension")))
    return (
        assessments.withColumn("dimension", dim)
        .where(F.col("dimension").isin(*DIMENSIONS))
        .groupBy("transaction_id", "dimension")
        .agg(F.max_by(F.struct("risk", "label", "reason"), F.col("assessed_at")).alias("a"))
        .select("transaction_id", "dimension", "a.risk", "a.label", "a.reason")
    )


def apply_assessments(scored: DataFrame, assessments: DataFrame, bands: Bands = DEFAULT_CONFIG.bands) -> DataFrame:
    """One row per scored row and dimension: the outside risk where usable, else the computed one.

    `scored` needs request_id, transaction_id and `<dim>_risk`, `<dim>_label` for the four
    dimensions.  Output: request_id, transaction_id, dimension, risk, label, overridden.
    """
    entries = F.array(
        *[
            F.struct(F.lit(d).alias("dimension"), F.col(f"{d}_risk").alias("c_risk"), F.col(f"{d}_label").alias("c_label"))
            for d in DIMENSIONS
        ]
    )
    long = scored.select("request_id", "transaction_id", F.inline(entries))
    latest = latest_assessments(assessments).withColumnsRenamed({"risk": "a_risk", "label": "a_label", "reason": "a_reason"})
    joined = long.join(latest, ["transaction_id", "dimension"], "left")
    r = F.col("a_risk")
    usable = r.isNotNull() & ~F.isnan(r) & (r >= 0) & (r <= 1)
    return joined.select(
        "request_id",
        "transaction_id",
        "dimension",
        F.when(usable, r).otherwise(F.col("c_risk")).alias("risk"),
        F.when(usable, F.coalesce(F.col("a_label"), label(r, bands))).otherwise(F.col("c_label")).alias("label"),
        F.when(usable, F.col("a_reason")).alias("reason"),
        usable.alias("overridden"),
    )


_VERDICT_SCHEMA = "decision string, action string, reasoning string"


def latest_replies(replies: DataFrame) -> DataFrame:
    return replies.groupBy("transaction_id").agg(F.max_by("reply", "replied_at").alias("reply"))


def parse_verdict(reply: F.Column) -> F.Column:
    """The verdict in a reply (span from the first '{' to the last '}'), or null when unusable."""
    span = F.regexp_extract(reply, r"(?s)(\{.*\})", 1)
    parsed = F.from_json(span, _VERDICT_SCHEMA, {"allowSingleQuotes": "false", "mode": "PERMISSIVE"})
    complete = parsed.getField("decision").isNotNull() & parsed.getField("action").isNotNull() & parsed.getField(
        "reasoning"
    ).isNotNull()
    return F.when((span != "") & parse_one_json(span).isNotNull() & complete, parsed)


def apply_verdicts(decided: DataFrame, replies: DataFrame) -> DataFrame:
    """Decisions from the latest usable reply per transaction, else the label rule's, with a fallback flag.

    `decided` needs transaction_id, decision, action and reasoning.  Adds `fallback` and
    appends a note to `trace` when that column exists.
    """
    latest = latest_replies(replies).withColumn("_reply", parse_verdict(F.col("reply"))).drop("reply")
    df = decided.join(latest, "transaction_id", "left")
    use = F.col("_reply").isNotNull()
    df = df.withColumns(
        {
            "decision": F.when(use, F.col("_reply.decision")).otherwise(F.col("decision")),
            "action": F.when(use, F.col("_reply.action")).otherwise(F.col("action")),
            "reasoning": F.when(use, F.col("_reply.reasoning")).otherwise(F.col("reasoning")),
            "fallback": ~use,
        }
    )
    if "trace" in df.columns:
        df = df.withColumn(
            "trace",
            F.when(use, F.col("trace")).otherwise(
                F.concat(F.col("trace"), F.array(F.lit(FALLBACK_NOTE)))
            ),
        )
    return df.drop("_reply")
