"""Further risk dimensions from outside scorers, beside the built-in ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.config import DEFAULT_CONFIG, DEFAULT_DIMENSION_WEIGHT, DIMENSIONS, EngineConfig
from payrisk.functions.columns import round4, strip_ws
from payrisk.operators.decision import composite, dimension_weight, label


def added_dimensions(assessments: DataFrame, config: EngineConfig = DEFAULT_CONFIG) -> DataFrame:
    """(transaction_id, scorers): the usable dimensions of other names than the built-in ones, by name.

    The latest assessment of a dimension counts. If its risk is null, not finite or outside [0, 1], the dimension is absent.
    """
    dimension = F.lower(strip_ws("dimension"))
    latest = (
        assessments.withColumn("dimension", dimension).where((F.col("dimension") != "") & ~F.col("dimension").isin(*DIMENSIONS))
        .groupBy("transaction_id", "dimension").agg(F.max_by(F.struct("risk", "label"), "assessed_at").alias("last"))
        .select("transaction_id", "dimension", "last.risk", F.coalesce("last.label", label(F.col("last.risk"), config.bands)).alias("label"))
    )
    return latest.where(F.col("risk").between(0, 1)).groupBy("transaction_id").agg(F.array_sort(F.collect_list(F.struct("dimension", "risk", "label"))).alias("scorers"))


def with_added_scorers(scored: DataFrame, assessments: DataFrame, config: EngineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Scored rows with `added`, and composite_risk, decision and action over all dimensions.

    `scored` has the built-in risks and labels. A dimension of any new name takes part with the default weight, in the
    composite and in the label rule, so it can raise the action but never lower it. Rows without added dimensions keep
    their values.
    """
    weight = sum(dimension_weight(d) for d in DIMENSIONS)
    start = composite(DIMENSIONS, config.signals.missing_composite_risk) * weight
    risks = F.aggregate("scorers", start, lambda s, d: s + DEFAULT_DIMENSION_WEIGHT * d["risk"])
    joined = scored.join(added_dimensions(assessments, config), "transaction_id", "left")
    joined = joined.withColumn("scorers", F.coalesce("scorers", F.array().cast("array<struct<dimension:string,risk:double,label:string>>")))
    labels = F.concat(F.array(*(f"{d}_label" for d in DIMENSIONS)), F.col("scorers.label"))
    high, medium = (F.coalesce(F.array_contains(labels, name), F.lit(False)) for name in ("High", "Medium"))
    return joined.withColumns({
        "added": F.col("scorers.dimension"),
        "composite_risk": round4(risks / (weight + DEFAULT_DIMENSION_WEIGHT * F.size("scorers"))),
        "decision": F.when(high, "HIGH_RISK").when(medium, "MID_RISK").otherwise("LOW_RISK"),
        "action": F.when(high, "BLOCK").when(medium, "REVIEW").otherwise("ALLOW"),
    }).drop("scorers")
