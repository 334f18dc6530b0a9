"""How well the scoring rules find fraud, month by month, with no look into the future."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.config import DEFAULT_CONFIG, EngineConfig
from payrisk.operators.earlier import attach_earlier_profiles
from payrisk.operators.profiles import build_index
from payrisk.plans.scoring import finish, signals_of_profiles

#: Least share of blocks that are fraud, and of frauds that are blocked.
TARGET_PRECISION, TARGET_RECALL = 0.85, 0.75


def score_as_of(history: DataFrame, locations: DataFrame, config: EngineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every history row with a time, scored with its customer's earlier rows only."""
    index = build_index(history.where(F.col("ts").isNotNull()), locations, config, kinds=())
    return finish(signals_of_profiles(attach_earlier_profiles(history, index.places, index), index, same_time=False), config)


def evaluate_point_in_time(history: DataFrame, locations: DataFrame, config: EngineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Precision, recall and review rate of every month of a labelled history.

    Rows with a time and a label of 0 or 1 are evaluated, repeats each. The label decides nothing but
    the counts. A ratio without a divisor is null, and such a month doesn't meet the target.
    """
    scored = score_as_of(history, locations, config).where(F.col("is_fraud").isin(0, 1))
    blocked, fraud = F.col("action") == "BLOCK", F.col("is_fraud") == 1
    months = scored.groupBy(F.trunc(F.to_date("ts"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("evaluated"), F.count_if(fraud).alias("frauds"), F.count_if(blocked).alias("flagged"),
        F.count_if(F.col("action") == "REVIEW").alias("reviewed"), F.count_if(blocked & fraud).alias("true_blocks"),
    )

    def ratio(part: str, whole: str) -> Column:
        return F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double"))

    met = (F.col("precision") >= TARGET_PRECISION) & (F.col("recall") >= TARGET_RECALL)
    return months.withColumns({
        "precision": ratio("true_blocks", "flagged"), "recall": ratio("true_blocks", "frauds"), "review_rate": ratio("reviewed", "evaluated"),
    }).withColumn("meets_target", F.coalesce(met, F.lit(False)))
