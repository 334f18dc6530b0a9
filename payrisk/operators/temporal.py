"""Temporal signals: how far and how rarely a transaction's hour falls from its customer's hours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.config import DEFAULT_CONFIG, EngineConfig
from payrisk.functions.columns import round4
from payrisk.operators.profiles import hist_total, loo_hour_counts, mean_of_hist, modes_of_hist


def resolved_hour(local_hour: Column, ts: Column) -> Column:
    """The local hour when present (no range check), else the hour of the timestamp."""
    return F.coalesce(local_hour, F.hour(ts))


def hour_source(local_hour: Column, ts: Column) -> Column:
    return F.when(local_hour.isNotNull(), F.lit("local")).when(ts.isNotNull(), F.lit("timestamp"))


def with_hour_profile(df: DataFrame) -> DataFrame:
    """Histogram, arithmetic mean and modes of the history hours (local hours if any exist)."""
    df = df.withColumn("hour_counts", loo_hour_counts(df))
    return df.withColumns(
        {
            "hour_rows": hist_total(F.col("hour_counts")),
            "mean_hour": mean_of_hist(F.col("hour_counts")),
            "modes": modes_of_hist(F.col("hour_counts")),
        }
    )


def with_temporal(df: DataFrame, config: EngineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Hour deviation, hour rarity and their blend (0.3 when the hour or the history hours are missing)."""
    s = config.signals
    df = df.withColumns(
        {
            "hour": resolved_hour(F.col("local_hour"), F.col("ts")),
            "hour_rows": F.col("p_hour_rows"),
            "mean_hour": F.when(F.col("p_hour_rows") > 0, F.col("p_hour_sum").cast("double") / F.col("p_hour_rows")),
        }
    )
    hour = F.col("hour").cast("double")
    g = F.abs(hour - F.col("mean_hour"))
    distance = F.least(g, F.lit(24.0) - g)
    usable = F.col("hour").isNotNull() & (F.col("hour_rows") > 0)
    freq = F.when(usable, F.col("p_same_hour").cast("double") / F.col("hour_rows").cast("double"))
    df = df.withColumns(
        {
            "distance": distance,
            "deviation_risk": F.lit(1.0) - F.exp(F.lit(-s.hour_decay) * distance),
            "frequency": freq,
            "rarity_risk": F.lit(1.0) - freq,
        }
    )
    blend = F.lit(s.deviation_weight) * F.col("deviation_risk") + F.lit(s.rarity_weight) * F.col("rarity_risk")
    return df.withColumn(
        "temporal_risk",
        F.when(usable, round4(blend)).otherwise(F.lit(s.missing_temporal_risk)),
    )
