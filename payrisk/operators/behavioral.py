"""Behavioral signals: amount anomaly, card verification, account age, recent rejects.

All functions take a profiled table (see profiles.attach_profiles) and add columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.config import CVV_DEFAULT_RISK, CVV_RISK, DEFAULT_CONFIG, EngineConfig
from payrisk.functions.columns import round4, sigmoid, strip_ws, weighted_mean_of_present


def amount_sd(n: Column, m2: Column, lo: Column, hi: Column) -> Column:
    """Sample deviation of the history amounts; exactly 0 for a constant history, null below two."""
    return F.when(n >= 2, F.when(lo == hi, F.lit(0.0)).otherwise(F.sqrt(F.greatest(m2, F.lit(0.0)) / (n - 1))))


def amount_mean(n: Column, mean: Column, lo: Column, hi: Column) -> Column:
    return F.when(n >= 1, F.when(lo == hi, lo).otherwise(mean))


def with_amount_anomaly(df: DataFrame, config: EngineConfig = DEFAULT_CONFIG) -> DataFrame:
    """z of the amount against the customer's other amounts and risk = s(|z| - t), both to 4 places.

    No history amounts: 0 and 0.5.  One: null and null.  A constant history:
    0 and s(-t) whatever the amount.
    """
    t = config.signals.z_threshold
    n = F.col("p_amt_n")
    sd = amount_sd(n, F.col("p_amt_m2"), F.col("p_amt_min"), F.col("p_amt_max"))
    mean = amount_mean(n, F.col("p_amt_mean"), F.col("p_amt_min"), F.col("p_amt_max"))
    z = (F.col("amount") - mean) / sd
    z_raw = F.when(n == 0, F.lit(0.0)).when(n == 1, F.lit(None)).when(sd == 0, F.lit(0.0)).otherwise(z)
    risk_raw = (
        F.when(n == 0, F.lit(0.5))
        .when(n == 1, F.lit(None))
        .when(sd == 0, sigmoid(F.lit(-t)))
        .otherwise(sigmoid(F.abs(z) - F.lit(t)))
    )
    return df.withColumns(
        {
            "p_amt_sd": sd,
            "z": round4(z_raw.cast("double")),
            "amount_risk": round4(risk_raw.cast("double")),
        }
    )


def cvv_risk(cvv_result: Column) -> Column:
    """Risk of the verification code after stripping white space and upper-casing; 0.5 otherwise."""
    code = F.upper(strip_ws(cvv_result))
    table = F.create_map(*[x for k, v in CVV_RISK.items() for x in (F.lit(k), F.lit(float(v)))])
    return F.coalesce(F.try_element_at(table, code), F.lit(CVV_DEFAULT_RISK))


def age_risk(account_age: Column, config: EngineConfig = DEFAULT_CONFIG) -> Column:
    """1 / (1 + exp((age - 30) / 20)); a missing age counts as 0."""
    s = config.signals
    age = F.coalesce(account_age, F.lit(0)).cast("double")
    return sigmoid(-(age - F.lit(s.age_center_days)) / F.lit(s.age_scale_days))


def rejects_risk(recent_rejects: Column) -> Column:
    """0 or missing: 0.0; 1: 0.4; anything else, negatives too: 0.8."""
    r = F.coalesce(recent_rejects, F.lit(0))
    return F.when(r == 0, F.lit(0.0)).when(r == 1, F.lit(0.4)).otherwise(F.lit(0.8))


def with_behavioral(df: DataFrame, config: EngineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add amount, CVV, age and rejects risks and their weighted mean (to 4 places)."""
    df = with_amount_anomaly(df, config)
    df = df.withColumns(
        {
            "cvv_risk": cvv_risk(F.col("cvv_result")),
            "age_risk": age_risk(F.col("account_age"), config),
            "rejects_risk": rejects_risk(F.col("recent_rejects")),
        }
    )
    parts = [F.col("amount_risk"), F.col("cvv_risk"), F.col("age_risk"), F.col("rejects_risk")]
    return df.withColumn(
        "behavioral_risk", round4(weighted_mean_of_present(parts, config.signals.behavioral_weights, None))
    )
