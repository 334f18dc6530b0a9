"""The scoring plan: profiles, four signal dimensions, labels, decision and summary in one plan.

`score` works for any table of rows to score against a fixed history: the
history itself (every row against its customer's other rows) or validated
requests.  Nothing is collected; the only boundaries are shuffles on customer
and (customer, id) keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.config import DEFAULT_CONFIG, DIMENSIONS, EngineConfig
from payrisk.functions.finite import null_non_finite
from payrisk.operators.behavioral import with_behavioral
from payrisk.operators.decision import with_decision, with_labels, with_summary
from payrisk.operators.device import with_device
from payrisk.operators.evidence import with_evidence
from payrisk.operators.geo import with_geo
from payrisk.operators.own_history import profile_history
from payrisk.operators.profiles import HistoryIndex, attach_profiles, build_index
from payrisk.operators.skew import stage
from payrisk.operators.temporal import with_temporal

SCORE_COLUMNS = (
    "transaction_id", "customer_id",
    "behavioral_risk", "temporal_risk", "geo_risk", "device_risk",
    "behavioral_label", "temporal_label", "geo_label", "device_label",
    "decision", "action", "composite_risk", "risk_score", "confidence", "status",
)

SIGNAL_COLUMNS = (
    "z", "amount_risk", "cvv_risk", "age_risk", "rejects_risk", "behavioral_risk",
    "deviation_risk", "rarity_risk", "temporal_risk",
    "distance_risk", "travel_risk", "mismatch_risk", "geo_risk",
    "novelty_risk", "device_rarity_risk", "proxy_risk", "browser_risk", "device_type_risk", "device_risk",
)


def signals(targets: DataFrame, index: HistoryIndex) -> DataFrame:
    """Profiles and every signal column for each target row (no labels yet)."""
    return signals_of_profiles(profile_history(index) if targets is index.history else attach_profiles(targets, index), index)


def signals_of_profiles(df: DataFrame, index: HistoryIndex, same_time: bool = True) -> DataFrame:
    """Every signal column for rows that have their profiles; `same_time` is that of `previous_located`."""
    config = index.config
    df = with_behavioral(df, config)
    df = with_temporal(df, config)
    df = with_geo(df, index, same_time)
    df = with_device(df, config)
    return df


def finish(df: DataFrame, config: EngineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Null non-finite risks, then label, decide and summarise."""
    risk_cols = [c for c in SIGNAL_COLUMNS if c in df.columns]
    df = df.withColumns({c: F.when(~F.isnan(c) & (F.abs(F.col(c)) != F.lit(float("inf"))), F.col(c)) for c in risk_cols})
    df = with_labels(df, config.bands)
    df = with_decision(df)
    return with_summary(df, config)


def score(targets: DataFrame, index: HistoryIndex, evidence: bool = False) -> DataFrame:
    """Score every row of `targets` against the indexed history; all signal and summary columns."""
    df = finish(signals(targets, index), index.config)
    return with_evidence(df) if evidence else df


def score_transactions(history: DataFrame, locations: DataFrame, config: EngineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Score every history row against its customer's other rows (one row out per row in)."""
    history = stage(history, "history")
    index = build_index(history, locations, config)
    return null_non_finite(score(history, index).select(*SCORE_COLUMNS))


__all__ = ["DIMENSIONS", "SCORE_COLUMNS", "SIGNAL_COLUMNS", "finish", "score", "score_transactions", "signals", "build_index"]
