"""The Spark plans against independent DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from helpers import assert_same_rows, duck
from payrisk.operators import velocity_sql
from payrisk.plans import catalog, feeds_sql, scoring_sql
from payrisk.sources import history_sql

CASES = {
    "score_transactions": (catalog.score_transactions, scoring_sql.SCORE_TRANSACTIONS_SQL),
    "normalize_transactions": (catalog.normalize_transactions_job, history_sql.NORMALIZE_TRANSACTIONS_SQL),
    "amount_profile": (catalog.amount_profile, scoring_sql.AMOUNT_PROFILE_SQL),
    "amount_anomaly": (catalog.amount_anomaly, scoring_sql.AMOUNT_ANOMALY_SQL),
    "behavioral_risk": (catalog.behavioral_risk, scoring_sql.BEHAVIORAL_RISK_SQL),
    "hour_deviation": (catalog.hour_deviation, scoring_sql.HOUR_DEVIATION_SQL),
    "impossible_travel": (catalog.impossible_travel, scoring_sql.IMPOSSIBLE_TRAVEL_SQL),
    "geo_risk": (catalog.geo_risk, scoring_sql.GEO_RISK_SQL),
    "device_rarity": (catalog.device_rarity, scoring_sql.DEVICE_RARITY_SQL),
    "device_novelty": (catalog.device_novelty, scoring_sql.DEVICE_NOVELTY_SQL),
    "risk_summary": (catalog.risk_summary, scoring_sql.RISK_SUMMARY_SQL),
    "label_fraud": (catalog.label_fraud, feeds_sql.LABEL_FRAUD_SQL),
    "fraud_cohort": (catalog.fraud_cohort, feeds_sql.FRAUD_COHORT_SQL),
    "assemble_event_time": (catalog.assemble_event_time, feeds_sql.ASSEMBLE_EVENT_TIME_SQL),
    "decode_categories": (catalog.decode_categories, feeds_sql.DECODE_CATEGORIES_SQL),
    "rekey_by_city": (catalog.rekey_by_city, feeds_sql.REKEY_BY_CITY_SQL),
    "top_fraud": (catalog.top_fraud, feeds_sql.TOP_FRAUD_SQL),
    "label_distribution": (catalog.label_distribution, feeds_sql.LABEL_DISTRIBUTION_SQL),
    "merchant_statistics": (catalog.merchant_statistics, feeds_sql.MERCHANT_STATISTICS_SQL),
    "cvv_signal": (catalog.cvv_signal, feeds_sql.CVV_SIGNAL_SQL),
    "account_age_signal": (catalog.account_age_signal, feeds_sql.ACCOUNT_AGE_SIGNAL_SQL),
    "rejects_signal": (catalog.rejects_signal, feeds_sql.REJECTS_SIGNAL_SQL),
    "spending_velocity": (catalog.spending_velocity, velocity_sql.SPENDING_VELOCITY_SQL),
    "rolling_amount_average": (catalog.rolling_amount_average, velocity_sql.ROLLING_AMOUNT_AVERAGE_SQL),
    "resolve_hour": (catalog.resolve_hour, feeds_sql.RESOLVE_HOUR_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    data_dir = data_root / folder
    actual = job(spark, str(data_dir)).toPandas()
    expected = duck(sql, data_dir)
    assert_same_rows(actual, expected)
