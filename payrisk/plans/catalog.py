"""Every job of the engine as a function of (spark, data_dir).

`data_dir` is a folder holding the input tables as `<name>.parquet`:
txn_history (the labelled history as text), geo_locations, card_txns,
fraud_list, account_snapshots, upi_txns, check_requests, model_assessments and
verdict_replies.  Jobs that write (audit store, quarantine, profile stores)
write under the session's shared work folder (`spark.checkpoint.dir`).
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.config import DEFAULT_CONFIG, DIMENSIONS
from payrisk.functions.finite import null_non_finite
from payrisk.operators import activity, country_use, curate, feeds, links, losses, monitoring, patterns, reports, scorers, service_levels, velocity
from payrisk.operators.behavioral import amount_mean, amount_sd, with_behavioral
from payrisk.operators.decision import signal_contributions, with_explanation, rule_scorecard as scorecard
from payrisk.operators.device import with_device
from payrisk.operators.evidence import with_evidence
from payrisk.operators.overlay import apply_assessments as overlay_assessments
from payrisk.operators.overlay import apply_verdicts as overlay_verdicts
from payrisk.operators.geo import with_geo, with_location_distance, with_travel
from payrisk.operators.profiles import (
    AMOUNT, BROWSER, DEVICE_TYPE, DEVICES, HOURS, PLACE,
    attach_profiles, build_index, hist_total, loo_hour_counts, mean_of_hist, modes_of_hist, with_own_place,
)
from payrisk.operators.skew import spread_partitions, stage
from payrisk.operators.temporal import hour_source, resolved_hour, with_temporal
from payrisk.plans import decisions, evaluation
from payrisk.plans import requests as request_plans
from payrisk.plans import scoring
from payrisk.plans import stores
from payrisk.session import work_path
from payrisk.sources.history import normalize_transactions, read_table
from payrisk.sources.requests import EXPANDED_COLUMNS, VALIDATED_COLUMNS, expand_short_requests, validate_any_route, validate_requests


class Tables:
    """The input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, f"{self.data_dir}/{name}.parquet")

    def history(self, staged: bool = True) -> DataFrame:
        h = normalize_transactions(self.raw("txn_history"))
        return stage(h, "history") if staged else h

    def locations(self) -> DataFrame:
        return self.raw("geo_locations")


def _scored_history(spark: SparkSession, data_dir: str, evidence: bool = False) -> DataFrame:
    t = Tables(spark, data_dir)
    h = t.history()
    idx = build_index(h, t.locations(), DEFAULT_CONFIG)
    return scoring.score(h, idx, evidence=evidence)


# ---------------------------------------------------------------- history and profiles


def normalize_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).history(staged=False)


def score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return scoring.score_transactions(t.history(staged=False), t.locations())


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each showcase row's customer's other rows (later and fraudulent ones included)."""
    h = Tables(spark, data_dir).history()
    scored = h.where(F.col("is_showcase")).select(
        F.col("transaction_id").alias("scored_transaction_id"), F.col("customer_id").alias("_c")
    )
    return scored.join(h, (F.col("_c") == F.col("customer_id")) & (F.col("scored_transaction_id") != F.col("transaction_id"))).select(
        "scored_transaction_id", "transaction_id", "customer_id", "amount", "ts", "is_fraud"
    )


def _signals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    h = t.history()
    return scoring.score(h, build_index(h, t.locations(), DEFAULT_CONFIG))


def _profiled(spark: SparkSession, data_dir: str, kinds: Collection[str]) -> DataFrame:
    """History rows with leave-one-out profiles of the given kinds only."""
    t = Tables(spark, data_dir)
    h = t.history()
    return attach_profiles(h, build_index(h, t.locations(), kinds=kinds))


def amount_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _profiled(spark, data_dir, (AMOUNT,))
    n = F.col("p_amt_n")
    return p.select(
        "transaction_id", "customer_id", F.col("p_history_rows").alias("history_rows"),
        amount_mean(n, F.col("p_amt_mean"), F.col("p_amt_min"), F.col("p_amt_max")).alias("mean_amount"),
        amount_sd(n, F.col("p_amt_m2"), F.col("p_amt_min"), F.col("p_amt_max")).alias("sd_amount"),
        F.col("p_amt_min").alias("min_amount"), F.col("p_amt_max").alias("max_amount"),
    )


def resolve_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    h = Tables(spark, data_dir).history(staged=False)
    return h.select(
        "transaction_id",
        resolved_hour(F.col("local_hour"), F.col("ts")).alias("hour"),
        hour_source(F.col("local_hour"), F.col("ts")).alias("hour_source"),
    )


def hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _profiled(spark, data_dir, HOURS)
    return p.select("transaction_id", loo_hour_counts(p).alias("hour_counts")).select(
        "transaction_id",
        hist_total(F.col("hour_counts")).alias("hour_rows"),
        "hour_counts",
        mean_of_hist(F.col("hour_counts")).alias("mean_hour"),
        modes_of_hist(F.col("hour_counts")).alias("modes"),
    )


def device_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    from payrisk.operators.first_use import device_profile as first_use

    return first_use(Tables(spark, data_dir).history())


def build_customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return stores.build_customer_profiles(Tables(spark, data_dir).history(), work_path(spark, "customer-profiles"))


def upsert_hour_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return stores.upsert_hour_profiles_by_week(Tables(spark, data_dir).history(), work_path(spark, "hour-profiles"))


# ---------------------------------------------------------------- signals


def _pick(df: DataFrame, *cols: str) -> DataFrame:
    return null_non_finite(df.select(*cols))


def amount_anomaly(spark, data_dir):
    return _pick(with_behavioral(_profiled(spark, data_dir, (AMOUNT,))), "transaction_id", "z", "amount_risk")


def cvv_signal(spark, data_dir):
    from payrisk.operators.behavioral import cvv_risk

    h = Tables(spark, data_dir).history(staged=False)
    return h.select("transaction_id", "cvv_result", cvv_risk(F.col("cvv_result")).alias("cvv_risk"))


def account_age_signal(spark, data_dir):
    from payrisk.operators.behavioral import age_risk

    h = Tables(spark, data_dir).history(staged=False)
    return h.select("transaction_id", "account_age", age_risk(F.col("account_age")).alias("age_risk"))


def rejects_signal(spark, data_dir):
    from payrisk.operators.behavioral import rejects_risk

    h = Tables(spark, data_dir).history(staged=False)
    return h.select("transaction_id", "recent_rejects", rejects_risk(F.col("recent_rejects")).alias("rejects_risk"))


def behavioral_risk(spark, data_dir):
    return _pick(with_behavioral(_profiled(spark, data_dir, (AMOUNT,))), "transaction_id", "amount_risk", "cvv_risk", "age_risk", "rejects_risk", "behavioral_risk")


def hour_deviation(spark, data_dir):
    return _pick(with_temporal(_profiled(spark, data_dir, HOURS)), "transaction_id", "hour", "mean_hour", "distance", "deviation_risk")


def hour_rarity(spark, data_dir):
    return _pick(with_temporal(_profiled(spark, data_dir, HOURS)), "transaction_id", "frequency", "rarity_risk")


def temporal_risk(spark, data_dir):
    return _pick(with_temporal(_profiled(spark, data_dir, HOURS)), "transaction_id", "temporal_risk")


def location_distance(spark, data_dir):
    return _pick(with_location_distance(_profiled(spark, data_dir, (PLACE,))), "transaction_id", "km", "distance_risk")


def impossible_travel(spark, data_dir):
    t = Tables(spark, data_dir)
    h = t.history()
    index = build_index(h, t.locations())
    return _pick(with_travel(with_own_place(h, index), index), "transaction_id", "previous_transaction_id", "kmh", "travel_risk")


def country_mismatch(spark, data_dir):
    from payrisk.operators.geo import with_country_mismatch

    h = Tables(spark, data_dir).history(staged=False)
    return with_country_mismatch(h).select(
        "transaction_id", F.col("present").cast("int"), F.col("distinct_countries").cast("int"), "mismatch_risk"
    )


def geo_risk(spark, data_dir):
    t = Tables(spark, data_dir)
    h = t.history()
    index = build_index(h, t.locations(), kinds=(PLACE,))
    return _pick(with_geo(attach_profiles(h, index), index), "transaction_id", "distance_risk", "travel_risk", "mismatch_risk", "geo_risk")


def device_novelty(spark, data_dir):
    return _pick(with_device(_profiled(spark, data_dir, DEVICES)), "transaction_id", "entropy_bits", "novelty_risk")


def device_rarity(spark, data_dir):
    s = with_device(_profiled(spark, data_dir, DEVICES))
    return _pick(s, "transaction_id", "device_rows", "same_device_rows", F.col("device_rarity_risk").alias("rarity_risk"))


def proxy_signal(spark, data_dir):
    h = Tables(spark, data_dir).history(staged=False)
    return h.select(
        "transaction_id", "is_proxy_ip",
        F.when(F.col("is_proxy_ip"), 1.0).when(~F.col("is_proxy_ip"), 0.0).alias("proxy_risk"),
    )


def browser_consistency(spark, data_dir):
    return _pick(with_device(_profiled(spark, data_dir, (BROWSER,))), "transaction_id", "browser_type", "browser_risk")


def device_type_consistency(spark, data_dir):
    return _pick(with_device(_profiled(spark, data_dir, (DEVICE_TYPE,))), "transaction_id", "device_type", "device_type_risk")


def device_risk(spark, data_dir):
    return _pick(with_device(_profiled(spark, data_dir, DEVICES)), "transaction_id", "device_risk")


def label_risks(spark, data_dir):
    return _pick(_signals(spark, data_dir), "transaction_id", *[f"{d}_label" for d in DIMENSIONS])


def decide(spark, data_dir):
    return _pick(_signals(spark, data_dir), "transaction_id", "decision", "action", "reasoning")


def composite_risk(spark, data_dir):
    return _pick(_signals(spark, data_dir), "transaction_id", "composite_risk")


def risk_summary(spark, data_dir):
    return _pick(_signals(spark, data_dir), "transaction_id", "composite_risk", "risk_score", "confidence", "status", "verdict")


def signal_evidence(spark, data_dir):
    s = with_evidence(_signals(spark, data_dir))
    return _pick(s, "transaction_id", *[f"{d}_risk" for d in DIMENSIONS], *[f"{d}_reason" for d in DIMENSIONS])


def explain(spark, data_dir):
    s = with_explanation(with_evidence(_signals(spark, data_dir)))
    return _pick(
        s, "transaction_id", "node_ids", "node_risks", "node_labels", F.col("reasoning_lines").alias("reasoning"), "explanation"
    )


def signal_contributions_job(spark, data_dir):
    return null_non_finite(signal_contributions(_signals(spark, data_dir)))


def score_drift(spark, data_dir):
    return reports.score_drift(_signals(spark, data_dir))


def tune_decision_bands(spark, data_dir):
    return reports.tune_decision_bands(_signals(spark, data_dir))


# ---------------------------------------------------------------- requests


def validate_requests_job(spark, data_dir):
    t = Tables(spark, data_dir)
    v = stage(validate_requests(spread_partitions(t.raw("check_requests"))), "validated-requests", spread=False)
    request_plans.write_quarantine(v, work_path(spark, "quarantine"))
    return v.select(*VALIDATED_COLUMNS)


def expand_short_requests_job(spark, data_dir):
    return expand_short_requests(Tables(spark, data_dir).raw("check_requests")).select(*EXPANDED_COLUMNS)


def rule_scorecard(spark, data_dir):
    e = expand_short_requests(Tables(spark, data_dir).raw("check_requests")).where(F.col("valid"))
    return scorecard(e).select("request_id", "amount_points", "device_points", "location_points", "risk_score", "confidence", "status")


def check_fraud_requests(spark, data_dir):
    t = Tables(spark, data_dir)
    scored = request_plans.check_fraud_requests(
        t.raw("check_requests"), t.history(), t.locations(),
        audit_path=work_path(spark, "audit"), quarantine_path=work_path(spark, "quarantine"),
    )
    return scored.select("request_id", *request_plans.CHECK_COLUMNS)


def audit_records(spark, data_dir):
    t = Tables(spark, data_dir)
    path = work_path(spark, "audit")
    request_plans.check_fraud_requests(t.raw("check_requests"), t.history(), t.locations(), audit_path=path)
    from payrisk.sources.audit import RECORD_COLUMNS, read_audit

    return read_audit(spark, path).select(*RECORD_COLUMNS)


def audit_latest_records(spark, data_dir):
    t = Tables(spark, data_dir)
    path = work_path(spark, "audit")
    request_plans.check_fraud_requests(t.raw("check_requests"), t.history(), t.locations(), audit_path=path)
    from payrisk.sources.audit import latest_audit_records, read_audit

    return latest_audit_records(read_audit(spark, path))


def apply_assessments(spark, data_dir):
    t = Tables(spark, data_dir)
    scored = request_plans.check_fraud_requests(t.raw("check_requests"), t.history(), t.locations())
    out = overlay_assessments(scored, t.raw("model_assessments"))
    return out.select("request_id", "dimension", "risk", "label", "overridden")


def apply_verdicts(spark, data_dir):
    t = Tables(spark, data_dir)
    scored = request_plans.check_fraud_requests(t.raw("check_requests"), t.history(), t.locations())
    out = overlay_verdicts(scored, t.raw("verdict_replies"))
    return out.select("request_id", "decision", "action", "reasoning", "fallback")


def score_with_fallback(spark, data_dir):
    t = Tables(spark, data_dir)
    out = request_plans.score_short_requests(
        t.raw("check_requests"), t.history(), t.locations(), assessments=t.raw("model_assessments")
    )
    return out.select("request_id", "transaction_id", "pipeline_used", "composite_risk", "risk_score", "confidence", "status")


def score_short_requests(spark, data_dir):
    t = Tables(spark, data_dir)
    out = request_plans.score_short_requests(t.raw("check_requests"), t.history(), t.locations())
    return out.select("request_id", "transaction_id", "customer_id", "composite_risk", "risk_score", "confidence", "status", "pipeline_used")


def service_level_report(spark, data_dir):
    t = Tables(spark, data_dir)
    return service_levels.service_level_report(validate_any_route(t.raw("check_requests")), t.raw("verdict_replies"))


def decide_with_models(spark, data_dir):
    t = Tables(spark, data_dir)
    decided = decisions.decide_with_models(
        t.raw("check_requests"), t.history(), t.locations(), t.raw("model_assessments"), t.raw("verdict_replies"),
        audit_path=work_path(spark, "audit"), quarantine_path=work_path(spark, "quarantine"),
    )
    return null_non_finite(decided.select(*decisions.DECISION_COLUMNS))


def score_with_added_scorers(spark, data_dir):
    t = Tables(spark, data_dir)
    scored = request_plans.check_fraud_requests(t.raw("check_requests"), t.history(), t.locations(), quarantine_path=work_path(spark, "quarantine"))
    out = scorers.with_added_scorers(scored, t.raw("model_assessments"))
    return out.select("request_id", "transaction_id", "added", "composite_risk", "decision", "action")


def review_reduction_report(spark, data_dir):
    t = Tables(spark, data_dir)
    decided = decisions.decide_with_models(t.raw("check_requests"), t.history(), t.locations(), t.raw("model_assessments"), t.raw("verdict_replies"))
    return monitoring.review_reduction_report(decided)


def model_output_report(spark, data_dir):
    t = Tables(spark, data_dir)
    return monitoring.model_output_report(t.raw("model_assessments"), t.raw("verdict_replies"))


def null_non_finite_job(spark, data_dir):
    return null_non_finite(Tables(spark, data_dir).raw("model_assessments"))


# ---------------------------------------------------------------- feeds and curation


def _card(t: Tables):
    return t.raw("card_txns"), t.raw("fraud_list"), t.raw("account_snapshots")


def label_fraud(spark, data_dir):
    card, fraud, _ = _card(Tables(spark, data_dir))
    return feeds.label_fraud(card, fraud).select("transactionID", "accountID", "transactionAmountUSD", "is_fraud")


def latest_account_snapshot(spark, data_dir):
    return feeds.latest_account_snapshot(Tables(spark, data_dir).raw("account_snapshots"))


def enrich_with_accounts(spark, data_dir):
    card, fraud, accounts = _card(Tables(spark, data_dir))
    e = feeds.enrich_with_accounts(feeds.label_fraud(card, fraud), feeds.latest_account_snapshot(accounts))
    return e.select("transactionID", "accountID", "is_fraud", *feeds.SNAPSHOT_ATTRIBUTES)


def assemble_event_time(spark, data_dir):
    card = Tables(spark, data_dir).raw("card_txns")
    return card.select(
        "transactionID", "transactionDate", "transactionTime",
        feeds.assemble_event_time(F.col("transactionDate"), F.col("transactionTime")).alias("ts"),
    )


def decode_categories(spark, data_dir):
    card = Tables(spark, data_dir).raw("card_txns")
    return feeds.decode_categories(card).select("transactionID", "device_type", "browser_type", "payment_type", "card_type")


def conform_card_feed(spark, data_dir):
    card, fraud, accounts = _card(Tables(spark, data_dir))
    e = feeds.enrich_with_accounts(feeds.label_fraud(card, fraud), feeds.latest_account_snapshot(accounts))
    return feeds.conform_card_feed(e)


def account_at_transaction(spark, data_dir):
    card, fraud, accounts = _card(Tables(spark, data_dir))
    known = feeds.account_at_transaction(feeds.label_fraud(card, fraud), accounts)
    return known.select("transactionID", "accountID", "transactionDate", "is_fraud", "snapshot_date", *feeds.SNAPSHOT_ATTRIBUTES)


def fraud_cohort(spark, data_dir):
    card, fraud, _ = _card(Tables(spark, data_dir))
    return feeds.fraud_cohort(feeds.label_fraud(card, fraud))


def cohort_transactions(spark, data_dir):
    card, fraud, _ = _card(Tables(spark, data_dir))
    labelled = feeds.label_fraud(card, fraud)
    out = feeds.cohort_transactions(labelled, feeds.fraud_cohort(labelled), 20)
    return out.select("transactionID", "accountID", "transactionAmountUSD", "is_fraud")


def _card_history(t: Tables) -> DataFrame:
    card, fraud, accounts = _card(t)
    return feeds.prepare_card_feed(card, fraud, accounts, 20)


def prepare_card_history(spark, data_dir):
    from payrisk.plans.preparation import prepare_card_history as job

    t = Tables(spark, data_dir)
    return job(*_card(t), work_path(spark, "card-history"))


def conform_upi_feed(spark, data_dir):
    return feeds.conform_upi_feed(Tables(spark, data_dir).raw("upi_txns"))


def unify_feeds(spark, data_dir):
    from payrisk.plans.preparation import unify_feeds as job

    t = Tables(spark, data_dir)
    out = job(*_card(t), t.raw("upi_txns"), work_path(spark, "unified"))
    return out.select("transaction_id", "customer_id", "amount", "ts", "local_hour", "device_id", "location", "is_fraud", "source")


def top_fraud(spark, data_dir):
    return curate.top_fraud(Tables(spark, data_dir).raw("upi_txns"), 1)


def top_fraud_other_city(spark, data_dir):
    return curate.top_fraud_other_city(Tables(spark, data_dir).raw("upi_txns"))


def middle_legit_row(spark, data_dir):
    return curate.middle_legit_row(Tables(spark, data_dir).raw("upi_txns"))


def first_per_label(spark, data_dir):
    return curate.first_per_label(_card_history(Tables(spark, data_dir)))


def city_history(spark, data_dir):
    upi = Tables(spark, data_dir).raw("upi_txns")
    picks = curate.picked_cities(curate.top_fraud(upi, 1), curate.middle_legit_row(upi), curate.top_fraud_other_city(upi))
    return curate.city_history(upi, picks, 15).select("location", "position", "transaction_id", "amount", "ts", "is_fraud")


def rekey_by_city(spark, data_dir):
    upi = Tables(spark, data_dir).raw("upi_txns")
    return upi.select("Transaction_ID", "Transaction_City", feeds.rekey_by_city(F.col("Transaction_City")).alias("customer_id"))


def picked_customer_history(spark, data_dir):
    ch = _card_history(Tables(spark, data_dir))
    out = curate.picked_customer_history(ch, curate.first_per_label(ch))
    return out.select("transaction_id", "customer_id", "amount", "ts", "is_fraud", "source")


def curate_showcase_history(spark, data_dir):
    from payrisk.plans.preparation import curate_showcase_history as job

    t = Tables(spark, data_dir)
    out = job(t.raw("upi_txns"), *_card(t), work_path(spark, "curated"))
    return out.select("transaction_id", "customer_id", "amount", "ts", "local_hour", "location", "is_fraud", "source", "is_showcase")


def list_showcase(spark, data_dir):
    h = Tables(spark, data_dir).history(staged=False)
    return curate.list_showcase(h).select("transaction_id", "customer_id", "amount", "ts", "location", "is_fraud", "source")


# ---------------------------------------------------------------- reports


def dataset_summary(spark, data_dir):
    t = Tables(spark, data_dir)
    card, fraud, accounts = _card(t)
    labelled = feeds.label_fraud(card, fraud)
    stages = [
        reports.stage_counts("raw_card", card, None, "accountID", None),
        reports.stage_counts("fraud_list", fraud, None, None, None),
        reports.stage_counts("raw_accounts", accounts, None, "accountID", None),
        reports.stage_counts("labelled_card", labelled, "is_fraud", "accountID", None),
        reports.stage_counts("card_history", _card_history(t), "is_fraud", "customer_id", None),
        reports.stage_counts("raw_upi", t.raw("upi_txns"), "fraud", "Customer_ID", None),
        reports.stage_counts("curated", t.history(staged=False), "is_fraud", "customer_id", "is_showcase"),
    ]
    out = stages[0]
    for s in stages[1:]:
        out = out.unionByName(s)
    return out


def label_distribution(spark, data_dir):
    return reports.label_distribution(Tables(spark, data_dir).history(staged=False))


def customer_summary(spark, data_dir):
    return reports.customer_summary(_card_history(Tables(spark, data_dir)), 20)


def backtest_sample(spark, data_dir):
    s = reports.backtest_sample(Tables(spark, data_dir).history(staged=False), 3, 2)
    return s.select("is_fraud", "customer_id", *reports.SAMPLE_COLUMNS)


def backtest(spark, data_dir):
    t = Tables(spark, data_dir)
    h = t.history()
    sample = stage(reports.backtest_sample(h, 3, 2), "backtest-sample", spread=False)
    # A profile holds rows of its own customer only, so the others need no index.
    h = h.join(F.broadcast(sample.select("customer_id").distinct()), "customer_id", "left_semi").select(h.columns)
    hidden = sample.withColumns({"hidden_label": F.col("is_fraud"), "is_fraud": F.lit(None).cast("int")})
    decided = scoring.score(hidden, build_index(h, t.locations()))
    return reports.backtest_rollup(decided.select("action", F.col("hidden_label").alias("is_fraud")))


def evaluate_point_in_time(spark, data_dir):
    t = Tables(spark, data_dir)
    return evaluation.evaluate_point_in_time(t.history(), t.locations())


def feed_quality_report(spark, data_dir):
    t = Tables(spark, data_dir)
    return reports.feed_quality_report(t.raw("card_txns"), t.raw("upi_txns"), t.raw("txn_history"))


def spending_velocity(spark, data_dir):
    return velocity.spending_velocity(Tables(spark, data_dir).history())


def rolling_amount_average(spark, data_dir):
    return velocity.rolling_amount_average(Tables(spark, data_dir).history())


def merchant_statistics(spark, data_dir):
    return reports.merchant_statistics(Tables(spark, data_dir).history(staged=False))


def merchant_amount_quantiles(spark, data_dir):
    return reports.merchant_amount_quantiles(Tables(spark, data_dir).history(staged=False))


def approx_distinct_devices(spark, data_dir):
    return reports.approx_distinct_devices(Tables(spark, data_dir).history(staged=False))


def rolling_activity(spark, data_dir):
    store = work_path(spark, "daily-activity")
    activity.add_summaries(unify_feeds(spark, data_dir), store, "all")
    return activity.rolling_activity(spark, store)


def ip_correlation(spark, data_dir):
    return country_use.ip_correlation(Tables(spark, data_dir).history())


def chargeback_maturity(spark, data_dir):
    card, fraud, _ = _card(Tables(spark, data_dir))
    return monitoring.chargeback_maturity(card, fraud)


def fraud_losses(spark, data_dir):
    return losses.fraud_losses(Tables(spark, data_dir).history(staged=False))


def card_testing(spark, data_dir):
    card, fraud, _ = _card(Tables(spark, data_dir))
    return patterns.card_testing(feeds.label_fraud(card, fraud))


def shared_device_use(spark, data_dir):
    t = Tables(spark, data_dir)
    columns = ("customer_id", "device_id", "ts")
    requests = stage(validate_any_route(t.raw("check_requests")).where("valid").select(*columns), "valid-requests")
    return patterns.shared_device_use(t.history(staged=False).select(*columns).unionByName(requests))


def linked_customers(spark, data_dir):
    return links.linked_customers(Tables(spark, data_dir).history())


def device_reputation(spark, data_dir):
    return stores.write_device_reputation(
        reports.device_reputation(Tables(spark, data_dir).history()), work_path(spark, "device-reputation")
    )
