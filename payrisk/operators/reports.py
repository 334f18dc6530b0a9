"""Reports over prepared and scored tables: counts per stage, label mixes, samples,
feed quality, merchant statistics, device reputation, score drift and band tuning.
All of them are partial aggregations followed by small joins or top-n selections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.config import DIMENSIONS
from payrisk.functions.columns import HISTORY_TS_PATTERN, NUMBER_PATTERN, present_text, strip_ws
from payrisk.operators.feeds import assemble_event_time, upi_event_time
from payrisk.operators.skew import stage

SAMPLE_COLUMNS = (
    "transaction_id", "amount", "ts", "local_hour", "device_id", "location", "cvv_result", "account_age",
)


def stage_counts(name: str, df: DataFrame, fraud: str | None, account: str | None, showcase: str | None) -> DataFrame:
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        (F.sum(F.col(fraud)).cast("long") if fraud else F.lit(None).cast("long")).alias("frauds"),
        (F.countDistinct(F.col(account)) if account else F.lit(None).cast("long")).alias("accounts"),
        (F.count(F.when(F.col(showcase), 1)) if showcase else F.lit(None).cast("long")).alias("showcase"),
    ]
    return df.agg(*aggs).select(F.lit(name).alias("stage"), "rows", "frauds", "accounts", "showcase")


def label_distribution(history: DataFrame) -> DataFrame:
    return (
        history.where(F.col("is_fraud").isNotNull())
        .groupBy("is_fraud")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.col("rows").desc(), F.col("is_fraud").asc())
    )


def customer_summary(card_history: DataFrame, n: int = 20) -> DataFrame:
    return (
        card_history.groupBy("customer_id")
        .agg(F.count("transaction_id").alias("txns"), F.sum("is_fraud").cast("long").alias("frauds"))
        .orderBy(F.col("customer_id").asc_nulls_first())
        .limit(n)
    )


def backtest_sample(history: DataFrame, frauds: int = 3, legits: int = 2) -> DataFrame:
    """Per (is_fraud, customer_id): the first non-null value of each column (ts order, nulls last,
    then id, then the other columns); the first customers by key of each label."""
    rows = history.where(F.col("is_fraud").isNotNull() & F.col("customer_id").isNotNull())
    # The customers are chosen first, so that only their rows are put in order.
    keys = rows.select("is_fraud", "customer_id").distinct()
    first = [keys.where(F.col("is_fraud") == label).orderBy("customer_id").limit(n) for label, n in ((1, frauds), (0, legits))]
    rows = rows.join(F.broadcast(first[0].unionByName(first[1])), ["is_fraud", "customer_id"], "left_semi")
    others = [c for c in rows.columns if c not in ("is_fraud", "customer_id", "ts", "transaction_id")]
    order = F.struct(F.col("ts").isNull(), F.col("ts"), F.col("transaction_id"), *[F.col(c) for c in others])
    value_cols = [c for c in rows.columns if c not in ("is_fraud", "customer_id")]
    return rows.groupBy("is_fraud", "customer_id").agg(
        *[F.min_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c) for c in value_cols]
    )


def ratio(a: str, b: str) -> Column:
    """a / b, null when b is 0."""
    return F.when(F.col(b) > 0, F.col(a) / F.col(b))


def backtest_rollup(decided: DataFrame) -> DataFrame:
    """Precision, recall and review rate of decisions against the hidden labels."""
    block = F.col("action") == "BLOCK"
    fraud = F.col("is_fraud") == 1
    agg = decided.agg(
        F.count(F.lit(1)).alias("sampled"),
        F.count_if(fraud).alias("frauds"),
        F.count_if(block).alias("flagged"),
        F.count_if(F.col("action") == "REVIEW").alias("reviewed"),
        F.count_if(block & fraud).alias("true_blocks"),
    )
    return agg.select(
        "sampled", "frauds", "flagged", "reviewed", "true_blocks",
        ratio("true_blocks", "flagged").alias("precision"),
        ratio("true_blocks", "frauds").alias("recall"),
        ratio("reviewed", "sampled").alias("review_rate"),
    )


# ---------------------------------------------------------------- feed quality


def _quality(feed: str, df: DataFrame, bad: dict[str, Column]) -> DataFrame:
    """One row per column: rows, nulls, bad (values the conforming step turns into null), repeated."""
    first = df.columns[0]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in df.columns:
        aggs.append(F.count_if(F.col(f"`{c}`").isNull()).alias(f"n_{c}"))
        aggs.append((F.count_if(bad[c]) if c in bad else F.lit(0).cast("long")).alias(f"b_{c}"))
    totals = df.agg(*aggs)
    repeated = (
        df.groupBy(first).agg(F.count(F.lit(1)).alias("_k"))
        .agg(F.coalesce(F.sum(F.when(F.col("_k") > 1, F.col("_k"))), F.lit(0)).cast("long").alias("_rep"))
    )
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("column"), F.col(f"n_{c}").alias("nulls"), F.col(f"b_{c}").alias("bad"))
            for c in df.columns
        ]
    )
    rep = repeated.select("_rep").scalar()
    return totals.select(
        F.lit(feed).alias("feed"), F.col("_rows").alias("rows"), F.inline(entries)
    ).select("feed", "column", "rows", F.col("nulls").cast("long"), F.col("bad").cast("long"), rep.cast("long").alias("repeated"))


def feed_quality_report(card: DataFrame, upi: DataFrame, history_text: DataFrame) -> DataFrame:
    card_bad = F.col("transactionDate").isNotNull() & F.col("transactionTime").isNotNull() & assemble_event_time(
        F.col("transactionDate"), F.col("transactionTime")
    ).isNull()
    upi_bad = F.col("Date").isNotNull() & F.col("Time").isNotNull() & upi_event_time(F.col("Date"), F.col("Time")).isNull()

    def number_bad(c: str) -> Column:
        s = strip_ws(F.col(c))
        return F.col(c).isNotNull() & ~(s.rlike(NUMBER_PATTERN) & s.try_cast("double").isNotNull())

    def int_bad(c: str) -> Column:
        s = strip_ws(F.col(c))
        return F.col(c).isNotNull() & (~s.rlike(NUMBER_PATTERN) | s.try_cast("double").try_cast("int").isNull())

    def bool_bad(c: str) -> Column:
        return F.col(c).isNotNull() & ~F.lower(strip_ws(F.col(c))).isin("true", "false")

    hist_bad = {
        "amount": number_bad("amount"),
        "timestamp": F.col("timestamp").isNotNull()
        & (~F.col("timestamp").rlike(HISTORY_TS_PATTERN) | F.regexp_replace("timestamp", "T", " ").try_cast("timestamp_ntz").isNull()),
    }
    for c in ("localHour", "digitalItemCount", "physicalItemCount", "accountAge", "recentRejects", "isFraud"):
        hist_bad[c] = int_bad(c)
    for c in ("isProxyIP", "isRegistered", "isShowcase"):
        hist_bad[c] = bool_bad(c)
    return (
        _quality("card_txns", card, {"transactionDate": card_bad, "transactionTime": card_bad})
        .unionByName(_quality("upi_txns", upi, {"Date": upi_bad, "Time": upi_bad}))
        .unionByName(_quality("txn_history", history_text, hist_bad))
    )


# ---------------------------------------------------------------- merchants and devices


def merchant_statistics(history: DataFrame) -> DataFrame:
    return history.groupBy("merchant").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("is_fraud"), F.lit(0)).cast("long").alias("frauds"),
        F.when(F.count("is_fraud") > 0, F.sum("is_fraud") / F.count("is_fraud")).alias("fraud_rate"),
        F.avg("amount").alias("mean_amount"),
        F.stddev_samp("amount").alias("sd_amount"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
    )


def merchant_amount_quantiles(history: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Approximate median and 95th percentile per merchant (rank error at most n / accuracy)."""
    q = F.percentile_approx("amount", [0.5, 0.95], accuracy)
    return (
        history.where(F.col("amount").isNotNull())
        .groupBy("merchant")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select("merchant", "rows", F.col("_q")[0].alias("median"), F.col("_q")[1].alias("p95"))
    )


def approx_distinct_devices(history: DataFrame) -> DataFrame:
    """Rows and distinct devices per customer.

    Repeats are folded per (customer, device) first, which spreads a busy customer over all
    tasks and needs no sketch per customer; the count is exact.
    """
    pairs = history.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "device_id").agg(F.count(F.lit(1)).alias("rows"))
    return pairs.groupBy("customer_id").agg(F.sum("rows").alias("rows"), F.count("device_id").alias("devices"))


def device_reputation(history: DataFrame) -> DataFrame:
    """Per (customer, present device): use counts, frauds, first and last seen, customers sharing it."""
    rows = history.where(F.col("customer_id").isNotNull() & present_text("device_id").isNotNull())
    per_pair = rows.groupBy("customer_id", "device_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("is_fraud"), F.lit(0)).cast("long").alias("frauds"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )
    sharing = per_pair.groupBy("device_id").agg(F.count(F.lit(1)).alias("device_customers"))
    return per_pair.join(sharing, "device_id").select(
        "customer_id", "device_id", "rows", "frauds", "first_seen", "last_seen", "device_customers"
    )


# ---------------------------------------------------------------- score monitoring


def score_drift(scored: DataFrame) -> DataFrame:
    """Weekly histogram of risk scores in ten bins (the outer ones open) and its total-variation change from the previous week."""
    rows = scored.where(F.col("ts").isNotNull()).select(
        F.to_date(F.date_trunc("week", F.col("ts"))).alias("week_start"),
        F.greatest(F.lit(0), F.least(F.lit(9), F.floor(F.col("risk_score") / 10))).cast("int").alias("bin"),
    )
    # Written once, so that the rows are scored once, however often the counts are read below.
    counts = stage(rows.groupBy("week_start", "bin").agg(F.count(F.lit(1)).alias("rows")), "weekly-scores", spread=False)
    weeks = counts.groupBy("week_start").agg(F.sum("rows").alias("week_rows"))
    grid = weeks.select("week_start", "week_rows", F.explode(F.sequence(F.lit(0), F.lit(9))).alias("bin"))
    hist = grid.join(counts, ["week_start", "bin"], "left").select(
        "week_start", "bin", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        (F.coalesce(F.col("rows"), F.lit(0)) / F.col("week_rows")).alias("share"),
    )
    prev = hist.select(
        F.date_add("week_start", 7).alias("week_start"), "bin", F.col("share").alias("prev_share")
    )
    drift = (
        hist.join(prev, ["week_start", "bin"], "left")
        .groupBy("week_start")
        .agg(
            F.when(F.count("prev_share") > 0, F.sum(F.abs(F.col("share") - F.coalesce(F.col("prev_share"), F.lit(0.0)))) / 2).alias("drift")
        )
    )
    return hist.join(drift, "week_start").select("week_start", "bin", "rows", "share", "drift")


def _grid(lo: float, hi: float, step: float) -> list[float]:
    n = int(round((hi - lo) / step))
    return [round(lo + i * step, 2) for i in range(n + 1)]


def tune_decision_bands(scored: DataFrame, precision_target: float = 0.85) -> DataFrame:
    """The (low, high) label bands with the best block recall at the precision target.

    A row blocks when its largest dimension risk reaches `high` and reviews when it reaches
    `low` (the label rule), so every row is summarised by its largest risk; rows are counted
    per threshold bucket once, and the 49 candidates are scored from those counts.
    """
    lows = _grid(0.20, 0.50, 0.05)
    highs = _grid(0.50, 0.80, 0.05)
    points = sorted(set(lows) | set(highs))
    top = F.greatest(*[F.col(f"{d}_risk") for d in DIMENSIONS])
    bucket = sum((F.when(top >= F.lit(p), 1).otherwise(0) for p in points), F.lit(0))
    rows = scored.where(F.col("is_fraud").isNotNull()).select(bucket.alias("b"), (F.col("is_fraud") == 1).alias("f"))
    counts = rows.groupBy("b").agg(F.count(F.lit(1)).alias("n"), F.count_if("f").alias("nf"))
    cands = [(lo, hi) for lo in lows for hi in highs if lo < hi]
    entries = F.array(
        *[F.struct(F.lit(lo).alias("low"), F.lit(hi).alias("high"), F.lit(points.index(lo) + 1).alias("bl"), F.lit(points.index(hi) + 1).alias("bh")) for lo, hi in cands]
    )
    per = counts.select("b", "n", "nf", F.inline(entries)).groupBy("low", "high").agg(
        F.sum("n").alias("rows"),
        F.sum("nf").alias("frauds"),
        F.sum(F.when(F.col("b") >= F.col("bh"), F.col("n")).otherwise(0)).alias("blocked"),
        F.sum(F.when(F.col("b") >= F.col("bh"), F.col("nf")).otherwise(0)).alias("blocked_frauds"),
        F.sum(F.when((F.col("b") >= F.col("bl")) & (F.col("b") < F.col("bh")), F.col("n")).otherwise(0)).alias("reviewed"),
    )
    scoredc = per.select(
        "low", "high",
        F.when(F.col("blocked") > 0, F.col("blocked_frauds") / F.col("blocked")).alias("precision"),
        F.when(F.col("frauds") > 0, F.col("blocked_frauds") / F.col("frauds")).alias("recall"),
        (F.col("reviewed") / F.col("rows")).alias("review_rate"),
    ).where(F.col("precision") >= precision_target)
    return scoredc.orderBy(
        F.col("recall").desc_nulls_last(), F.col("precision").desc(), F.col("review_rate").asc(), F.col("low").asc(), F.col("high").asc()
    ).limit(1)
