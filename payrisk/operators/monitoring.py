"""Reports that watch labels and models: late chargebacks, what the models return, and the reviews that they save."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from payrisk.config import DEFAULT_CONFIG, DIMENSIONS, Bands
from payrisk.functions.columns import strip_ws
from payrisk.operators.decision import label
from payrisk.operators.feeds import valid_date
from payrisk.operators.overlay import parse_verdict

LEVELS = ("low", "medium", "high")


def _month(date: str) -> Column:
    """First day of the month of a yyyyMMdd number; null if there is no such date."""
    return F.trunc(valid_date(F.col(date)), "month")


def chargeback_maturity(card: DataFrame, fraud: DataFrame, months: int = 6) -> DataFrame:
    """Per month of card transactions and `months_later`: how many of its frauds were charged back by then.

    An id counts once, in the month of its earliest date; its chargeback is the earliest one listed. Later months
    than that of the last chargeback are left out, as nothing is known of them yet. Both tables are summed by id before they
    are joined, so ids that are repeated often don't matter.
    """
    sales = card.groupBy("transactionID").agg(F.min(_month("transactionDate")).alias("month")).where(F.col("month").isNotNull())
    charged = fraud.groupBy("transactionID").agg(F.min(_month("chargebackDate")).alias("charged"), F.lit(True).alias("fraud"))
    delay = F.months_between("charged", "month")
    known = F.array(*(F.count_if(delay <= k) for k in range(months + 1)))
    totals = sales.join(charged, "transactionID", "left").groupBy("month").agg(F.count(F.lit(1)).alias("transactions"), F.count_if("fraud").alias("frauds"), known.alias("by_month"))
    latest = fraud.agg(F.max(_month("chargebackDate"))).scalar()
    return (
        totals.select("month", "transactions", "frauds", F.posexplode("by_month").alias("months_later", "known"))
        .where(F.add_months("month", F.col("months_later")) <= latest)
        .select("month", "months_later", "transactions", "frauds", "known", (F.col("known") / F.when(F.col("frauds") > 0, F.col("frauds"))).alias("known_share"))
    )


def _week(time: str) -> Column:
    return F.to_date(F.date_trunc("week", time)).alias("week_start")


def model_output_report(assessments: DataFrame, replies: DataFrame, bands: Bands = DEFAULT_CONFIG.bands) -> DataFrame:
    """Per week and dimension: what the models returned, what of it can't be used, and the drift from the week before.

    Verdict replies are the dimension `verdict`. Drift is half the sum of the changes in the shares of low, medium
    and high: 0 for the same mixture, 1 for one that has nothing in common. It is null beside a week without usable outputs.
    """
    risks = assessments.withColumn("dimension", F.lower(strip_ws("dimension"))).where(F.col("dimension").isin(*DIMENSIONS))
    risks = risks.select(_week("assessed_at"), "dimension", F.when(F.col("risk").between(0, 1), F.lower(label(F.col("risk"), bands))).alias("level"))
    decision = parse_verdict(F.col("reply"))["decision"]
    level = F.when(decision == "LOW_RISK", "low").when(decision == "MID_RISK", "medium").when(decision == "HIGH_RISK", "high")
    outputs = risks.unionByName(replies.select(_week("replied_at"), F.lit("verdict").alias("dimension"), level.alias("level")))
    weeks = outputs.groupBy("week_start", "dimension").agg(
        F.count(F.lit(1)).alias("outputs"), F.count_if(F.col("level").isNull()).alias("unusable"), *(F.count_if(F.col("level") == name).alias(name) for name in LEVELS)
    )
    usable = F.col("outputs") - F.col("unusable")
    shares = F.when(usable > 0, F.array(*(F.col(name) / usable for name in LEVELS)))
    before = Window.partitionBy("dimension").orderBy("week_start")
    last = F.when(F.lag("week_start").over(before) == F.date_sub("week_start", 7), F.lag("shares").over(before))
    changes = F.zip_with("shares", "last", lambda a, b: F.abs(a - b))
    return weeks.withColumn("shares", shares).withColumn("last", last).select(
        "week_start", "dimension", "outputs", "unusable", *LEVELS, (F.aggregate(changes, F.lit(0.0), lambda s, c: s + c) / 2).alias("drift")
    )


def review_reduction_report(decided: DataFrame, target: float = 0.25) -> DataFrame:
    """Per week: manual reviews with the outside models against those of the rules alone, and blocks that the models lifted.

    `decided` has received_at, rule_action, action and status. Any status of REVIEW is a manual review, also one from an
    action that nobody knows.
    """
    weeks = decided.groupBy(_week("received_at")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("rule_action") == "REVIEW").alias("rule_reviews"), F.count_if(F.col("status") == "REVIEW").alias("reviews"),
        F.count_if((F.col("rule_action") == "BLOCK") & (F.col("action") == "ALLOW")).alias("released"),
    )
    reduction = 1 - F.col("reviews") / F.when(F.col("rule_reviews") > 0, F.col("rule_reviews"))
    return weeks.withColumn("reduction", reduction).select(
        "week_start", "requests", "rule_reviews", "reviews", "reduction", F.coalesce(F.col("reduction") >= target, F.lit(False)).alias("meets_target"), "released"
    )
