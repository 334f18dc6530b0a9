"""Fraud patterns over time: card testing, and devices that several customers use at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions.columns import present_text, strip_ws
from payrisk.operators.as_of import latest_fact
from payrisk.operators.feeds import assemble_event_time

_DAY_US = 86_400_000_000


def _micros(ts: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(ts))


def card_testing(labelled: DataFrame, small: float = 10.0, large: float = 200.0, least_tests: int = 3, hours: int = 24) -> DataFrame:
    """Large payments that follow several small ones on the same account.

    `labelled` is the card feed with is_fraud. Every small payment (above 0, below `small`) tests for the next
    large one (from `large`) if that comes within `hours`; at the very time of a large one it tests for
    none. A large payment with `least_tests` tests or more comes out with their number and the first of their
    times; large ones of the same time share their tests. Rows alike in every column count once, and
    rows without a time or a finite amount not at all.
    """
    rows = labelled.distinct().select(
        F.col("transactionID").alias("transaction_id"), F.col("accountID").alias("account_id"),
        assemble_event_time(F.col("transactionDate"), F.col("transactionTime")).alias("ts"), F.col("transactionAmountUSD").alias("amount"), "is_fraud",
    ).withColumn("at", _micros("ts")).where(F.col("at").isNotNull() & (F.abs("amount") < float("inf")))
    bought = rows.where(F.col("amount") >= large)
    tests = rows.where((F.col("amount") > 0) & (F.col("amount") < small)).select("transaction_id", "account_id", "ts", "at")
    followed = latest_fact(tests, bought.select("account_id", "at").distinct(), -F.col("at"), -F.col("at"), "account_id", _DAY_US)
    wait = F.col("fact.at") - F.col("at")
    found = (
        followed.where((wait > 0) & (wait <= hours * 3_600_000_000))
        .groupBy("account_id", F.col("fact.at").alias("at"), "transaction_id").agg(F.min("ts").alias("ts"))
        .groupBy("account_id", "at").agg(F.count(F.lit(1)).alias("tests"), F.min("ts").alias("first_test")).where(F.col("tests") >= least_tests)
    )
    return bought.join(found, ["account_id", "at"]).select("transaction_id", "account_id", "ts", "amount", "tests", "first_test", "is_fraud")


def shared_device_use(uses: DataFrame, gap_days: int = 7, unknown_customers: tuple[str, ...] = ("CUST01",), span_days: int = 30) -> DataFrame:
    """(device_id, customers, most_at_once, peak_start) of every device with two customers or more.

    `uses` has customer_id, device_id and ts. A customer's uses of a device at most `gap_days` apart form a spell.
    `most_at_once` is the greatest number of customers with a spell at one instant, and `peak_start` the first
    such instant. Uses without a time, a device or a known customer are left out; repeats change nothing.
    A device's timeline is swept in stretches of `span_days`, each with the spells still open from before.
    """
    uses = uses.withColumn("device", present_text("device_id")).where(
        F.col("device").isNotNull() & F.col("ts").isNotNull() & (strip_ws("customer_id") != "") & ~F.col("customer_id").isin(*unknown_customers)
    ).select("device", "customer_id", _micros("ts").alias("at")).distinct()
    own = Window.partitionBy("device", "customer_id").orderBy("at")
    begins = F.coalesce(F.col("at") - F.lag("at").over(own) > gap_days * _DAY_US, F.lit(True))
    spells = (
        uses.withColumn("begins", begins.cast("int")).withColumn("spell", F.sum("begins").over(own.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("device", "customer_id", "spell").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    )
    # A spell counts from its first instant until just after its last.
    turns = F.array(F.struct(F.col("first").alias("at"), F.lit(1).alias("change")), F.struct((F.col("last") + 1).alias("at"), F.lit(-1).alias("change")))
    changes = spells.select("device", F.inline(turns)).groupBy("device", "at").agg(F.sum("change").alias("change"))
    changes = changes.withColumn("span", F.floor(F.col("at") / (span_days * _DAY_US)))
    earlier = Window.partitionBy("device").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    open_before = changes.groupBy("device", "span").agg(F.sum("change").alias("change")).select(
        "device", "span", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before")
    )
    within = F.sum("change").over(Window.partitionBy("device", "span").orderBy("at"))
    swept = changes.withColumn("within", within).join(open_before, ["device", "span"]).select("device", "at", (F.col("within") + F.col("before")).alias("open"))
    peaks = swept.groupBy("device").agg(F.max(F.struct("open", (-F.col("at")).alias("back"))).alias("peak"))
    customers = spells.groupBy("device", "customer_id").agg(F.lit(1).alias("one")).groupBy("device").agg(F.count("one").alias("customers")).where("customers > 1")
    start = F.timestamp_add("MICROSECOND", -F.col("peak.back"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return customers.join(peaks, "device").select(F.col("device").alias("device_id"), "customers", F.col("peak.open").alias("most_at_once"), start.alias("peak_start"))
