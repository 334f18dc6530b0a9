"""Showcase curation: pick a handful of telling transactions and gather their background.

Picks are top-1 / positional selections; each is a distributed top-n (a sort
with a limit, which Spark runs as per-partition top-n and a merge) or a count
followed by a bounded window over one id range, never a full collect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrisk.operators.skew import stage
from payrisk.operators.feeds import CARD_SOURCE, conform_upi_feed, rekey_by_city

PICK_COLUMNS = ("Transaction_ID", "Customer_ID", "amount", "Transaction_City")


def top_fraud(upi: DataFrame, k: int = 1) -> DataFrame:
    """The k largest fraudulent amounts; ties to the smaller id; rank 1 is the largest."""
    top = (
        upi.where((F.col("fraud") == 1) & F.col("amount").isNotNull())
        .orderBy(F.col("amount").desc(), F.col("Transaction_ID").asc())
        .limit(k)
        .select(*PICK_COLUMNS)
    )
    w = Window.orderBy(F.col("amount").desc(), F.col("Transaction_ID").asc())
    # At most k rows remain, so this global window is bounded by k.
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *PICK_COLUMNS)


def top_fraud_other_city(upi: DataFrame) -> DataFrame:
    """The largest fraud whose city differs (exactly, nulls counted as different) from the top fraud's."""
    frauds = upi.where((F.col("fraud") == 1) & F.col("amount").isNotNull())
    top_city = top_fraud(upi, 1).select("Transaction_City").scalar()
    other = frauds.where(~F.col("Transaction_City").eqNullSafe(top_city))
    return other.orderBy(F.col("amount").desc(), F.col("Transaction_ID").asc()).limit(1).select(*PICK_COLUMNS)


def middle_legit_row(upi: DataFrame, rows_per_range: int = 100_000) -> DataFrame:
    """The legitimate row at zero-based position floor(n / 2) in ascending Transaction_ID order.

    Rows are dealt into id ranges of about `rows_per_range` and stored with their range, so
    that counting and numbering see the same ranges. The range holding the position is found
    from the running counts, and only that one is numbered.
    """
    legit = upi.where(F.col("fraud") == 0).select(*PICK_COLUMNS)
    ranges = max(1, -(-legit.count() // rows_per_range))
    ranged = legit.repartitionByRange(ranges, "Transaction_ID").withColumn("_b", F.spark_partition_id())
    ranged = stage(ranged, "rows-by-range", spread=False)
    counts = ranged.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"), F.min("Transaction_ID").alias("_lo"))
    w = Window.orderBy("_lo").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range, so this global window is small.
    counts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    middle = F.floor(counts.agg(F.sum("_n")).scalar() / 2)
    target = counts.where((middle >= F.col("_before")) & (middle < F.col("_before") + F.col("_n"))).select(
        "_b", (middle - F.col("_before")).alias("_pos")
    )
    inside = ranged.join(F.broadcast(target), "_b")
    wr = Window.partitionBy("_b").orderBy("Transaction_ID", "Customer_ID", "amount", "Transaction_City")
    return (
        inside.withColumn("_rn", F.row_number().over(wr) - 1)
        .where(F.col("_rn") == F.col("_pos"))
        .select(*PICK_COLUMNS)
    )


def first_per_label(card_history: DataFrame) -> DataFrame:
    """First fraudulent and first legitimate row by customer, time (nulls last), id."""
    order = F.struct(
        F.col("customer_id"), F.col("ts").isNull(), F.col("ts"), F.col("transaction_id")
    )
    return (
        card_history.where(F.col("is_fraud").isNotNull())
        .groupBy("is_fraud")
        .agg(F.min_by(F.struct("transaction_id", "customer_id", "amount", "ts"), order).alias("r"))
        .select("is_fraud", "r.transaction_id", "r.customer_id", "r.amount", "r.ts")
    )


def picked_cities(*picks: DataFrame) -> DataFrame:
    cities = None
    for p in picks:
        c = p.select(F.col("Transaction_City").alias("city"))
        cities = c if cities is None else cities.unionByName(c)
    return cities.where(F.col("city").isNotNull()).distinct()


def city_history(upi: DataFrame, cities: DataFrame, n: int = 15) -> DataFrame:
    """The first n UPI rows (ascending id) of each picked city, conformed, with position 1..n.

    `cities` holds at most a handful of picked names and is broadcast; Spark plans the
    row_number filter as a per-partition group limit before the shuffle.
    """
    rows = upi.join(F.broadcast(cities.withColumnRenamed("city", "Transaction_City")), "Transaction_City", "left_semi")
    w = Window.partitionBy("Transaction_City").orderBy("Transaction_ID")
    ranked = rows.withColumn("position", F.row_number().over(w).cast("int")).where(F.col("position") <= n)
    return conform_upi_feed(ranked, keep=("position",))


def picked_customer_history(card_history: DataFrame, picks: DataFrame) -> DataFrame:
    """Every prepared card row of the picked customers, tagged with the card source."""
    customers = picks.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return card_history.join(F.broadcast(customers), "customer_id", "left_semi").withColumn("source", F.lit(CARD_SOURCE))


def build_curated(upi: DataFrame, card_history: DataFrame, n_city: int = 15) -> DataFrame:
    """City background of the UPI picks (rekeyed), the UPI picks not already there, and the card
    picks' customer histories; is_showcase marks the five picked ids."""
    t1 = top_fraud(upi, 1).drop("rank")
    mid = middle_legit_row(upi)
    other = top_fraud_other_city(upi)
    upi_picks = t1.unionByName(mid).unionByName(other)
    cities = picked_cities(t1, mid, other)

    bg = city_history(upi, cities, n_city).drop("position").withColumn("customer_id", rekey_by_city(F.col("location")))

    pick_ids = upi_picks.select("Transaction_ID").distinct()
    pick_rows = upi.join(F.broadcast(pick_ids), "Transaction_ID", "left_semi")
    pick_rows = conform_upi_feed(pick_rows).withColumn("customer_id", rekey_by_city(F.col("location")))
    extra = pick_rows.join(F.broadcast(bg.select("transaction_id").distinct()), "transaction_id", "left_anti")

    card_picks = first_per_label(card_history)
    card_rows = picked_customer_history(card_history, card_picks)

    curated = bg.unionByName(extra).unionByName(card_rows)
    showcase = (
        upi_picks.select(F.col("Transaction_ID").alias("transaction_id"))
        .unionByName(card_picks.select("transaction_id"))
        .distinct()
        .withColumn("is_showcase", F.lit(True))
    )
    return curated.join(F.broadcast(showcase), "transaction_id", "left").withColumn(
        "is_showcase", F.coalesce(F.col("is_showcase"), F.lit(False))
    )


def list_showcase(history: DataFrame) -> DataFrame:
    """Rows flagged as showcase, without the flag; every row when the flag column is absent."""
    if "is_showcase" not in history.columns:
        return history
    return history.where(F.col("is_showcase")).drop("is_showcase")
