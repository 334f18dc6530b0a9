"""Distinct devices, device types and browsers of a customer's other transactions, in order of first use.

For each (customer, kind, value) the first appearance (ts ascending, nulls last, then id) and
the first appearance among rows of any other id are found.  A scored row reads the first
appearance unless it belongs to its own id, in which case the second one.

Rows are dealt by customer once, and everything is read from windows inside that deal.  Device
types and browsers are small vocabularies and are listed per customer.  Device ids are not: of
the devices that one id used first, only the earliest `shown` can be among the first `shown`
of another id, so twice that many per customer leave enough when a row's own id is removed.
Devices that came with the row's own id are listed per id, by their second appearance.

Customers too large for one task are profiled by aggregation and joins instead.  There the earliest
(shown + g) device ids are kept, where g is the largest number of distinct devices in any one id
group; they are ranked per hash bucket first, so very many devices are ranked in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.config import SkewParams
from payrisk.operators import own_history
from payrisk.operators.skew import hot_customers

KINDS = {"D": "device_id", "T": "device_type", "B": "browser_type"}


def _order() -> Column:
    return F.struct(F.col("ts").isNull().alias("late"), F.col("ts").alias("ts"), F.col("transaction_id").alias("id"))


def _appearances(rows: DataFrame) -> DataFrame:
    order = _order()
    entries = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(c).alias("value")) for k, c in KINDS.items()])
    long = rows.select("customer_id", "transaction_id", order.alias("o"), F.inline(entries)).where(F.col("value").isNotNull())
    first = long.groupBy("customer_id", "kind", "value").agg(F.min("o").alias("first"))
    second = (
        long.join(first, ["customer_id", "kind", "value"])
        .where(F.col("o.id") != F.col("first.id"))
        .groupBy("customer_id", "kind", "value")
        .agg(F.min("o").alias("second"))
    )
    return first.join(second, ["customer_id", "kind", "value"], "left"), long


def _by_first(values: Column, kind: str) -> Column:
    """The values of one kind in order of first appearance."""
    picked = F.filter(values, lambda x: x["kind"] == kind)
    return F.array_sort(F.transform(picked, lambda x: F.struct(x["first"].alias("first"), x["value"].alias("value"), x["second"].alias("second"))))


def device_profile(history: DataFrame, shown: int = 10) -> DataFrame:
    """transaction_id, history_rows, device_ids (the first `shown`), device_types and browsers, for every row of `history`."""
    rows = history.select("customer_id", "transaction_id", "ts", *KINDS.values())
    known = rows.where(F.col("customer_id").isNotNull())
    counts = known.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows"))
    large = hot_customers(counts, SkewParams(rows_per_split=own_history.MOST_ROWS_OF_CUSTOMER)).select("customer_id")
    parts = own_history.parts_by_customer(history.sparkSession, history.count())
    found = _within_customers(known.join(large, "customer_id", "left_anti").repartition(parts, "customer_id"), shown)
    none = F.array().cast("array<string>")
    strangers = rows.where(F.col("customer_id").isNull()).select(
        "transaction_id", F.lit(0).cast("long").alias("history_rows"), none.alias("device_ids"), none.alias("device_types"), none.alias("browsers")
    )
    found = found.unionByName(strangers)
    return found if large.isEmpty() else found.unionByName(_through_joins(known.join(large, "customer_id", "left_semi"), shown))


def _within_customers(rows: DataFrame, shown: int) -> DataFrame:
    """The profiles of rows that are dealt by customer, without dealing them out again."""
    rows = rows.withColumn("o", _order())
    for kind, column in KINDS.items():
        same = Window.partitionBy("customer_id", column)
        rows = rows.withColumn(f"first_{kind}", F.min("o").over(same))
        rows = rows.withColumn(f"second_{kind}", F.min(F.when(F.col("o.id") != F.col(f"first_{kind}.id"), F.col("o"))).over(same))
        entry = F.struct(F.lit(kind).alias("kind"), F.col(column).alias("value"), F.col(f"first_{kind}").alias("first"), F.col(f"second_{kind}").alias("second"))
        rows = rows.withColumn(f"new_{kind}", F.when(F.col(column).isNotNull() & (F.col("o") == F.col(f"first_{kind}")), entry))

    customer, own = Window.partitionBy("customer_id"), Window.partitionBy("customer_id", "transaction_id")
    used, again = F.struct("new_D.first", "new_D.value"), F.struct("new_D.second", "new_D.value")
    rows = rows.withColumn("_early", F.when(F.col("new_D").isNotNull(), used)).withColumn("_again", F.when(F.col("new_D.second").isNotNull(), again))
    rows = rows.withColumn("_of_id", F.dense_rank().over(own.orderBy(F.asc_nulls_last("_early"))))
    rows = rows.withColumn("_early", F.when(F.col("_of_id") <= shown, F.col("_early")))
    rows = rows.withColumns({
        "_place": F.dense_rank().over(customer.orderBy(F.asc_nulls_last("_early"))),
        "_place_again": F.dense_rank().over(own.orderBy(F.asc_nulls_last("_again"))),
    })
    rows = rows.withColumns({
        "_k": F.count(F.lit(1)).over(own), "_mine": F.collect_set(F.when(F.col("_place_again") <= shown, F.col("_again"))).over(own),
        "_c": F.count(F.lit(1)).over(customer), "_D": F.collect_set(F.when(F.col("_place") <= 2 * shown, F.col("_early"))).over(customer),
        **{f"_{k}": F.collect_set(f"new_{k}").over(customer) for k in "TB"},
    })

    def in_order(appearances: Column) -> Column:
        return F.transform(F.array_sort(appearances), lambda x: x["value"])

    def appearance(at: Column, x: Column) -> Column:
        return F.struct(at.alias("at"), x["value"].alias("value"))

    def ordered(kind: str) -> Column:
        mine = F.col("transaction_id")
        seen = F.transform(f"_{kind}", lambda x: appearance(F.when(x["first"]["id"] != mine, x["first"]).otherwise(x["second"]), x))
        return in_order(F.filter(seen, lambda x: x["at"].isNotNull()))

    others = F.transform(F.filter("_D", lambda x: x["first"]["id"] != F.col("transaction_id")), lambda x: appearance(x["first"], x))
    devices = F.concat(others, F.transform("_mine", lambda x: appearance(x["second"], x)))
    return rows.select(
        "transaction_id", (F.col("_c") - F.col("_k")).alias("history_rows"), F.slice(in_order(devices), 1, shown).alias("device_ids"),
        ordered("T").alias("device_types"), ordered("B").alias("browsers"),
    )


def _through_joins(keyed: DataFrame, shown: int, buckets: int = 16) -> DataFrame:
    """The same for customers of any size; their rows are dealt out several times."""
    apps, long = _appearances(keyed)
    spread_ids = long.where(F.col("kind") == "D").groupBy("customer_id", "transaction_id").agg(
        F.countDistinct("value").alias("g")
    )
    keep = F.lit(shown) + F.coalesce(spread_ids.agg(F.max("g")).scalar(), F.lit(0))
    devices = apps.where(F.col("kind") == "D").withColumn("_b", F.pmod(F.xxhash64("value"), F.lit(buckets)))
    ranked = devices.withColumn(
        "_r", F.row_number().over(Window.partitionBy("customer_id", "_b").orderBy("first"))
    ).where(F.col("_r") <= keep)
    entry = F.struct("kind", "value", "first", "second")
    per_customer = (
        ranked.select("customer_id", entry.alias("e"))
        .unionByName(apps.where(F.col("kind") != "D").select("customer_id", entry.alias("e")))
        .groupBy("customer_id")
        .agg(F.collect_list("e").alias("values"))
        .select("customer_id", *(_by_first(F.col("values"), k).alias(f"_{k}") for k in KINDS))
        .withColumn("_D", F.slice("_D", F.lit(1), keep.cast("int")))
        .select("*", *(F.transform(f"_{k}", lambda x: x["value"]).alias(f"_all_{k}") for k in KINDS))
    )
    counts = keyed.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_c"))
    own = keyed.groupBy("customer_id", "transaction_id").agg(F.count(F.lit(1)).alias("_k"))
    # Customers come last: their lists are wide, and no row is dealt out again with them.
    t = (
        keyed.join(own, ["customer_id", "transaction_id"], "left")
        .join(counts.join(per_customer, "customer_id", "left"), "customer_id", "left")
    )

    def ordered(kind: str):
        """The customer's list, put in order anew only where the row's own id was the first to use a listed value."""
        listed, mine = F.col(f"_{kind}"), F.col("transaction_id")
        seen = F.transform(listed, lambda x: F.struct(F.when(x["first"]["id"] != mine, x["first"]).otherwise(x["second"]).alias("app"), x["value"].alias("value")))
        anew = F.transform(F.array_sort(F.filter(seen, lambda x: x["app"].isNotNull())), lambda x: x["value"])
        values = F.when(F.exists(listed, lambda x: x["first"]["id"] == mine), anew).otherwise(F.col(f"_all_{kind}"))
        return F.coalesce(values, F.array().cast("array<string>"))

    return t.select(
        "transaction_id",
        (F.coalesce(F.col("_c"), F.lit(0)) - F.coalesce(F.col("_k"), F.lit(0))).cast("long").alias("history_rows"),
        F.slice(ordered("D"), 1, shown).alias("device_ids"),
        ordered("T").alias("device_types"),
        ordered("B").alias("browsers"),
    )
