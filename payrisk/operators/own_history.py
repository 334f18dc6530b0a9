"""Profiles of a whole history at once: every row against its customer's other rows.

Rows are dealt by customer once, with only the columns that the asked signals need. Everything
that concerns a row's own customer is then read from running windows inside that deal, so no
row moves again. Customers too large for one task are profiled through the index tables instead.
"""

from __future__ import annotations

from dataclasses import replace
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrisk.functions.columns import present_text, x_log2_x
from payrisk.operators.geo import last_other_place, previous_located
from payrisk.operators.profiles import HistoryIndex, as_moment, attach_profiles, merge_moments, moments_over, profile_columns, with_own_place
from payrisk.operators.skew import hot_customers

#: Rows that one task holds in the deal by customer, on average: they are sorted several times, which then needs no disk.
ROWS_PER_TASK = 50_000
#: Customers with more rows than this are profiled through the index tables, as one task can't sort them in memory.
MOST_ROWS_OF_CUSTOMER = 200_000

#: Columns whose values are counted, with the name of their histogram and the value's place in `_same`.
_COUNTED = {"local_hour": "lh", "_ts_hour": "th", "_br": "br", "_dt": "dt", "_dev": "dev", "_place": "place"}


def profile_history(index: HistoryIndex) -> DataFrame:
    """The indexed history with the columns of `attach_profiles` and `prev`, the row's previous located transaction."""
    history = index.history
    skew = index.config.skew
    most = min(skew.rows_per_split, MOST_ROWS_OF_CUSTOMER)
    hot = hot_customers(index.customers.select("customer_id", "rows"), replace(skew, rows_per_split=most))
    known = history.where(F.col("customer_id").isNotNull())
    large = None
    if not hot.isEmpty():
        keys = hot.select("customer_id")
        large = _through_tables(known.join(keys, "customer_id", "left_semi"), replace(
            index, narrowed=index.narrowed.join(keys, "customer_id", "left_semi"), totals=index.totals.join(keys, "customer_id", "left_semi"),
        ))
        known = known.join(keys, "customer_id", "left_anti")
    customers = index.customers.select("customer_id", *(F.col(c).alias(f"c_{c}") for c in index.customers.columns if c != "customer_id"))
    profiled = _within_customers(with_own_place(known, index), _tasks(index)).join(customers, "customer_id", "left")
    # Rows without a customer have no history: all that is known of one is null for them.
    strangers = with_own_place(_with_values(history.where(F.col("customer_id").isNull())), index)
    every = profiled.unionByName(strangers, allowMissingColumns=True)
    found = every.select(*history.columns, *profile_columns(), "prev")
    return found if large is None else found.unionByName(large)


def _tasks(index: HistoryIndex) -> int:
    return parts_by_customer(index.history.sparkSession, index.customers.agg(F.sum("rows")).first()[0] or 0)


def parts_by_customer(spark: SparkSession, rows: int) -> int:
    """The number of parts to deal the customers into: it grows with the history, as Spark would join small parts to large ones."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), ceil(rows / ROWS_PER_TASK))


def _through_tables(rows: DataFrame, index: HistoryIndex) -> DataFrame:
    # Profiles come last: they hold all places of a customer, and no row is dealt out again with them.
    located = rows.join(previous_located(rows, index), ["customer_id", "transaction_id", "ts"], "left").select(*rows.columns, "prev")
    profiled = attach_profiles(located, index)
    return profiled.select(*(c for c in profiled.columns if c != "prev"), "prev")


def _with_values(rows: DataFrame) -> DataFrame:
    return rows.withColumns({
        "_dev": present_text("device_id"), "_br": present_text("browser_type"), "_dt": present_text("device_type"),
        "_ts_hour": F.hour("ts"), "_hour": F.coalesce("local_hour", F.hour("ts")),
    })


def _within_customers(rows: DataFrame, tasks: int) -> DataFrame:
    """`rows` with what their customer's other rows and the copies of their own id hold, all from one deal by customer."""
    # Values read from other columns are added after the deal, so that no text moves twice.
    rows = _with_values(rows.repartition(tasks, "customer_id")).withColumn("_place", F.when(F.col("own_lat").isNotNull(), F.col("location")))
    rows = rows.withColumn("c_own_dev", F.when(F.col("_dev").isNotNull(), F.count("_dev").over(Window.partitionBy("customer_id", "_dev"))))
    rows = last_other_place(rows)
    ids = Window.partitionBy("customer_id")
    before = (Window.unboundedPreceding, -1)
    rows = rows.withColumn("_above", moments_over(ids.orderBy(F.desc("transaction_id")).rowsBetween(*before)))
    # Copies of an id are told apart by their values, each with its number of rows.
    values = F.struct(*(F.col(c).alias(n) for c, n in _COUNTED.items()), F.col("own_lat").alias("lat"), F.col("own_lon").alias("lon"), F.col("c_own_dev").alias("devs"))
    rows = rows.withColumn("_alike", F.count(F.lit(1)).over(Window.partitionBy("customer_id", "transaction_id", *_COUNTED)))
    own = Window.partitionBy("customer_id", "transaction_id")
    rows = rows.withColumns({"k_rows": F.count(F.lit(1)).over(own), "_below": moments_over(ids.orderBy("transaction_id").rowsBetween(*before))})
    # The first copy of an id in each direction sees exactly the ids strictly below (above) it.
    rows = rows.withColumns({
        "_copies": F.collect_set(F.when(F.col("k_rows") > 1, F.struct(values.alias("v"), F.col("_alike").alias("n")))).over(own),
        "_below": F.min_by("_below", F.col("_below.r")).over(own), "_above": F.min_by("_above", F.col("_above.r")).over(own),
    })
    counts = {n: _own_counts(F.col(c), n) for c, n in _COUNTED.items() if n != "place"}
    rows = rows.withColumns({
        "loo": merge_moments(as_moment(F.col("_below")), as_moment(F.col("_above"))),
        **{f"k_{n}_counts": c for n, c in counts.items()},
        "k_place_counts": _own_places(),
        **{f"k_{n}_n": _own_sum(F.col(c).isNotNull().cast("long"), lambda v, n=n: v[n].isNotNull().cast("long")) for c, n in _COUNTED.items() if n != "place"},
        **{f"k_{n}_sum": _own_sum(F.coalesce(F.col(c).cast("long"), F.lit(0)), lambda v, n=n: F.coalesce(v[n].cast("long"), F.lit(0))) for c, n in (("local_hour", "lh"), ("_ts_hour", "th"))},
    })
    return rows.withColumn("k_dev_adj", _device_share()).drop("_copies", "_below", "_above", "_alike")


def _own_sum(single: Column, of: callable) -> Column:
    """Sum of a number over the copies of the row's id: `single` where the row is the only one."""
    total = F.aggregate("_copies", F.lit(0).cast("long"), lambda s, x: s + of(x["v"]) * x["n"])
    return F.when(F.col("k_rows") == 1, single.cast("long")).otherwise(total)


def _distinct(value: callable) -> Column:
    return F.array_distinct(F.array_compact(F.transform("_copies", value)))


def _count_of(name: str, value: Column) -> Column:
    return F.aggregate("_copies", F.lit(0).cast("long"), lambda s, x: s + F.when(x["v"][name] == value, x["n"]).otherwise(0))


def _own_counts(column: Column, name: str) -> Column:
    """Histogram of a value over the copies of the row's id."""
    one = F.when(column.isNotNull(), F.map_from_arrays(F.array(column), F.array(F.lit(1).cast("long"))))
    several = F.map_from_entries(F.transform(_distinct(lambda x: x["v"][name]), lambda v: F.struct(v.alias("k"), _count_of(name, v).alias("v"))))
    return F.when(F.col("k_rows") == 1, one).otherwise(several)


def _own_places() -> Column:
    def place(count: Column, lat: Column, lon: Column) -> Column:
        return F.struct(count.cast("long").alias("cnt"), lat.alias("lat"), lon.alias("lon"))

    one = F.when(F.col("_place").isNotNull(), F.map_from_arrays(F.array("_place"), F.array(place(F.lit(1), F.col("own_lat"), F.col("own_lon")))))
    located = _distinct(lambda x: F.when(x["v"]["place"].isNotNull(), F.struct(x["v"]["place"].alias("k"), x["v"]["lat"].alias("lat"), x["v"]["lon"].alias("lon"))))
    several = F.map_from_entries(F.transform(located, lambda p: F.struct(p["k"].alias("k"), place(_count_of("place", p["k"]), p["lat"], p["lon"]).alias("v"))))
    return F.when(F.col("k_rows") == 1, one).otherwise(several)


def _device_share() -> Column:
    """What the copies of the row's id add to the sum of n log n over the customer's devices."""
    def share(all_rows: Column, own_rows: Column) -> Column:
        return x_log2_x(all_rows) - x_log2_x(all_rows - own_rows)

    devices = _distinct(lambda x: F.when(x["v"]["dev"].isNotNull(), F.struct(x["v"]["dev"].alias("dev"), x["v"]["devs"].alias("devs"))))
    several = F.aggregate(devices, F.lit(0.0), lambda s, d: s + share(d["devs"], _count_of("dev", d["dev"])))
    one = F.when(F.col("_dev").isNotNull(), share(F.col("c_own_dev"), F.lit(1).cast("long"))).otherwise(F.lit(0.0))
    return F.when(F.col("k_rows") == 1, one).otherwise(several)
