"""Profiles of what was known before each transaction.

Where `profiles` looks at all other rows of a customer, these profiles hold only rows with an earlier
time, so that a backtest sees no more than the live system did. They are running state over
each customer's timeline; rows of the same time don't see each other.

* Totals and amount moments run over the customer's rows in order of time.
* How often a value (hour, browser, device) came up before runs over the rows with that value.
  A device's count also tells what its next use adds to the entropy of the customer's devices.
* A place is known from its first visit on.

A busy customer's timeline is cut into chunks that run in parallel and start from the merged state
of the chunks before. Ids that come back at another time are rare; their rows must leave out
their own earlier copies, and are compared with the earlier rows of their customer one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions.columns import present_text, x_log2_x
from payrisk.operators.profiles import HistoryIndex, empty_moment, merge_moments
from payrisk.operators.skew import hot_customers, stage, with_time_chunks

_COUNTED = {"lh_n": "local_hour", "th_n": "ts_hour", "br_n": "br", "dt_n": "dt", "dev_n": "dev"}
_SUMMED = {"lh_sum": "local_hour", "th_sum": "ts_hour"}
_TOTALS = ("history_rows", *_COUNTED, *_SUMMED, "dev_s")
_SAME = ("same_lh", "same_th", "same_br", "same_dt", "same_dev")


def _totals(over=lambda c: c) -> dict[str, Column]:
    """Every total and the amount moments, as aggregates or over a window."""
    amounts = over(F.count("amount"))
    moment = F.struct(
        amounts.alias("n"), over(F.avg("amount")).alias("mean"), (over(F.var_pop("amount")) * amounts).alias("m2"),
        over(F.min("amount")).alias("lo"), over(F.max("amount")).alias("hi"),
    )
    return {
        "history_rows": over(F.count(F.lit(1))), "moment": moment, "dev_s": over(F.sum("dev_gain")),
        **{name: over(F.count(c)) for name, c in _COUNTED.items()},
        **{name: over(F.sum(F.col(c).cast("long"))) for name, c in _SUMMED.items()},
    }


def _value_counts(rows: DataFrame, split: bool) -> DataFrame:
    """(row, same_*, dev_gain): how often each row's own values came up before, and what its device adds to the entropy sum."""
    hour = F.coalesce("local_hour", "ts_hour")

    def entry(kind: str, value: Column, event: Column, asked: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), value.cast("string").alias("value"), event.cast("int").alias("event"), asked.alias("asked"))

    yes, no = F.lit(True), F.lit(False)
    entries = F.array(
        entry("same_lh", hour, F.col("local_hour").isNotNull(), yes),
        entry("same_th", F.col("ts_hour"), yes, hour == F.col("ts_hour")),
        entry("same_th", F.when(hour != F.col("ts_hour"), hour), no, yes),
        *(entry(f"same_{c}", F.col(c), yes, yes) for c in ("br", "dt", "dev")),
    )
    keys = ["customer_id", "kind", "value"]
    long = rows.select("row", "customer_id", "chunk", "ts_us", F.inline(entries)).where(F.col("value").isNotNull())
    part = Window.partitionBy(*keys, "chunk").orderBy("ts_us")
    earlier = F.coalesce(F.sum("event").over(part.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counted = long.withColumns({"seen": earlier, "place": F.row_number().over(part)})
    if split:
        chunks = long.groupBy(*keys, "chunk").agg(F.sum("event").alias("events"))
        before = F.sum("events").over(Window.partitionBy(*keys).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1))
        carried = chunks.select(*keys, "chunk", F.coalesce(before, F.lit(0)).alias("carried"))
        counted = counted.join(carried, [*keys, "chunk"]).withColumns({"seen": F.col("seen") + F.col("carried"), "place": F.col("place") + F.col("carried")})
    gain = F.when(F.col("kind") == "same_dev", x_log2_x(F.col("place")) - x_log2_x(F.col("place") - 1))
    return counted.groupBy("row").agg(*(F.max(F.when((F.col("kind") == c) & F.col("asked"), F.col("seen"))).alias(c) for c in _SAME), F.max(gain).alias("dev_gain"))


def _one_by_one(again: DataFrame, rows: DataFrame) -> DataFrame:
    """The same columns for rows whose id was there before, from their customer's earlier rows with another id."""
    values = {"local_hour": "same_lh", "ts_hour": "same_th", "br": "same_br", "dt": "same_dt", "dev": "same_dev"}
    hour = F.coalesce("local_hour", "ts_hour")
    own = again.select(
        "row", "customer_id", F.col("transaction_id").alias("own_id"), F.col("ts_us").alias("own_us"),
        *(F.col(c).alias(f"own_{c}") if c in ("br", "dt", "dev") else hour.alias(f"own_{c}") for c in values),
    )
    pairs = own.join(rows.drop("row"), "customer_id").where("ts_us < own_us and transaction_id <> own_id").withColumn("dev_gain", F.lit(0.0))
    same = [F.count_if(F.col(c) == F.col(f"own_{c}")).alias(name) for c, name in values.items()]
    totals = pairs.groupBy("row").agg(*(c.alias(name) for name, c in _totals().items() if name != "dev_s"), *same)
    devices = pairs.where("dev is not null").groupBy("row", "dev").count().groupBy("row").agg(F.sum(x_log2_x(F.col("count"))).alias("dev_s"))
    visits = pairs.where("lat is not null").groupBy("row").agg(F.collect_set(F.struct("lat", "lon")).alias("places"))
    return own.select("row").join(totals, "row", "left").join(devices, "row", "left").join(visits, "row", "left")


def attach_earlier_profiles(history: DataFrame, places: DataFrame, index: HistoryIndex) -> DataFrame:
    """`history` rows that have a time, with the profile columns of `attach_profiles`, taken from earlier rows only.

    `places` has location, lat and lon; `index` gives the settings for busy customers. Rows without a
    time are in no history, and rows without a customer have none. Repeated rows count each.
    """
    skew = index.config.skew
    history = stage(history.where(F.col("ts").isNotNull()).withColumn("row", F.monotonically_increasing_id()), "timed-history")
    rows = history.where(F.col("customer_id").isNotNull()).select(
        "row", "customer_id", "transaction_id", "ts", "amount", "local_hour", F.hour("ts").alias("ts_hour"), "location",
        F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("ts")).alias("ts_us"),
        present_text("browser_type").alias("br"), present_text("device_type").alias("dt"), present_text("device_id").alias("dev"),
    )
    rows = rows.join(places, "location", "left")
    hot = hot_customers(rows.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows")), skew)
    split = not hot.isEmpty()
    rows = stage(with_time_chunks(rows, hot, skew) if split else rows.withColumn("chunk", F.lit(0)), "timelines", spread=False)

    counted = stage(rows.join(_value_counts(rows, split), "row"), "timelines", spread=False)
    before = Window.partitionBy("customer_id", "chunk").orderBy("ts_us").rangeBetween(Window.unboundedPreceding, -1)
    running = counted.withColumns(_totals(lambda c: c.over(before)))
    if split:
        earlier = Window.partitionBy("customer_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
        chunks = counted.groupBy("customer_id", "chunk").agg(*(c.alias(name) for name, c in _totals().items()))
        moments = F.aggregate(F.collect_list("moment").over(earlier), empty_moment(), merge_moments)
        carried = chunks.select("customer_id", "chunk", moments.alias("c_moment"), *(F.sum(c).over(earlier).alias(f"c_{c}") for c in _TOTALS))
        added = {c: F.coalesce(c, F.lit(0)) + F.coalesce(f"c_{c}", F.lit(0)) for c in _TOTALS}
        running = running.join(carried, ["customer_id", "chunk"]).withColumns({**added, "moment": merge_moments(F.col("c_moment"), F.col("moment"))})
    first_visits = (
        rows.where("lat is not null").groupBy("customer_id", "location").agg(F.min("ts_us").alias("from"), F.first("lat").alias("lat"), F.first("lon").alias("lon"))
        .groupBy("customer_id").agg(F.collect_list(F.struct("from", "lat", "lon")).alias("visits"))
    )
    known = F.transform(F.filter("visits", lambda v: v["from"] < F.col("ts_us")), lambda v: F.struct(v["lat"].alias("lat"), v["lon"].alias("lon")))
    wanted = ("row", "moment", *_TOTALS, *_SAME, "places")
    profiles = running.join(first_visits, "customer_id", "left").withColumn("places", known)
    returned = rows.groupBy("customer_id", "transaction_id").agg(F.min("ts_us").alias("first_us"), F.max("ts_us").alias("last_us")).where("first_us < last_us")
    again = stage(rows.join(returned, ["customer_id", "transaction_id"]).where("ts_us > first_us").select(rows.columns), "returning-ids", spread=False)
    if again.isEmpty():
        profiles = profiles.select(*wanted)
    else:
        profiles = profiles.join(again.select("row"), "row", "left_anti").select(*wanted).unionByName(_one_by_one(again, rows).select(*wanted))

    def count(c: str) -> Column:
        return F.coalesce(c, F.lit(0)).cast("long")

    local = count("lh_n") > 0
    located = F.coalesce("places", F.array().cast("array<struct<lat:double,lon:double>>"))
    own_place = places.select("location", F.col("lat").alias("own_lat"), F.col("lon").alias("own_lon"))
    return history.join(profiles, "row", "left").join(own_place, "location", "left").select(
        *(c for c in history.columns if c != "row"), "own_lat", "own_lon",
        count("history_rows").alias("p_history_rows"),
        count("moment.n").alias("p_amt_n"), *(F.col(f"moment.{a}").alias(f"p_amt_{b}") for a, b in (("mean", "mean"), ("m2", "m2"), ("lo", "min"), ("hi", "max"))),
        F.when(local, count("lh_n")).otherwise(count("th_n")).alias("p_hour_rows"),
        F.when(local, count("lh_sum")).otherwise(count("th_sum")).alias("p_hour_sum"),
        F.when(local, count("same_lh")).otherwise(count("same_th")).alias("p_same_hour"),
        *(count(f"{c}_n").alias(f"p_{c}_n") for c in ("br", "dt", "dev")), *(count(f"same_{c}").alias(f"p_same_{c}") for c in ("br", "dt", "dev")),
        F.coalesce("dev_s", F.lit(0.0)).alias("p_dev_s"),
        F.map_from_arrays(F.transform(located, lambda _, at: at), located).alias("p_places"),
    )
