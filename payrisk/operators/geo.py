"""Geographic signals: distance from known places, travel speed, country disagreement.

The formulas are this engine's own, each parameterised in config.SignalParams.  Places are
matched exactly against a caller-supplied (location, lat, lon) table.

Travel speed needs the customer's previous located transaction, an as-of
lookup in time.  It runs as running windows ordered by (ts, id); a hot
customer's timeline is cut into time chunks that run in parallel, and each
chunk starts from the carried-over state of the chunks before it.  The state
is a pair: the last located row, and the last located row whose id differs
from it, so that copies of the scored row's own id can be skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from payrisk.config import DEFAULT_CONFIG, EngineConfig
from payrisk.functions.columns import haversine_km, round4, sigmoid, strip_ws, weighted_mean_of_present
from payrisk.operators.profiles import HistoryIndex
from payrisk.operators.skew import hot_customers, with_time_chunks


def with_location_distance(df: DataFrame, config: EngineConfig = DEFAULT_CONFIG) -> DataFrame:
    """km to the nearest located history place and s((km - 500) / 200)."""
    s = config.signals
    places = F.map_values(F.col("p_places"))
    km = F.array_min(
        F.transform(
            places,
            lambda v: haversine_km(F.col("own_lat"), F.col("own_lon"), v.getField("lat"), v.getField("lon"), s.earth_radius_km),
        )
    )
    usable = F.col("own_lat").isNotNull() & (F.size(places) > 0)
    df = df.withColumn("km", F.when(usable, km))
    return df.withColumn(
        "distance_risk", sigmoid((F.col("km") - F.lit(s.distance_center_km)) / F.lit(s.distance_scale_km))
    )


def country_values(*cols: Column) -> Column:
    """Trimmed, upper-cased countries with null, empty and UNKNOWN left out."""
    vals = [F.upper(strip_ws(c)) for c in cols]
    vals = [F.when(~v.isin("", "UNKNOWN"), v) for v in vals]
    return F.array_compact(F.array(*vals))


def with_country_mismatch(df: DataFrame) -> DataFrame:
    vals = country_values(F.col("ip_country"), F.col("shipping_country"), F.col("billing_country"), F.col("account_country"))
    df = df.withColumns({"present": F.size(vals), "distinct_countries": F.size(F.array_distinct(vals))})
    m = F.col("present")
    k = F.col("distinct_countries")
    return df.withColumn("mismatch_risk", F.when(m >= 2, (k - 1).cast("double") / (m - 1).cast("double")))


# ---------------------------------------------------------------- previous located transaction


def _micros(start: Column, end: Column) -> Column:
    """Wall-clock microseconds from `start` to `end` (no time zone applied)."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double")


def _state(l1: Column, l2: Column) -> Column:
    return F.struct(l1.alias("l1"), l2.alias("l2"))


def merge_travel_state(a: Column, b: Column) -> Column:
    """State after the rows of `a` followed by the rows of `b`."""
    b1 = b.getField("l1")
    a1 = a.getField("l1")
    l2 = (
        F.when(b.getField("l2").isNotNull(), b.getField("l2"))
        .when(a1.getField("id") != b1.getField("id"), a1)
        .otherwise(a.getField("l2"))
    )
    return F.when(b1.isNull(), a).otherwise(_state(b1, l2))


def previous_located(targets: DataFrame, index: HistoryIndex, same_time: bool = True) -> DataFrame:
    """Per distinct (customer_id, transaction_id, ts) of `targets`: the customer's last located
    history row with (ts, id) below it and a different id; without `same_time`, with an earlier ts.

    Output columns: customer_id, transaction_id, ts, prev (struct ts, id, lat, lon).
    """
    spark = targets.sparkSession
    config = index.config
    hist = index.rows.where(F.col("lat").isNotNull() & F.col("ts").isNotNull()).select(
        "customer_id", "transaction_id", "ts", "lat", "lon", F.lit(1).alias("is_hist")
    )
    queries = (
        targets.where(F.col("customer_id").isNotNull() & F.col("ts").isNotNull())
        .select("customer_id", "transaction_id", "ts")
        .distinct()
        .select("*", F.lit(None).cast("double").alias("lat"), F.lit(None).cast("double").alias("lon"), F.lit(0).alias("is_hist"))
    )
    both = hist.unionByName(queries)

    hot = hot_customers(both.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows")), config.skew)
    split = not hot.isEmpty()
    both = with_time_chunks(both, hot, config.skew) if split else both.withColumn("chunk", F.lit(0))

    w = _with_last_located(both, Window.partitionBy("customer_id", "chunk").orderBy("ts", *(("transaction_id", "is_hist") if same_time else ("is_hist", "transaction_id"))))
    queries = w.where(F.col("is_hist") == 0)
    null_state = _no_state()
    incoming = null_state
    if split:
        queries = queries.join(_carried_states(w, hot, null_state), ["customer_id", "chunk"], "left")
        incoming = F.coalesce(F.col("incoming"), null_state)
    state = merge_travel_state(incoming, F.coalesce(F.col("inside"), null_state))
    return queries.select("customer_id", "transaction_id", "ts", _of_other_id(state).alias("prev"))


def last_other_place(rows: DataFrame) -> DataFrame:
    """History rows with `prev`, as `previous_located` finds it, for customers that fit in one task.

    `rows` needs own_lat and own_lon, and is taken as the customers' whole history.
    """
    located = (F.col("own_lat").isNotNull() & F.col("ts").isNotNull()).cast("int")
    w = rows.withColumns({"lat": F.col("own_lat"), "lon": F.col("own_lon"), "is_hist": located})
    w = _with_last_located(w, Window.partitionBy("customer_id").orderBy("ts", "transaction_id"))
    return w.select(*rows.columns, _of_other_id(F.coalesce(F.col("inside"), _no_state())).alias("prev"))


def _of_other_id(state: Column) -> Column:
    """The last located row of a state whose id is not the row's own."""
    last = state.getField("l1")
    return F.when(last.getField("id") != F.col("transaction_id"), last).otherwise(state.getField("l2"))


def _no_state() -> Column:
    nothing = F.lit(None).cast("struct<ts:timestamp_ntz,id:string,lat:double,lon:double>")
    return _state(nothing, nothing)


def _with_last_located(rows: DataFrame, part: WindowSpec) -> DataFrame:
    """`rows` with `mine` and `inside`: the travel state at and before each row, in the order of `part`."""
    before = part.rowsBetween(Window.unboundedPreceding, -1)
    upto = part.rowsBetween(Window.unboundedPreceding, 0)
    located = F.when(
        F.col("is_hist") == 1,
        F.struct(F.col("ts"), F.col("transaction_id").alias("id"), F.col("lat"), F.col("lon")),
    )
    w = rows.withColumn("me", located).withColumn("p", F.last("me", ignorenulls=True).over(before))
    run_start = F.col("p").isNull() | (F.col("p.id") != F.col("transaction_id"))
    w = w.withColumn(
        "rs", F.when((F.col("is_hist") == 1) & run_start, F.struct(F.col("p").alias("p")))
    ).withColumn("r", F.last("rs", ignorenulls=True).over(upto))
    return w.withColumn(
        "mine", F.when(F.col("is_hist") == 1, _state(F.col("me"), F.col("r.p")))
    ).withColumn("inside", F.last("mine", ignorenulls=True).over(before))


def _carried_states(w: DataFrame, hot: DataFrame, null_state: Column) -> DataFrame:
    """(customer_id, chunk, incoming) of hot customers: the merged final states of all earlier chunks."""
    tails = (
        w.join(hot, "customer_id")
        .groupBy("customer_id", "chunk")
        .agg(F.max_by("mine", F.when(F.col("is_hist") == 1, F.struct("ts", "transaction_id"))).alias("tail"))
    )
    return (
        tails.groupBy("customer_id")
        .agg(F.array_sort(F.collect_list(F.struct("chunk", "tail"))).alias("ts_"))
        .select(
            "customer_id",
            F.explode(
                F.transform(
                    F.transform("ts_", lambda x: x.getField("chunk")),
                    lambda c: F.struct(
                        c.alias("chunk"),
                        F.aggregate(
                            F.filter("ts_", lambda x: x.getField("chunk") < c),
                            null_state,
                            lambda acc, x: merge_travel_state(acc, F.coalesce(x.getField("tail"), null_state)),
                        ).alias("incoming"),
                    ),
                )
            ).alias("c"),
        )
        .select("customer_id", F.col("c.chunk").alias("chunk"), F.col("c.incoming").alias("incoming"))
    )


def with_travel(df: DataFrame, index: HistoryIndex, same_time: bool = True) -> DataFrame:
    """Previous located transaction, implied speed and s((kmh - 900) / 100)."""
    s = index.config.signals
    if "prev" not in df.columns:
        df = df.join(previous_located(df, index, same_time), ["customer_id", "transaction_id", "ts"], "left")
    usable = F.col("own_lat").isNotNull() & F.col("ts").isNotNull() & F.col("prev").isNotNull()
    seconds = _micros(F.col("prev.ts"), F.col("ts")) / F.lit(1e6)
    hours = F.greatest(F.lit(s.min_travel_seconds), seconds) / F.lit(3600.0)
    km = haversine_km(F.col("own_lat"), F.col("own_lon"), F.col("prev.lat"), F.col("prev.lon"), s.earth_radius_km)
    df = df.withColumns(
        {
            "previous_transaction_id": F.when(usable, F.col("prev.id")),
            "kmh": F.when(usable, km / hours),
        }
    )
    return df.withColumn(
        "travel_risk", sigmoid((F.col("kmh") - F.lit(s.speed_center_kmh)) / F.lit(s.speed_scale_kmh))
    ).drop("prev")


def with_geo(df: DataFrame, index: HistoryIndex, same_time: bool = True) -> DataFrame:
    config = index.config
    df = with_location_distance(df, config)
    df = with_travel(df, index, same_time)
    df = with_country_mismatch(df)
    parts = [F.col("distance_risk"), F.col("travel_risk"), F.col("mismatch_risk")]
    return df.withColumn(
        "geo_risk",
        round4(weighted_mean_of_present(parts, config.signals.geo_weights, F.lit(config.signals.missing_composite_risk))),
    )
