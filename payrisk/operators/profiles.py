"""Leave-one-out customer profiles.

The history of a scored transaction is every other row of its customer: same
non-null customer_id, different transaction_id (all copies of its own id left
out), later rows included.  Taken literally that is a self-join, quadratic per
customer.  Instead the profile is computed once per customer and once per
(customer, id) group, and the group is subtracted:

* Counts and histograms (hours, browsers, device types, located places,
  devices) are integers, so "customer minus own id group" is exact.
* Amount moments are not safely subtractable (one huge amount next to a
  near-constant history cancels catastrophically), so they come from two running
  windows over the customer's rows ordered by id: every id below and every id
  above, merged with the pairwise formula of Chan, Golub and LeVeque.  Hot
  customers are split into hash buckets of their ids so that no task holds a
  whole customer; the other buckets' moments are merged in from a small
  per-bucket table.

`build_index` computes these tables from the normalized history and
`attach_profiles` joins them to any table of scored rows (the history itself,
or incoming requests) by customer and id.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrisk.config import DEFAULT_CONFIG, EngineConfig
from payrisk.functions.columns import present_text, x_log2_x
from payrisk.operators.skew import broadcast_if_small, hot_customers, split_bucket, stage

# Kinds of value counted per customer and per id group, and the amount moments.
LOCAL_HOUR, TS_HOUR, BROWSER, DEVICE_TYPE, PLACE, DEVICE = "L", "H", "B", "T", "G", "D"
AMOUNT = "A"
HOURS, DEVICES = (LOCAL_HOUR, TS_HOUR), (BROWSER, DEVICE_TYPE, DEVICE)
ALL_KINDS = (AMOUNT, *HOURS, PLACE, *DEVICES)

_PLACE_VALUE = T.StructType([
    T.StructField("cnt", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])
_INT_MAP = "map<int,bigint>"
_STR_MAP = "map<string,bigint>"


@dataclass(frozen=True)
class HistoryIndex:
    """Per-customer and per-(customer, id) aggregates of one history table.

    Each table feeds several branches of a scoring plan (and every micro-batch of a stream).
    So it is written when first asked for and read back from then on; a table that no asked
    signal needs is never computed.
    """

    narrowed: DataFrame   # history rows with a customer, only the needed columns, with place coordinates
    totals: DataFrame     # one row per customer_id: row count, amount moments, hour sums
    places: DataFrame     # (location, lat, lon), broadcast when small
    config: EngineConfig
    kinds: Collection[str] = ALL_KINDS  # what is profiled; other kinds count as never seen
    history: DataFrame | None = None  # the table that was indexed
    targets: DataFrame | None = None  # the only rows to profile, if they are known; `narrowed` is then stored already

    @cached_property
    def rows(self) -> DataFrame:
        """The narrowed history rows."""
        return stage(self.narrowed, "index-rows", spread=False) if self.targets is None else self.narrowed

    @cached_property
    def customers(self) -> DataFrame:
        """One row per customer_id: totals and histograms."""
        return stage(_customer_histograms(self.totals, self._stacked), "index-customers", spread=False)

    @cached_property
    def devices(self) -> DataFrame:
        """(customer_id, dev, dev_count)."""
        return stage(_device_counts(self._stacked), "index-devices", spread=False)

    @cached_property
    def keys(self) -> DataFrame:
        """One row per (customer_id, transaction_id): leave-one-out moments and the id's own histograms."""
        key = ["customer_id", "transaction_id"]
        rows = own = self.narrowed
        if self.targets is not None:
            # Only an id that a target has is ever left out, so only the amounts of its customer are put in order.
            own = stage(rows.join(self.targets.select(key).distinct(), key, "left_semi"), "index-own-rows", spread=False)
            rows = of_targets(rows, own)
        if AMOUNT in self.kinds:
            groups = leave_one_out_moments(rows, hot_customers(self.customers.select("customer_id", "rows"), self.config.skew))
        else:
            groups = own.groupBy(key).agg(F.count(F.lit(1)).alias("k_rows")).withColumn("loo", empty_moment())
        if self.targets is not None:
            groups = groups.join(own.select(key).distinct(), key, "left_semi")
        histograms = _id_histograms(_stacked(own, self.kinds), self.devices)
        return stage(groups.join(histograms, key, "left"), "index-keys", spread=False)

    @property
    def _stacked(self) -> DataFrame:
        return _stacked(self.narrowed, self.kinds)


def of_targets(table: DataFrame, targets: DataFrame) -> DataFrame:
    """The rows of a table whose customer has a target."""
    return table.join(targets.select("customer_id").distinct(), "customer_id", "left_semi")


def prepare_places(locations: DataFrame, config: EngineConfig) -> DataFrame:
    """The location table (exact names) behind a size check for broadcasting."""
    places = (
        locations.select("location", F.col("lat").cast("double"), F.col("lon").cast("double"))
        .where(F.col("location").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .dropDuplicates(["location"])
    )
    return broadcast_if_small(places, config.max_broadcast_rows)


def _history_rows(history: DataFrame, places: DataFrame) -> DataFrame:
    rows = history.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        "transaction_id",
        "amount",
        "local_hour",
        "ts",
        F.hour("ts").alias("ts_hour"),
        present_text("device_id").alias("dev"),
        present_text("browser_type").alias("br"),
        present_text("device_type").alias("dt"),
        "location",
    )
    return rows.join(places, "location", "left")


_ENTRY = "struct<kind:string,ival:int,sval:string,plat:double,plon:double,cnt:bigint>"


def _entries(keep: Column) -> Column:
    """The group's (kind, value, count) entries that satisfy `keep`, collected once."""
    return F.collect_list(F.when(keep, F.struct("kind", "ival", "sval", "plat", "plon", "cnt"))).alias("_e")


def _typed_map(kind: str, type_: str) -> Column:
    """The histogram of one kind from the collected entries."""
    picked = F.filter(F.col("_e"), lambda x: x.getField("kind") == kind)
    key = (lambda x: x.getField("ival")) if type_ == _INT_MAP else (lambda x: x.getField("sval"))
    return F.map_from_entries(F.transform(picked, lambda x: F.struct(key(x).alias("k"), x.getField("cnt").alias("v")))).cast(type_)


def _place_map() -> Column:
    picked = F.filter(F.col("_e"), lambda x: x.getField("kind") == PLACE)

    def entry(x: Column) -> Column:
        value = F.struct(x.getField("cnt").alias("cnt"), x.getField("plat").alias("lat"), x.getField("plon").alias("lon"))
        return F.struct(x.getField("sval").alias("k"), value.alias("v"))

    return F.map_from_entries(F.transform(picked, entry)).cast(
        T.MapType(T.StringType(), _PLACE_VALUE)
    )


def _kind_sums(prefix: str) -> list[Column]:
    """Row counts per counted kind and the hour sums, from the long (kind, value, cnt) form."""
    def total(kind: str, value: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, value)), F.lit(0)).cast("long")

    cnt = F.col("cnt")
    return [
        total(LOCAL_HOUR, cnt).alias(f"{prefix}lh_n"),
        total(LOCAL_HOUR, F.col("ival").cast("long") * cnt).alias(f"{prefix}lh_sum"),
        total(TS_HOUR, cnt).alias(f"{prefix}th_n"),
        total(TS_HOUR, F.col("ival").cast("long") * cnt).alias(f"{prefix}th_sum"),
        total(BROWSER, cnt).alias(f"{prefix}br_n"),
        total(DEVICE_TYPE, cnt).alias(f"{prefix}dt_n"),
        total(DEVICE, cnt).alias(f"{prefix}dev_n"),
    ]


def _stacked(rows: DataFrame, kinds: Collection[str]) -> DataFrame:
    """One row per (row, kind) with a non-null value: the long form of every counted attribute of these kinds."""
    null_i = F.lit(None).cast("int")
    null_s = F.lit(None).cast("string")
    null_d = F.lit(None).cast("double")

    def entry(kind, ival, sval, plat=null_d, plon=null_d):
        return F.struct(
            F.lit(kind).alias("kind"), ival.alias("ival"), sval.alias("sval"), plat.alias("plat"), plon.alias("plon")
        )

    entries = {
        LOCAL_HOUR: entry(LOCAL_HOUR, F.col("local_hour"), null_s),
        TS_HOUR: entry(TS_HOUR, F.col("ts_hour"), null_s),
        BROWSER: entry(BROWSER, null_i, F.col("br")),
        DEVICE_TYPE: entry(DEVICE_TYPE, null_i, F.col("dt")),
        PLACE: entry(PLACE, null_i, F.when(F.col("lat").isNotNull(), F.col("location")), F.col("lat"), F.col("lon")),
        DEVICE: entry(DEVICE, null_i, F.col("dev")),
    }
    counted = [e for kind, e in entries.items() if kind in kinds]
    if not counted:
        return rows.select("customer_id", "transaction_id", F.inline(F.array(entries[DEVICE]))).where(F.lit(False))
    return (
        rows.select("customer_id", "transaction_id", F.inline(F.array(*counted)))
        .where(F.col("ival").isNotNull() | F.col("sval").isNotNull())
    )


# ---------------------------------------------------------------- amount moments

_MOMENT = T.StructType([
    T.StructField("n", T.LongType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("m2", T.DoubleType()),
    T.StructField("lo", T.DoubleType()),
    T.StructField("hi", T.DoubleType()),
])


def moments_over(w: Window) -> Column:
    a = F.col("amount")
    n = F.count(a).over(w)
    return F.struct(
        n.alias("n"),
        F.avg(a).over(w).alias("mean"),
        (F.var_pop(a).over(w) * n).alias("m2"),
        F.min(a).over(w).alias("lo"),
        F.max(a).over(w).alias("hi"),
        F.count(F.lit(1)).over(w).alias("r"),
    )


def merge_moments(a: Column, b: Column) -> Column:
    """Moments of the union of two disjoint sets (Chan, Golub and LeVeque)."""
    na = F.coalesce(a.getField("n"), F.lit(0).cast("long"))
    nb = F.coalesce(b.getField("n"), F.lit(0).cast("long"))
    n = na + nb
    d = b.getField("mean") - a.getField("mean")
    mean = (
        F.when(na == 0, b.getField("mean"))
        .when(nb == 0, a.getField("mean"))
        .otherwise(a.getField("mean") + d * nb / n)
    )
    m2 = (
        F.when(na == 0, b.getField("m2"))
        .when(nb == 0, a.getField("m2"))
        .otherwise(a.getField("m2") + b.getField("m2") + d * d * na * nb / n)
    )
    return F.struct(
        n.cast("long").alias("n"),
        mean.cast("double").alias("mean"),
        m2.cast("double").alias("m2"),
        F.least(a.getField("lo"), b.getField("lo")).cast("double").alias("lo"),
        F.greatest(a.getField("hi"), b.getField("hi")).cast("double").alias("hi"),
    )


def empty_moment() -> Column:
    return F.struct(
        F.lit(0).cast("long").alias("n"),
        F.lit(None).cast("double").alias("mean"),
        F.lit(None).cast("double").alias("m2"),
        F.lit(None).cast("double").alias("lo"),
        F.lit(None).cast("double").alias("hi"),
    )


def as_moment(c: Column) -> Column:
    return F.struct(*[c.getField(f.name).cast(f.dataType).alias(f.name) for f in _MOMENT.fields])


def leave_one_out_moments(rows: DataFrame, hot: DataFrame) -> DataFrame:
    """Per (customer_id, transaction_id): amount moments of the customer's rows with other ids.

    Output: customer_id, transaction_id, k_rows (rows of the id), loo (struct n, mean, m2, lo, hi).
    """
    hb = (
        rows.select("customer_id", "transaction_id", "amount")
        .join(hot, "customer_id", "left")
        .withColumn("splits", F.coalesce("splits", F.lit(1)))
        .withColumn("bucket", split_bucket(F.col("splits"), F.col("transaction_id")))
    )
    part = Window.partitionBy("customer_id", "bucket")
    below = part.orderBy("transaction_id").rowsBetween(Window.unboundedPreceding, -1)
    above = part.orderBy(F.desc("transaction_id")).rowsBetween(Window.unboundedPreceding, -1)
    framed = hb.select(
        "customer_id", "transaction_id", "bucket", "amount",
        moments_over(below).alias("pre"),
        moments_over(above).alias("suf"),
    )
    # The first copy of an id in each direction sees exactly the ids strictly below (above) it.
    per_id = framed.groupBy("customer_id", "bucket", "transaction_id").agg(
        F.min_by("pre", F.col("pre.r")).alias("pre"),
        F.min_by("suf", F.col("suf.r")).alias("suf"),
        F.count(F.lit(1)).alias("k_rows"),
    )
    # Moments of every other bucket of a split customer (one row per bucket).
    per_bucket = (
        hb.where(F.col("splits") > 1)
        .groupBy("customer_id", "bucket")
        .agg(
            F.count("amount").alias("n"),
            F.avg("amount").alias("mean"),
            (F.var_pop("amount") * F.count("amount")).alias("m2"),
            F.min("amount").alias("lo"),
            F.max("amount").alias("hi"),
        )
    )
    others = (
        per_bucket.groupBy("customer_id")
        .agg(F.collect_list(F.struct("bucket", "n", "mean", "m2", "lo", "hi")).alias("bs"))
        .select(
            "customer_id",
            F.explode(
                F.transform(
                    "bs",
                    lambda b: F.struct(
                        b.getField("bucket").alias("bucket"),
                        F.aggregate(
                            F.filter("bs", lambda x: x.getField("bucket") != b.getField("bucket")),
                            empty_moment(),
                            lambda acc, x: merge_moments(acc, as_moment(x)),
                        ).alias("ob"),
                    ),
                )
            ).alias("o"),
        )
        .select("customer_id", F.col("o.bucket").alias("bucket"), F.col("o.ob").alias("ob"))
    )
    merged = per_id.join(others, ["customer_id", "bucket"], "left").select(
        "customer_id",
        "transaction_id",
        "k_rows",
        merge_moments(merge_moments(as_moment(F.col("pre")), as_moment(F.col("suf"))), F.coalesce(F.col("ob"), empty_moment())).alias("loo"),
    )
    return merged


# ---------------------------------------------------------------- index


def build_index(
    history: DataFrame, locations: DataFrame | None = None, config: EngineConfig = DEFAULT_CONFIG, kinds: Collection[str] = ALL_KINDS,
    targets: DataFrame | None = None,
) -> HistoryIndex:
    """The tables that leave-one-out profiles of a normalized history are read from, for these kinds of value.

    `targets` (customer_id, transaction_id) names the only rows that will be profiled, if they are known. A profile
    holds rows of its own customer only, so other customers are then left out, and the rest is stored once for all tables.
    """
    if locations is None:
        locations = history.sparkSession.createDataFrame([], "location string, lat double, lon double")
    places = prepare_places(locations, config)
    rows = _history_rows(history if targets is None else of_targets(history, targets), places)
    # Not from the stored rows: the last digits of a mean depend on the order in which amounts are read.
    totals = rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("amount").alias("amt_n"),
        F.avg("amount").alias("amt_mean"),
        (F.var_pop("amount") * F.count("amount")).alias("amt_m2"),
        F.min("amount").alias("amt_min"),
        F.max("amount").alias("amt_max"),
        F.count("local_hour").alias("lh_n"),
        F.sum(F.col("local_hour").cast("long")).alias("lh_sum"),
        F.count("ts_hour").alias("th_n"),
        F.sum(F.col("ts_hour").cast("long")).alias("th_sum"),
        F.count("dev").alias("dev_n"),
        F.count("br").alias("br_n"),
        F.count("dt").alias("dt_n"),
    )
    if targets is not None:
        rows = stage(rows, "index-rows", spread=False)
    return HistoryIndex(rows, totals, places, config, frozenset(kinds), history, targets)


def _value_counts(stacked: DataFrame, *keys: str) -> DataFrame:
    return stacked.groupBy(*keys, "kind", "ival", "sval", "plat", "plon").agg(F.count(F.lit(1)).alias("cnt"))


def _device_counts(stacked: DataFrame) -> DataFrame:
    """Devices stay a (customer, device) table: a customer's device set is unbounded."""
    devices = stacked.where(F.col("kind") == DEVICE)
    return devices.groupBy("customer_id", F.col("sval").alias("dev")).agg(F.count(F.lit(1)).alias("dev_count"))


def _customer_histograms(totals: DataFrame, stacked: DataFrame) -> DataFrame:
    """`totals` with a map per small vocabulary (hours, browsers, device types, known places) and the device entropy sum."""
    maps = _value_counts(stacked, "customer_id").groupBy("customer_id").agg(
        _entries(F.col("kind") != DEVICE),
        F.coalesce(F.sum(F.when(F.col("kind") == DEVICE, x_log2_x(F.col("cnt")))), F.lit(0.0)).alias("dev_s"),
    ).select(
        "customer_id",
        _typed_map(LOCAL_HOUR, _INT_MAP).alias("lh_counts"),
        _typed_map(TS_HOUR, _INT_MAP).alias("th_counts"),
        _typed_map(BROWSER, _STR_MAP).alias("br_counts"),
        _typed_map(DEVICE_TYPE, _STR_MAP).alias("dt_counts"),
        _place_map().alias("place_counts"),
        "dev_s",
    )
    return totals.join(maps, "customer_id", "left")


def _id_histograms(stacked: DataFrame, devices: DataFrame) -> DataFrame:
    """Per (customer_id, transaction_id): the counts that its rows add to the customer's."""
    counts = _value_counts(stacked, "customer_id", "transaction_id")
    with_device = counts.where(F.col("kind") == DEVICE).join(devices.withColumnRenamed("dev", "sval"), ["customer_id", "sval"], "left")
    others = counts.where(F.col("kind") != DEVICE).withColumn("dev_count", F.lit(None).cast("long"))
    return others.unionByName(with_device).groupBy("customer_id", "transaction_id").agg(
        _entries(F.lit(True)),
        *_kind_sums("k_"),
        F.coalesce(
            F.sum(F.when(F.col("kind") == DEVICE, x_log2_x(F.col("dev_count")) - x_log2_x(F.col("dev_count") - F.col("cnt")))),
            F.lit(0.0),
        ).alias("k_dev_adj"),
    ).select(
        "customer_id",
        "transaction_id",
        _typed_map(LOCAL_HOUR, _INT_MAP).alias("k_lh_counts"),
        _typed_map(TS_HOUR, _INT_MAP).alias("k_th_counts"),
        _typed_map(BROWSER, _STR_MAP).alias("k_br_counts"),
        _typed_map(DEVICE_TYPE, _STR_MAP).alias("k_dt_counts"),
        _place_map().alias("k_place_counts"),
        _typed_map(DEVICE, _STR_MAP).alias("k_dev_counts"),
        *[F.col(f"k_{n}") for n in ("lh_n", "lh_sum", "th_n", "th_sum", "br_n", "dt_n", "dev_n")],
        "k_dev_adj",
    )


# ---------------------------------------------------------------- attaching profiles


def _map_sum(m: Column) -> Column:
    return F.aggregate(F.map_values(m), F.lit(0).cast("long"), lambda acc, v: acc + v)


def _loo_counts(whole: Column, own: Column, type_: str) -> Column:
    """Customer counts minus own-group counts, keeping positive entries."""
    empty = F.create_map().cast(type_)
    w = F.coalesce(whole, empty)
    o = F.coalesce(own, empty)
    diff = F.map_zip_with(w, o, lambda _k, a, b: F.coalesce(a, F.lit(0).cast("long")) - F.coalesce(b, F.lit(0).cast("long")))
    return F.map_filter(diff, lambda _k, v: v > 0)


def _loo_places(whole: Column, own: Column) -> Column:
    empty = F.create_map().cast(T.MapType(T.StringType(), _PLACE_VALUE))
    w = F.coalesce(whole, empty)
    o = F.coalesce(own, empty)
    diff = F.map_zip_with(
        w,
        o,
        lambda _k, a, b: F.struct(
            (F.coalesce(a.getField("cnt"), F.lit(0).cast("long")) - F.coalesce(b.getField("cnt"), F.lit(0).cast("long"))).alias("cnt"),
            a.getField("lat").alias("lat"),
            a.getField("lon").alias("lon"),
        ),
    )
    return F.map_filter(diff, lambda _k, v: v.getField("cnt") > 0)


def with_own_place(targets: DataFrame, index: HistoryIndex) -> DataFrame:
    """`targets` with own_lat and own_lon: where its `location` is, if known."""
    places = index.places.select("location", F.col("lat").alias("own_lat"), F.col("lon").alias("own_lon"))
    return targets.join(places, "location", "left")


def attach_profiles(targets: DataFrame, index: HistoryIndex) -> DataFrame:
    """Add leave-one-out profile columns to scored rows.

    `targets` needs customer_id, transaction_id, local_hour, ts, device_id,
    browser_type, device_type and location.  A row whose (customer_id,
    transaction_id) occurs in the history is profiled against the customer's
    other ids; any other row against all the customer's rows; a row without
    customer_id against nothing.

    Every count is "customer total minus own id group", read with map lookups
    for the row's own value, so no per-row map is rebuilt.  Added columns
    (prefixed `p_`): history_rows, amount moments, hour counts and sums (local
    hours when any history row has one, else timestamp hours), own-hour count,
    browser, device-type and device counts with the own value's count, device
    entropy terms, and the located history places.  The customer and id-group
    hour histograms are kept as p_c_*/p_k_* for reports that need the whole
    leave-one-out histogram.
    """
    t = targets.withColumns(
        {
            "_dev": present_text("device_id"),
            "_br": present_text("browser_type"),
            "_dt": present_text("device_type"),
            "_hour": F.coalesce(F.col("local_hour"), F.hour("ts")),
        }
    )
    # Customers come last: their histograms are wide, and no row is dealt out again with them.
    devs = index.devices.select("customer_id", F.col("dev").alias("_dev"), F.col("dev_count").alias("c_own_dev"))
    t = with_own_place(t.join(devs, ["customer_id", "_dev"], "left"), index)
    t = t.join(index.keys, ["customer_id", "transaction_id"], "left")
    cust = index.customers.select([F.col(c).alias(f"c_{c}") if c != "customer_id" else F.col(c) for c in index.customers.columns])
    return t.join(cust, "customer_id", "left").select(*targets.columns, *profile_columns())


def profile_columns() -> list[Column]:
    """The profile columns of rows joined with what is known of their customer (c_*), id (k_*), device and place."""
    zero = F.lit(0).cast("long")

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), zero)

    def own(whole: str, group: str, key: Column) -> Column:
        """Count of `key` in the customer's histogram minus its count in the own id group."""
        return F.coalesce(F.try_element_at(F.col(whole), key), zero) - F.coalesce(F.try_element_at(F.col(group), key), zero)

    matched = F.col("k_rows").isNotNull()
    whole = F.struct(
        z("c_amt_n").alias("n"),
        F.col("c_amt_mean").alias("mean"),
        F.col("c_amt_m2").alias("m2"),
        F.col("c_amt_min").alias("lo"),
        F.col("c_amt_max").alias("hi"),
    )
    mom = F.when(matched, F.col("loo")).otherwise(whole)
    lh_n = z("c_lh_n") - z("k_lh_n")
    use_local = lh_n > 0
    own_hour = F.when(
        use_local, own("c_lh_counts", "k_lh_counts", F.col("_hour"))
    ).otherwise(own("c_th_counts", "k_th_counts", F.col("_hour")))
    own_in_group = F.coalesce(F.try_element_at(F.col("k_dev_counts"), F.col("_dev")), zero)

    return [
        (z("c_rows") - z("k_rows")).alias("p_history_rows"),
        mom.getField("n").alias("p_amt_n"),
        mom.getField("mean").alias("p_amt_mean"),
        mom.getField("m2").alias("p_amt_m2"),
        mom.getField("lo").alias("p_amt_min"),
        mom.getField("hi").alias("p_amt_max"),
        use_local.alias("p_use_local"),
        F.when(use_local, lh_n).otherwise(z("c_th_n") - z("k_th_n")).alias("p_hour_rows"),
        F.when(use_local, z("c_lh_sum") - z("k_lh_sum")).otherwise(z("c_th_sum") - z("k_th_sum")).alias("p_hour_sum"),
        F.when(F.col("_hour").isNotNull(), own_hour).alias("p_same_hour"),
        (z("c_br_n") - z("k_br_n")).alias("p_br_n"),
        F.when(F.col("_br").isNotNull(), own("c_br_counts", "k_br_counts", F.col("_br"))).alias("p_same_br"),
        (z("c_dt_n") - z("k_dt_n")).alias("p_dt_n"),
        F.when(F.col("_dt").isNotNull(), own("c_dt_counts", "k_dt_counts", F.col("_dt"))).alias("p_same_dt"),
        _loo_places(F.col("c_place_counts"), F.col("k_place_counts")).alias("p_places"),
        (z("c_dev_n") - z("k_dev_n")).alias("p_dev_n"),
        F.when(F.col("_dev").isNotNull(), z("c_own_dev") - own_in_group).alias("p_same_dev"),
        (F.coalesce(F.col("c_dev_s"), F.lit(0.0)) - F.coalesce(F.col("k_dev_adj"), F.lit(0.0))).alias("p_dev_s"),
        F.col("c_lh_counts").alias("p_c_lh"),
        F.col("k_lh_counts").alias("p_k_lh"),
        F.col("c_th_counts").alias("p_c_th"),
        F.col("k_th_counts").alias("p_k_th"),
        F.col("own_lat"),
        F.col("own_lon"),
    ]


def loo_hour_counts(df: DataFrame) -> Column:
    """The whole leave-one-out hour histogram of a profiled row (local hours if any, else timestamp hours)."""
    local = _loo_counts(F.col("p_c_lh"), F.col("p_k_lh"), _INT_MAP)
    stamp = _loo_counts(F.col("p_c_th"), F.col("p_k_th"), _INT_MAP)
    return F.when(F.col("p_use_local"), local).otherwise(stamp)


def hour_view(lh_counts: Column, th_counts: Column) -> Column:
    """The hour histogram used: local hours if any history row has one, else timestamp hours."""
    return F.when(F.size(lh_counts) > 0, lh_counts).otherwise(th_counts)


def mean_of_hist(counts: Column) -> Column:
    n = _map_sum(counts)
    s = F.aggregate(
        F.map_entries(counts), F.lit(0).cast("long"), lambda acc, e: acc + e.getField("key").cast("long") * e.getField("value")
    )
    return F.when(n > 0, s.cast("double") / n.cast("double"))


def modes_of_hist(counts: Column) -> Column:
    top = F.array_max(F.map_values(counts))
    return F.array_sort(F.map_keys(F.map_filter(counts, lambda _k, v: v == top)))


def hist_total(counts: Column) -> Column:
    return _map_sum(counts)
