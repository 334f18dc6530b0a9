"""Stored per-customer tables reused by later jobs: whole-history profiles, incrementally
maintained hour profiles, and the device reputation store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.operators.profiles import hour_view

_INT_MAP = "map<int,bigint>"


def _counts_map(key: Column) -> Column:
    return F.coalesce(F.map_from_entries(F.collect_list(F.when(key.isNotNull(), F.struct(key, F.col("cnt"))))), F.create_map().cast(_INT_MAP))


def build_customer_profiles(history: DataFrame, out_path: str) -> DataFrame:
    """One row per customer over all its rows: amount moments, hour histogram and device counts.

    Written once as Parquet for stream scoring; leave-one-out profiles follow from
    these by removing one row.
    """
    rows = history.where(F.col("customer_id").isNotNull())
    base = rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("amount").alias("amount_count"),
        F.avg("amount").alias("amount_mean"),
        (F.var_pop("amount") * F.count("amount")).alias("amount_m2"),
        F.min("amount").alias("amount_min"),
        F.max("amount").alias("amount_max"),
    )
    # Histograms are built from per-value counts, so no group's raw rows are collected.
    lh = rows.groupBy("customer_id", F.col("local_hour").alias("h")).agg(F.count(F.lit(1)).alias("cnt")).where(F.col("h").isNotNull())
    th = rows.groupBy("customer_id", F.hour("ts").alias("h")).agg(F.count(F.lit(1)).alias("cnt")).where(F.col("h").isNotNull())
    dv = rows.where(F.col("device_id").isNotNull()).groupBy("customer_id", "device_id").agg(F.count(F.lit(1)).alias("cnt"))
    lh_map = lh.groupBy("customer_id").agg(_counts_map(F.col("h")).alias("lh"))
    th_map = th.groupBy("customer_id").agg(_counts_map(F.col("h")).alias("th"))
    dv_map = dv.groupBy("customer_id").agg(F.map_from_entries(F.collect_list(F.struct("device_id", "cnt"))).alias("device_counts"))
    empty_i = F.create_map().cast(_INT_MAP)
    prof = (
        base.join(lh_map, "customer_id", "left")
        .join(th_map, "customer_id", "left")
        .join(dv_map, "customer_id", "left")
        .select(
            "customer_id", "rows", "amount_count", "amount_mean", "amount_m2", "amount_min", "amount_max",
            hour_view(F.coalesce(F.col("lh"), empty_i), F.coalesce(F.col("th"), empty_i)).alias("hour_counts"),
            F.coalesce(F.col("device_counts"), F.create_map().cast("map<string,bigint>")).alias("device_counts"),
        )
    )
    prof.write.mode("overwrite").parquet(out_path)
    return history.sparkSession.read.parquet(out_path)


# ---------------------------------------------------------------- incremental hour profiles


def _hour_batch(rows: DataFrame) -> DataFrame:
    """Per customer: local-hour and timestamp-hour counts, row count and latest time of a batch."""
    lh = rows.groupBy("customer_id", F.col("local_hour").alias("h")).agg(F.count(F.lit(1)).alias("cnt"))
    th = rows.groupBy("customer_id", F.hour("ts").alias("h")).agg(F.count(F.lit(1)).alias("cnt"))
    base = rows.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows"), F.max("ts").alias("last_ts"))
    return (
        base.join(lh.groupBy("customer_id").agg(_counts_map(F.col("h")).alias("local_counts")), "customer_id", "left")
        .join(th.groupBy("customer_id").agg(_counts_map(F.col("h")).alias("ts_counts")), "customer_id", "left")
        .select(
            "customer_id", "rows",
            F.coalesce("local_counts", F.create_map().cast(_INT_MAP)).alias("local_counts"),
            F.coalesce("ts_counts", F.create_map().cast(_INT_MAP)).alias("ts_counts"),
            "last_ts",
        )
    )


def _add_maps(a: Column, b: Column) -> Column:
    empty = F.create_map().cast(_INT_MAP)
    return F.map_zip_with(
        F.coalesce(a, empty), F.coalesce(b, empty),
        lambda _k, x, y: F.coalesce(x, F.lit(0).cast("long")) + F.coalesce(y, F.lit(0).cast("long")),
    )


def merge_hour_batch(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Stored profiles with a batch's counts added (new customers inserted): a full outer merge by key."""
    if stored is None:
        return batch
    s = stored.select([F.col(c).alias(f"s_{c}") if c != "customer_id" else F.col(c) for c in stored.columns])
    j = s.join(batch, "customer_id", "full_outer")
    return j.select(
        "customer_id",
        (F.coalesce(F.col("s_rows"), F.lit(0)) + F.coalesce(F.col("rows"), F.lit(0))).cast("long").alias("rows"),
        _add_maps(F.col("s_local_counts"), F.col("local_counts")).alias("local_counts"),
        _add_maps(F.col("s_ts_counts"), F.col("ts_counts")).alias("ts_counts"),
        F.greatest(F.col("s_last_ts"), F.col("last_ts")).alias("last_ts"),
    )


def apply_hour_batch(store_path: str, batch_id: str, rows: DataFrame) -> bool:
    """Merge one batch into the store at `store_path` unless it was applied before.

    The store keeps `applied/` (one row per merged batch id) and numbered versions
    `v<n>/`; a merge writes the next version and then records the batch, so a rerun
    after a crash either sees the batch recorded or redoes it on the previous version.
    Returns True when the batch was merged.
    """
    spark = rows.sparkSession
    applied = _read_or_none(spark, f"{store_path}/applied")
    if applied is not None and applied.where(F.col("batch_id") == batch_id).limit(1).count() > 0:
        return False
    versions = [r.version for r in applied.select("version").collect()] if applied is not None else []
    current = max(versions) if versions else 0
    stored = spark.read.parquet(f"{store_path}/v{current}") if current else None
    merged = merge_hour_batch(stored, _hour_batch(rows))
    merged.write.mode("overwrite").parquet(f"{store_path}/v{current + 1}")
    spark.createDataFrame([(batch_id, current + 1)], "batch_id string, version int").write.mode("append").parquet(
        f"{store_path}/applied"
    )
    return True


def read_hour_store(spark, store_path: str) -> DataFrame:
    applied = spark.read.parquet(f"{store_path}/applied")
    current = applied.agg(F.max("version")).collect()[0][0]
    return spark.read.parquet(f"{store_path}/v{current}")


def _read_or_none(spark, path: str) -> DataFrame | None:
    from payrisk.sources.history import path_exists

    return spark.read.parquet(path) if path_exists(spark, path) else None


def upsert_hour_profiles_by_week(history: DataFrame, store_path: str) -> DataFrame:
    """Apply the history week by week (Monday-start calendar weeks of ts, in order) to a hour-profile store."""
    rows = history.where(F.col("customer_id").isNotNull() & F.col("ts").isNotNull()).withColumn(
        "_week", F.to_date(F.date_trunc("week", F.col("ts")))
    )
    weeks = [r[0] for r in rows.select("_week").distinct().orderBy("_week").collect()]
    for w in weeks:
        apply_hour_batch(store_path, w.isoformat(), rows.where(F.col("_week") == F.lit(w)).drop("_week"))
    return read_hour_store(history.sparkSession, store_path)


def write_device_reputation(reputation: DataFrame, out_path: str) -> DataFrame:
    """Write the reputation store keyed and sorted by (customer_id, device_id) and read it back."""
    reputation.repartitionByRange("customer_id", "device_id").sortWithinPartitions("customer_id", "device_id").write.mode(
        "overwrite"
    ).parquet(out_path)
    return reputation.sparkSession.read.parquet(out_path)
