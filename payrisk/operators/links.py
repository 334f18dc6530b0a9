"""Customers that belong together because they share devices or addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.functions.columns import present_text
from payrisk.operators.components import connected_components
from payrisk.operators.skew import stage

_OCTET = "(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
#: Four numbers from 0 to 255 joined by dots.
FULL_ADDRESS = rf"^{_OCTET}(\.{_OCTET}){{3}}$"


def linked_customers(history: DataFrame) -> DataFrame:
    """(customer_id, group_id, group_customers, group_rows, group_frauds): one row per customer.

    Customers are linked when they use the same device (blank and unknown ones link nobody) or
    the same full IP address; a group holds all that are linked directly or through others.
    It is named after its smallest customer_id. Rows and frauds of a group count repeats. Rows
    without a customer are left out.
    """
    rows = history.where(F.col("customer_id").isNotNull())
    customers = stage(
        rows.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("is_fraud") == 1).alias("frauds")), "customers", spread=False
    )
    device = F.struct(F.lit("device").alias("kind"), present_text("device_id").alias("value"))
    address = F.struct(F.lit("address").alias("kind"), F.when(F.col("ip_address").rlike(FULL_ADDRESS), F.col("ip_address")).alias("value"))
    uses = stage(
        rows.select("customer_id", F.inline(F.array(device, address))).where(F.col("value").isNotNull()).distinct(), "shared-uses", spread=False
    )
    # Everyone who uses a thing is linked with its first user: as many links as uses, not pairs.
    first = uses.groupBy("kind", "value").agg(F.min("customer_id").alias("first"), F.count(F.lit(1)).alias("users")).where("users > 1")
    links = uses.join(first, ["kind", "value"]).select(F.col("customer_id").alias("a"), F.col("first").alias("b"))
    groups = connected_components(links).withColumnsRenamed({"id": "customer_id", "component_id": "group_id"})
    grouped = customers.join(groups, "customer_id", "left").withColumn("group_id", F.coalesce("group_id", "customer_id"))
    sizes = grouped.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("group_customers"), F.sum("rows").alias("group_rows"), F.sum("frauds").alias("group_frauds")
    )
    return grouped.select("customer_id", "group_id").join(sizes, "group_id").select(
        "customer_id", "group_id", "group_customers", "group_rows", "group_frauds"
    )
