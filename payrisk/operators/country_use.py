"""How usual an IP country is for a location and for a device, over everybody's transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from payrisk.functions.columns import present_text, strip_ws
from payrisk.sources.history_sql import NORMALIZED_CTE

#: Reference statement (DuckDB dialect) over the given tables: a literal self-join.
IP_CORRELATION_SQL = f"""WITH {NORMALIZED_CTE},
typed AS (
    SELECT transaction_id,
           CASE WHEN upper(trim(ip_country)) NOT IN ('', 'UNKNOWN') THEN upper(trim(ip_country)) END AS country,
           CASE WHEN lower(trim(location)) NOT IN ('', 'unknown') THEN location END AS location,
           CASE WHEN lower(trim(device_id)) NOT IN ('', 'unknown') THEN device_id END AS device
    FROM normalized),
counted AS (
    SELECT transaction_id, country, location, device,
           (SELECT count(*) FROM typed o WHERE o.location = t.location AND o.transaction_id <> t.transaction_id AND o.country IS NOT NULL) AS l,
           (SELECT count(*) FROM typed o WHERE o.location = t.location AND o.transaction_id <> t.transaction_id AND o.country = t.country) AS lc,
           (SELECT count(*) FROM typed o WHERE o.device = t.device AND o.transaction_id <> t.transaction_id AND o.country IS NOT NULL) AS d,
           (SELECT count(*) FROM typed o WHERE o.device = t.device AND o.transaction_id <> t.transaction_id AND o.country = t.country) AS dc
    FROM typed t)
SELECT transaction_id,
       CASE WHEN location IS NOT NULL THEN l END AS location_rows, CASE WHEN location IS NOT NULL AND country IS NOT NULL AND l > 0 THEN lc / l END AS location_share,
       CASE WHEN device IS NOT NULL THEN d END AS device_rows, CASE WHEN device IS NOT NULL AND country IS NOT NULL AND d > 0 THEN dc / d END AS device_share
FROM counted
"""


def ip_correlation(history: DataFrame) -> DataFrame:
    """Per transaction: other ids' rows at its location and on its device, and the share of them from its IP country.

    Every row of `history` (which is read several times) gives one row. Rows without a country don't count. Totals come from
    partial sums per place or device and country. A row's own id is taken off them: one row for most, and
    a small table of counts for ids that occur more than once. So no pair of rows is ever formed, and the rows of a
    busy place meet one line of the totals, by joins that can be split.
    """
    country = F.upper(strip_ws("ip_country"))
    rows = history.select(
        "transaction_id", F.when(~country.isin("", "UNKNOWN"), country).alias("country"),
        present_text("location").alias("location"), present_text("device_id").alias("device"),
    )
    parts = ["transaction_id", "country", "location", "device"]
    alike = rows.groupBy(*parts).agg(F.count(F.lit(1)).alias("n"))
    seen = F.when(F.col("country").isNotNull(), F.col("n")).otherwise(0)
    own = {}
    for key in ("location", "device"):
        own[f"own_{key}"] = F.sum(seen).over(Window.partitionBy("transaction_id", key))
        own[f"own_{key}_country"] = F.sum(seen).over(Window.partitionBy("transaction_id", key, "country"))
    repeated = alike.withColumns({"rows": F.sum("n").over(Window.partitionBy("transaction_id")), **own}).where("rows > 1")
    repeated = repeated.select(*(F.col(c).alias(f"_{c}") for c in parts), *own)
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in parts]
    found = rows.join(repeated, same, "left")
    found = found.withColumns({c: F.coalesce(c, F.col("country").isNotNull().cast("long")) for c in own})

    for key in ("location", "device"):
        totals = rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key"), F.col("country").alias("_of")).agg(F.count("country").alias(f"all_{key}_country"))
        totals = totals.withColumn(f"all_{key}", F.sum(f"all_{key}_country").over(Window.partitionBy("_key")))
        found = found.join(totals, (F.col(key) == F.col("_key")) & F.col("country").eqNullSafe(F.col("_of")), "left").drop("_key", "_of")
        others = F.col(f"all_{key}") - F.col(f"own_{key}")
        share = (F.col(f"all_{key}_country") - F.col(f"own_{key}_country")) / F.when(others > 0, others)
        found = found.withColumns({f"{key}_rows": others, f"{key}_share": F.when(F.col("country").isNotNull(), share)})
    return found.select("transaction_id", "location_rows", "location_share", "device_rows", "device_share")
