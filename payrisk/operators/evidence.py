"""A reason per dimension that quotes the numbers behind its risk."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _num(c: Column, fmt: str = "%.4f") -> Column:
    return F.coalesce(F.format_string(fmt, c), F.lit("n/a"))


def with_evidence(df: DataFrame) -> DataFrame:
    """Add behavioral_reason, temporal_reason, geo_reason and device_reason to a scored table."""
    behavioral = F.format_string(
        "amount %s vs history mean %s, sd %s over %s amounts (z %s); cvv '%s' risk %s; account age %s days risk %s; "
        "recent rejects %s risk %s",
        _num(F.col("amount"), "%.2f"),
        _num(F.col("p_amt_mean"), "%.2f"),
        _num(F.col("p_amt_sd"), "%.2f"),
        F.col("p_amt_n").cast("string"),
        _num(F.col("z")),
        F.coalesce(F.col("cvv_result"), F.lit("")),
        _num(F.col("cvv_risk")),
        F.coalesce(F.col("account_age").cast("string"), F.lit("n/a")),
        _num(F.col("age_risk")),
        F.coalesce(F.col("recent_rejects").cast("string"), F.lit("n/a")),
        _num(F.col("rejects_risk")),
    )
    temporal = F.format_string(
        "hour %s vs mean history hour %s over %s hours (%s in this hour); deviation risk %s, rarity risk %s",
        F.coalesce(F.col("hour").cast("string"), F.lit("n/a")),
        _num(F.col("mean_hour"), "%.2f"),
        F.col("hour_rows").cast("string"),
        F.coalesce(F.col("p_same_hour").cast("string"), F.lit("n/a")),
        _num(F.col("deviation_risk")),
        _num(F.col("rarity_risk")),
    )
    geo = F.format_string(
        "location '%s' is %s km from the nearest past location (risk %s); speed from previous %s km/h (risk %s); "
        "%s distinct of %s countries (risk %s)",
        F.coalesce(F.col("location"), F.lit("")),
        _num(F.col("km"), "%.1f"),
        _num(F.col("distance_risk")),
        _num(F.col("kmh"), "%.1f"),
        _num(F.col("travel_risk")),
        F.col("distinct_countries").cast("string"),
        F.col("present").cast("string"),
        _num(F.col("mismatch_risk")),
    )
    device = F.format_string(
        "device '%s' used %s of %s times (entropy %s bits, novelty %s, rarity %s); proxy %s; browser risk %s; "
        "device type risk %s",
        F.coalesce(F.col("device_id"), F.lit("")),
        F.coalesce(F.col("same_device_rows").cast("string"), F.lit("n/a")),
        F.coalesce(F.col("device_rows").cast("string"), F.lit("n/a")),
        _num(F.col("entropy_bits")),
        _num(F.col("novelty_risk")),
        _num(F.col("device_rarity_risk")),
        _num(F.col("proxy_risk"), "%.0f"),
        _num(F.col("browser_risk"), "%.0f"),
        _num(F.col("device_type_risk"), "%.0f"),
    )
    return df.withColumns(
        {"behavioral_reason": behavioral, "temporal_reason": temporal, "geo_reason": geo, "device_reason": device}
    )
