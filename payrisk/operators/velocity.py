"""Look-back windows over each customer's own timeline (spending velocity, rolling averages).

A window partitioned by customer would put a hot customer's whole timeline in
one task.  Instead the timeline is cut into fixed time chunks; every row is
processed in its own chunk, and rows within the look-back of the next chunk's
start are copied into that chunk as context.  Each task then holds one chunk
of one customer, and the result is exact for any look-back no longer than the
chunk.

What a look-back holds is the running total up to the row less the running
total up to where the look-back begins. Both only ever grow along the timeline,
so a busy customer's rows are each read once, not once for every later row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

_US_PER_SECOND = 1_000_000
#: Amounts below this are summed exactly, as decimals of ten places.
_EXACT_BELOW = 1e15


def _epoch_us(ts: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def _lookback(value: Column, part: WindowSpec, length_us: int) -> Column:
    """Sum of `value` over the rows of `part` less than `length_us` + 1 and more than 0 microseconds earlier."""
    total = F.sum(value).over(part.rangeBetween(Window.unboundedPreceding, -1))
    before = F.sum(value).over(part.rangeBetween(Window.unboundedPreceding, -length_us - 1))
    return F.coalesce(total, F.lit(0)) - F.coalesce(before, F.lit(0))


def lookback_sums(
    df: DataFrame,
    lookbacks: dict[str, int],
    chunk_seconds: int,
) -> DataFrame:
    """Per row, count and amount sum of the customer's other-id rows with ts in [ts - L, ts) for each L.

    `df` needs customer_id, transaction_id, ts and amount; all its columns are kept.
    `lookbacks` maps an output suffix to L in seconds (each at most `chunk_seconds`).
    Adds `count_<s>`, `amount_<s>` and `amounts_<s>` (count of non-null amounts); null when
    ts or customer_id is null.
    """
    if any(v > chunk_seconds for v in lookbacks.values()):
        raise ValueError("every look-back must fit in one chunk")
    chunk_us = chunk_seconds * _US_PER_SECOND
    longest_us = max(lookbacks.values()) * _US_PER_SECOND
    keyed = F.col("customer_id").isNotNull() & F.col("ts").isNotNull()
    base = df.where(keyed).withColumn("_t", _epoch_us(F.col("ts")))
    base = base.withColumn("_chunk", F.floor(F.col("_t") / F.lit(chunk_us)).cast("long"))
    own = base.withColumn("_own", F.lit(True))
    # Rows near the end of a chunk also serve as look-back context for the next chunk.
    context = (
        base.where(F.col("_t") >= (F.col("_chunk") + 1) * F.lit(chunk_us) - F.lit(longest_us))
        .withColumn("_chunk", F.col("_chunk") + 1)
        .withColumn("_own", F.lit(False))
    )
    both = own.unionByName(context)
    part = Window.partitionBy("customer_id", "_chunk").orderBy("_t")
    part_id = Window.partitionBy("customer_id", "_chunk", "transaction_id").orderBy("_t")
    # Very large and non-finite amounts are summed apart, so that they blur no look-back without them.
    amount = F.col("amount")
    exact = F.when(F.abs(amount) < _EXACT_BELOW, amount).try_cast("decimal(28,10)")
    large = F.when(amount.isNotNull() & exact.isNull(), amount)
    cols = {}
    for suffix, seconds in lookbacks.items():

        def others(value: Column) -> Column:
            """Everything in the look-back, less the rows of the row's own id."""
            return _lookback(value, part, seconds * _US_PER_SECOND) - _lookback(value, part_id, seconds * _US_PER_SECOND)

        cols[f"count_{suffix}"] = others(F.lit(1))
        cols[f"amounts_{suffix}"] = others(amount.isNotNull().cast("int"))
        some_large = others(large.isNotNull().cast("int")) > 0
        cols[f"amount_{suffix}"] = others(exact).cast("double") + F.when(some_large, others(large)).otherwise(0.0)
    done = both.withColumns(cols).where(F.col("_own")).drop("_own", "_chunk", "_t")
    rest = df.where(~keyed | F.col("customer_id").isNull() | F.col("ts").isNull())
    for c, expr in cols.items():
        rest = rest.withColumn(c, F.lit(None).cast("double" if c.startswith("amount_") else "long"))
    return done.unionByName(rest)


def spending_velocity(history: DataFrame, chunk_seconds: int = 7 * 86400) -> DataFrame:
    """Per row: count and amount of the customer's other-id rows in the preceding hour and day."""
    out = lookback_sums(history, {"1h": 3600, "24h": 86400}, chunk_seconds)
    return out.select(
        "transaction_id",
        F.col("count_1h").cast("long").alias("count_1h"),
        F.col("amount_1h").alias("amount_1h"),
        F.col("count_24h").cast("long").alias("count_24h"),
        F.col("amount_24h").alias("amount_24h"),
    )


def rolling_amount_average(history: DataFrame, chunk_seconds: int = 28 * 86400) -> DataFrame:
    """Per row: mean amount of the customer's other-id rows in the preceding 7 days, and the ratio to it."""
    out = lookback_sums(history, {"7d": 7 * 86400}, chunk_seconds)
    n = F.coalesce(F.col("amounts_7d"), F.lit(0)).cast("long")
    mean = F.when(n > 0, F.col("amount_7d") / n)
    return out.select(
        "transaction_id",
        n.alias("rolling_rows"),
        mean.alias("rolling_mean"),
        F.when(mean != 0, F.col("amount") / mean).alias("amount_ratio"),
    )
