"""As-of joins: for every row the fact of its key that was last known at the row's time.

Rows and facts are sorted together once, and the latest fact is carried along; no pairs are made.
The timeline of each key is cut into spans that run in parallel, and a span starts with the last
fact of the spans before it. So no task holds a whole busy key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_fact(rows: DataFrame, facts: DataFrame, row_at: Column, fact_at: Column, key: str, span: int) -> DataFrame:
    """`rows` with `fact`: the row of `facts` with the same `key` and the greatest time not after the row's own.

    Times are whole numbers; negated ones on both sides give the earliest fact not before a row.
    `span` is the length of the stretches that keys are cut into. `fact` is a struct of all columns of
    `facts`, from one of them if several share the time. It is null without such a fact, and for
    rows without a key or time. Facts without a key or time count for nothing; repeated rows stay.
    """
    empty_row, empty_fact = (F.lit(None).cast(df.select(F.struct("*").alias("s")).schema["s"].dataType) for df in (rows, facts))
    asked = rows.select(F.col(key).alias("key"), row_at.cast("long").alias("at"), F.lit(1).alias("asks"), F.struct("*").alias("row"), empty_fact.alias("known"))
    told = facts.select(F.col(key).alias("key"), fact_at.cast("long").alias("at"), F.lit(0).alias("asks"), empty_row.alias("row"), F.struct("*").alias("known"))
    placed = F.col("key").isNotNull() & F.col("at").isNotNull()
    both = asked.where(placed).unionByName(told.where(placed)).withColumn("span", F.floor(F.col("at") / span))

    before = Window.partitionBy("key", "span").orderBy("at", "asks").rowsBetween(Window.unboundedPreceding, 0)
    within = both.withColumn("within", F.last("known", ignorenulls=True).over(before)).where("asks = 1")
    ends = both.groupBy("key", "span").agg(F.max_by("known", F.when(F.col("asks") == 0, F.col("at"))).alias("end"))
    earlier = Window.partitionBy("key").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("key", "span", F.last("end", ignorenulls=True).over(earlier).alias("carried"))
    found = within.join(carried, ["key", "span"]).select("row.*", F.coalesce("within", "carried").alias("fact"))
    return found.unionByName(asked.where(~placed).select("row.*", empty_fact.alias("fact")))
