"""Interleaving of sources by target weights with Pfair scheduling, in DataFrame operations only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from payrisk.llm.storage import number_rows, save, unused

#: Shares of the sources are whole numbers out of about this many, so that they are exact over all slots.
SHARE_UNITS = 1 << 30


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda s, n: s + n)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is worked out once, however often `body` names it."""
    return F.transform(F.array(value), body)[0]


def _counts_after(weights: Column, at: Column) -> Column:
    """Blocks that each source has had after `at` slots: its share, rounded down or up, and `at` in all.

    A source between two blocks is in the middle of its next one, which was released and isn't due yet.
    Which of those blocks come before `at` is a small schedule of its own. The slots before `at` can't
    hold more blocks of late release than fluid shares would, nor those after it more blocks of
    early deadline. Both bounds are windows for unit jobs, so the earliest deadline first meets them, and any
    two such points in time have a schedule between them that keeps every source within a block of its share.
    """
    def choose(total: Column) -> Column:
        halves = F.transform(weights, lambda w, i: F.struct(
            i.alias("source"), (w * at % total).alias("part"),
            F.when(w > 0, _div(_div(w * at, total) * total, w)).alias("released"),
            F.when(w > 0, _div((_div(w * at, total) + 1) * total + w - 1, w)).alias("due"),
        ))
        return _let(F.filter(halves, lambda h: h["part"] > 0), lambda begun: _let(_div(_total(F.transform(begun, lambda h: h["part"])), total), lambda room: pick(begun, room, total)))

    def pick(begun: Column, room: Column, total: Column) -> Column:
        later = lambda h: _total(F.transform(begun, lambda o: F.when(o["released"] >= h["released"], o["part"]).otherwise(0)))
        sooner = lambda h: _total(F.transform(begun, lambda o: F.when(o["due"] <= h["due"], total - o["part"]).otherwise(0)))
        jobs = F.transform(begun, lambda h: F.struct(
            _div(sooner(h) + total - 1, total).alias("last"), h["source"].alias("source"), (room - _div(later(h) + total - 1, total) + 1).alias("first"),
        ))
        slots = F.when(room > 0, F.sequence(F.lit(1).cast("long"), room)).otherwise(F.array().cast("array<bigint>"))
        return _let(jobs, lambda jobs: F.aggregate(slots, F.array().cast("array<int>"), lambda taken, slot: F.concat(taken, F.array(
            F.array_min(F.filter(jobs, lambda j: (j["first"] <= slot) & ~F.array_contains(taken, j["source"])))["source"]
        ))))

    return _let(_total(weights), lambda total: _let(choose(total), lambda early: F.transform(
        weights, lambda w, i: _div(w * at, total) + F.array_contains(early, i).cast("long")
    )))


def _stretches(blocks: Column, weights: Column) -> Column:
    """Stretches of slots in which the same sources have blocks left, as an array.

    A stretch has `first_slot`, the blocks `done` before it, the `weights` (0 for sources that have run out), its
    number of `slots` and `rest`: sources that give their last block right after these slots.
    """
    def stretch(state: Column, _: Column) -> Column:
        left = F.transform(blocks, lambda b, i: b - state["done"][i])
        return _let(left, lambda left: _let(
            F.transform(weights, lambda w, i: F.when(left[i] > 0, w).otherwise(0)),
            lambda active: _let(_total(active), lambda total: F.when(total == 0, state).otherwise(cut(state, left, active, total))),
        ))

    def cut(state: Column, left: Column, active: Column, total: Column) -> Column:
        lasts = F.transform(active, lambda w, i: F.when(w > 0, _div(left[i] * total, w)))
        return _let(lasts, lambda lasts: _let(F.array_min(lasts), lambda slots: _let(_counts_after(active, slots), lambda counts: _let(
            F.filter(F.transform(lasts, lambda last, i: F.when((last == slots) & (counts[i] < left[i]), i)), lambda i: i.isNotNull()),
            lambda rest: F.struct(
                F.transform(state["done"], lambda d, i: d + counts[i] + F.array_contains(rest, i).cast("long")).alias("done"),
                (state["slot"] + slots + F.size(rest)).alias("slot"),
                F.concat(state["found"], F.array(F.struct(
                    state["slot"].alias("first_slot"), state["done"].alias("done"), active.alias("weights"), slots.alias("slots"), rest.alias("rest"),
                ))).alias("found"),
            ),
        ))))

    start = F.struct(
        F.transform(blocks, lambda b: F.lit(0).cast("long")).alias("done"), F.lit(0).cast("long").alias("slot"),
        F.array().cast("array<struct<first_slot:bigint,done:array<bigint>,weights:array<bigint>,slots:bigint,rest:array<int>>>").alias("found"),
    )
    return F.aggregate(blocks, start, stretch, lambda s: s["found"])


def _earliest_deadline_first(weights: Column, begin: Column, end: Column, before: Column, after: Column) -> Column:
    """(source, block) by slot from `begin` to `end`, given each source's blocks `before` and `after` these slots.

    Block j of a source with share w is released at slot j / w, rounded down, and due by (j + 1) / w, rounded
    up. Every slot goes to the released block that is due first, so after every slot each source is less
    than one block away from its share.
    """
    def schedule(total: Column) -> Column:
        def slot(state: Column, at: Column) -> Column:
            due = F.transform(weights, lambda w, i: F.when(
                (state["done"][i] < after[i]) & (_div(state["done"][i] * total, w) <= at),
                F.struct(_div((state["done"][i] + 1) * total + w - 1, w).alias("due"), i.alias("source"), state["done"][i].alias("block")),
            ))
            return _let(F.array_min(due), lambda pick: F.struct(
                F.transform(state["done"], lambda d, i: d + (i == pick["source"]).cast("long")).alias("done"),
                F.concat(state["order"], F.array(F.struct(pick["source"].alias("source"), pick["block"].alias("block")))).alias("order"),
            ))

        start = F.struct(before.alias("done"), F.array().cast("array<struct<source:int,block:bigint>>").alias("order"))
        return F.aggregate(F.sequence(begin, end - 1), start, slot, lambda s: s["order"])

    return _let(_total(weights), schedule)


def mix(docs: DataFrame, weights: DataFrame | None = None, block_chars: int = 65_536, round_blocks: int = 1024, seed: int = 42) -> DataFrame:
    """(doc_id, source, block, slot, place): where every document stands in the mixed order.

    Each source's documents are laid end to end in random order (by a hash of doc_id) and cut
    into blocks of `block_chars` characters; a document belongs to the block it begins in.
    `weights` has (source, weight > 0); by default the weights are tempered sizes. Up to any `slot` no
    source is a block or more away from its target. A source that runs out leaves its slots to
    the others, whose targets count from there; no document is dropped or repeated. Sort by (slot, place) to
    read in mixed order.

    Slots are scheduled in rounds of about `round_blocks`, side by side. A source with less than one block a
    round gets one, also one without a weight. A null text has no characters; each document counts one more,
    so that empty ones have a place too. A null source is a source of its own. Rows that repeat a doc_id are
    kept. An empty table gives an empty result. The number of sources is that of the mixture, not of the
    rows: planning takes about the cube of it, and every round holds a few numbers for each source.
    """
    rows = save(
        docs.select("doc_id", "source", (F.coalesce(F.length("text"), F.lit(0)) + 1).cast("long").alias("size"), F.xxhash64(F.lit(seed), "doc_id").alias("rank")),
        "mix-sizes",
    )
    # Hash ranges make a source's order a concatenation of buckets: sums over buckets are
    # prefixed first, so no task sorts a whole source.
    buckets = max(256, rows.count() // 50_000)
    bucket = F.floor((F.shiftrightunsigned("rank", 1) / F.lit(float(1 << 63))) * buckets)
    rows = rows.withColumn("bucket", F.least(bucket, F.lit(buckets - 1)))
    sums = rows.groupBy("source", "bucket").agg(F.sum("size").alias("size"))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = save(sums.select("source", "bucket", "size", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before")), "mix-buckets")

    blocks = sums.groupBy("source").agg(F.ceil(F.sum("size") / block_chars).alias("blocks"))
    if weights is None:
        weights = sums.groupBy("source").agg(F.sqrt(F.sum("size").cast("double")).alias("weight"))
    given = weights.groupBy(F.col("source").alias("named")).agg(F.max("weight").alias("weight"))
    known = blocks.join(given, F.col("source").eqNullSafe(F.col("named")), "left").select("source", "blocks", F.coalesce("weight", F.lit(1e-9)).alias("weight"))
    everything = Window.partitionBy(F.lit(0))
    units = F.greatest(F.round(F.col("weight") / F.sum("weight").over(everything) * SHARE_UNITS).cast("long"), F.lit(SHARE_UNITS // round_blocks))
    plan = save(known.select("source", "blocks", units.alias("share"), (F.row_number().over(everything.orderBy("source")) - 1).alias("index")), "mix-shares")

    sources = plan.agg(F.array_sort(F.collect_list(F.struct("index", "blocks", "share"))).alias("sources"))
    found = save(sources.select(F.inline(_stretches(F.col("sources.blocks"), F.col("sources.share")))), "mix-stretches")
    # A round is long enough for a whole block of every source, so counts never fall from one to the next.
    length = F.greatest(F.lit(round_blocks).cast("long"), F.ceil(_total(F.col("weights")) / F.array_min(F.filter("weights", lambda w: w > 0))))
    rounds = (
        found.where("slots > 0").withColumn("length", length)
        .withColumn("rounds", F.greatest(F.lit(1).cast("long"), _div(F.col("slots"), F.col("length"))))
        .select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("rounds") - 1)).alias("round"))
        .withColumn("begin", F.col("round") * F.col("length"))
        .withColumn("end", F.when(F.col("round") == F.col("rounds") - 1, F.col("slots")).otherwise(F.col("begin") + F.col("length")))
        .select("first_slot", "done", "weights", "begin", "end")
        .repartition("first_slot", "begin")
    )
    order = _let(_counts_after(F.col("weights"), F.col("begin")), lambda before: _let(
        _counts_after(F.col("weights"), F.col("end")),
        lambda after: _earliest_deadline_first(F.col("weights"), F.col("begin"), F.col("end"), before, after),
    ))
    taken = rounds.select("done", (F.col("first_slot") + F.col("begin")).alias("from"), F.posexplode(order).alias("at", "taken")).select(
        F.col("taken.source").alias("taker"), (F.get("done", F.col("taken.source")) + F.col("taken.block")).alias("taken"), (F.col("from") + F.col("at")).alias("slot")
    )
    # The last block of a source that runs out is the one before its end.
    ends = found.select("first_slot", "slots", F.posexplode("rest").alias("at", "taker")).select("taker", (F.col("first_slot") + F.col("slots") + F.col("at")).alias("slot"))
    ends = ends.join(plan, F.col("taker") == F.col("index")).select("taker", (F.col("blocks") - 1).alias("taken"), "slot")
    slots = save(taken.unionByName(ends), "mix-slots")

    within = Window.partitionBy("source", "bucket").orderBy("rank", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("before") + F.coalesce(F.sum("size").over(within), F.lit(0))
    prefix = sums.select(F.col("source").alias("named"), F.col("bucket").alias("numbered"), "before")
    placed = (
        rows.join(prefix, F.col("source").eqNullSafe(F.col("named")) & (F.col("bucket") == F.col("numbered")))
        .select("doc_id", "source", start.alias("place"))
        .withColumn("block", F.floor(F.col("place") / block_chars))
    )
    numbered = plan.select(F.col("source").alias("named"), "index")
    placed = placed.join(numbered, F.col("source").eqNullSafe(F.col("named")))
    return placed.join(slots, (F.col("index") == F.col("taker")) & (F.col("block") == F.col("taken"))).select("doc_id", "source", "block", "slot", "place")


def in_mixed_order(docs: DataFrame, slot_name: str | None = None, **settings) -> DataFrame:
    """All documents, range-partitioned and sorted by their slot, so that written files follow the mixture.

    Every row has a place of its own, whatever its doc_id. Readers may take files in any order: `slot_name`
    names a column that keeps each row's slot.
    """
    slot, place = (unused(c, docs.columns) for c in ("slot", "place"))
    numbered, row = number_rows(docs)
    order = mix(numbered.select(F.col(row).alias("doc_id"), "source", "text"), **settings)
    order = order.select(F.col("doc_id").alias(row), F.col("slot").alias(slot), F.col("place").alias(place))
    return numbered.join(order, row).repartitionByRange(slot, place, F.xxhash64("text")).sortWithinPartitions(slot, place).select(
        *(c for c in docs.columns if c != slot_name), *([F.col(slot).alias(slot_name)] if slot_name else [])
    )
