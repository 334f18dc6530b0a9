"""Allow and block rules for page addresses by a sort-merge range join, in DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from payrisk.llm.storage import save

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Sorts after every character that an address can hold.
_LAST = "\U0010ffff"


def address_parts(url: Column) -> tuple[Column, Column]:
    """(host, path): host after the first "://" up to "/", "?", "#" or the end, with A-Z lower-cased; path from there up to "?" or "#".

    Both are empty for a null address or one without "://".
    """
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise(F.lit(""))
    place = F.regexp_extract(rest, r"(?s)^([^?#]*)", 1)
    host = F.substring_index(place, "/", 1)
    return F.translate(host, _UPPER, _LOWER), F.substr(place, F.length(host) + 1)


def _reversed(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")


def judge_addresses(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """`pages` with host, path, rule and verdict: the verdict of the longest rule that fits `url`.

    `rules` has (host, path, verdict). A rule fits its host and all subdomains if the path
    starts with the rule's. Its canonical key is the reversed host and the path, and the
    addresses it fits on one host are the interval of keys that begin with it. Every page
    gives a key for each domain above it that has rules. Rule starts, rule ends and page keys
    are then swept in sorted order: starts and ends raise and lower the depth, and the
    innermost rule open at a key is the latest one started at the key's depth, as intervals
    are nested. Over the domains of a page the longest rule wins, and `default` holds where
    none fits.

    A domain with many pages is swept in several shares, each with that domain's own rules.
    Hosts of rules are lower-cased; of rules with one key the first verdict in order counts;
    null hosts or paths of rules are empty. Null addresses have an empty host and path, which
    only a rule without host could fit. Repeated pages are judged each; columns of `pages`
    named like the results are replaced.
    """
    spark = pages.sparkSession
    results = ("host", "path", "rule", "verdict")
    host, path = address_parts(F.col("url"))
    pages = pages.drop(*results).select("*", host.alias("host"), path.alias("path"))
    seen = save(pages.select("host", "path").distinct(), "addresses")

    rules = (
        rules.select(F.translate(F.coalesce("host", F.lit("")), _UPPER, _LOWER).alias("domain"), F.coalesce("path", F.lit("")).alias("begin"), "verdict")
        .groupBy("domain", "begin").agg(F.min("verdict").alias("verdict"))
    )
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, n, F.size(labels)), "."))
    keys = seen.select("host", "path", F.explode(above).alias("domain")).join(rules.select("domain").distinct(), "domain")
    keys = save(keys, "addresses-by-domain")

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    share_rows = max(1, keys.count() // tasks)
    shares = keys.groupBy("domain").agg(F.ceil(F.count(F.lit(1)) / share_rows).cast("int").alias("shares"))
    points = keys.join(F.broadcast(shares), "domain").select(
        "domain", F.pmod(F.xxhash64("host", "path"), F.col("shares")).cast("int").alias("share"),
        F.concat(_reversed(F.col("domain")), "path").alias("key"), F.lit(1).alias("kind"), "host", "path",
        *(F.lit(None).cast("string").alias(c) for c in ("rule", "verdict")),
    )
    start = F.concat(_reversed(F.col("domain")), "begin")
    ends = rules.join(F.broadcast(shares), "domain").select(
        "domain", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"),
        F.inline(F.array(
            F.struct(start.alias("key"), F.lit(0).alias("kind"), F.concat("domain", "begin").alias("rule"), "verdict"),
            F.struct(F.concat(start, F.lit(_LAST)).alias("key"), F.lit(2).alias("kind"), F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict")),
        )),
    )
    swept = Window.partitionBy("domain", "share").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    events = points.unionByName(ends, allowMissingColumns=True).withColumn(
        "depth", F.sum(F.when(F.col("kind") == 0, 1).when(F.col("kind") == 2, -1).otherwise(0)).over(swept)
    )
    level = Window.partitionBy("domain", "share", "depth").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    opened = F.last(F.when(F.col("kind") == 0, F.struct("rule", "verdict")), ignorenulls=True).over(level)
    found = (
        events.select("host", "path", "kind", "depth", opened.alias("open")).where("kind = 1 and depth > 0")
        .groupBy("host", "path").agg(F.max(F.struct(F.length("open.rule").alias("size"), F.col("open.rule").alias("rule"), F.col("open.verdict").alias("verdict"))).alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )
    kept = [c for c in pages.columns if c not in results]
    return pages.join(found, ["host", "path"], "left").select(*kept, "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
