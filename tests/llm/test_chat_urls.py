"""Chat formatting by exact round trips, and address rules against a plain scan of all rules."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from payrisk.llm.chat import canonical_turns, escape, format_chats, read_turns, records_of_turns, unescape
from payrisk.llm.url_rules import judge_addresses

#: Made-up texts that hold the template's control strings, escaped ones and other odd content.
TEXTS = ["", "plain", "<turn user>\nhi</turn>\n", "<\\turn", "<\\\\/turn> </turn>", "\\", "a\n\nb\u2028c\té😀", '{"role": "user"}', "<<turn<turn", "$1 \\$1", " x "]


def test_escaping_is_reversible(spark):
    frame = spark.createDataFrame([(t,) for t in TEXTS], "t string").select("t", escape(F.col("t")).alias("e"))
    for row in frame.select("*", unescape(F.col("e")).alias("u")).collect():
        assert row.u == row.t
        assert "<turn" not in row.e and "</turn" not in row.e


def test_layouts_give_the_same_turns(spark):
    turns = [("user", t) if k % 2 == 0 else ("assistant", t) for k, t in enumerate(TEXTS)]
    records = [
        json.dumps({"messages": [{"role": r, "content": t} for r, t in turns]}),
        json.dumps({"conversations": [{"from": {"user": "human", "assistant": "gpt"}[r], "value": t} for r, t in turns]}, ensure_ascii=False),
        json.dumps({"completion": TEXTS[4], "prompt": None}), json.dumps({"instruction": TEXTS[2], "output": TEXTS[4]}),
        json.dumps({"unknown": 1}), "[1]", "not json", None, "{}",
    ]
    frame = spark.createDataFrame(list(enumerate(records)), "id int, record string")
    found = {r.id: None if r.turns is None else [tuple(t) for t in r.turns] for r in canonical_turns(frame).collect()}
    assert found[0] == found[1] == turns
    assert found[2] == [("user", ""), ("assistant", TEXTS[4])]
    assert found[3] == [("user", TEXTS[2]), ("assistant", TEXTS[4])]
    assert all(found[k] is None for k in range(4, 9))
    formatted = format_chats(frame).withColumn("turns", read_turns(F.col("formatted")))
    for row in formatted.where("formatted is not null").collect():
        assert [tuple(t) for t in row.turns] == found[row.id]
        learned = [row.formatted[s.start : s.start + s.length] for s in row.loss]
        expected = [t for r, t in found[row.id] if r == "assistant"]
        assert [r.u for r in spark.createDataFrame([(k, t) for k, t in enumerate(learned)], "k int, t string").select("k", unescape(F.col("t")).alias("u")).orderBy("k").collect()] == expected


def test_texts_that_hold_json_lists_stay_texts(spark):
    """Made-up exchanges whose texts are JSON lists, and turns that are written as text."""
    texts = ['[{"name": "x"}]', '[{"role": "user", "content": "y"}]', "[]", "[1]", '{"a": [{"b": 1}]}', "plain"]
    pairs = [(a, b) for a in texts for b in texts]
    records = [json.dumps({"prompt": a, "completion": b}) for a, b in pairs]
    records += [json.dumps({"messages": texts[1]}), json.dumps({"prompt": "x", "completion": [{"name": "x"}]})]
    found = {r.id: r.turns for r in canonical_turns(spark.createDataFrame(list(enumerate(records)), "id int, record string")).collect()}
    assert [[tuple(t) for t in found[k] or []] for k in range(len(pairs))] == [[("user", a), ("assistant", b)] for a, b in pairs]
    assert [tuple(t) for t in found[len(pairs)]] == [("user", "y")]
    assert found[len(pairs) + 1] is None


def test_turn_rows_become_records_in_order(spark):
    rows = [(1, 1, "assistant", None), (1, 0, "user", "q"), (2, 0, None, "x"), (1, 1, "assistant", None), (3, None, "odd >\nrole", "y")]
    found = format_chats(records_of_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    turns = {r.conv_id: [tuple(t) for t in r.t] for r in found.select("conv_id", read_turns(F.col("formatted")).alias("t")).collect()}
    assert turns == {1: [("user", "q"), ("assistant", ""), ("assistant", "")], 2: [("", "x")], 3: [("odd >\nrole", "y")]}


def test_longest_fitting_rule_wins(spark):
    rules = [
        ("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.net", "/en/old", "block"), ("a.example.net", "/e", "allow"), ("org", "/fr/", "allow"),
        ("EXAMPLE.org", "", "block"), ("example.org", "/fr", "allow"), ("example.org", "/fr", "block"), ("com", "/x?y", "block"),
    ]
    urls = [
        f"{scheme}{host}{path}"
        for scheme in ("http://", "HTTPS://", "")
        for host in ("example.net", "b.A.Example.net", "notexample.net", "example.org", "w.example.org", "net", "", "x.com:80", "org.")
        for path in ("", "/", "/en", "/en/", "/en/old/1?u=://v", "/eN/", "/fr/#t", "/fr", "?q", "#/fr/", "/x?y", "/\u00e9")
    ]
    urls += [None, "", "://", "http://a://b"] + ["http://example.net/en/1"] * 300

    def judge(url: str | None) -> tuple:
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        place = rest.split("?")[0].split("#")[0]
        host, slash, path = place.partition("/")
        host, path = host.lower(), slash + path
        fits = [(len(h + p), h + p, v) for (h, p), v in best.items() if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (host, path, *(max(fits)[1:] if fits else (None, "allow")))

    best: dict = {}
    for h, p, v in rules:
        best[h.lower(), p] = min(v, best.get((h.lower(), p), v))
    pages = spark.createDataFrame([(k, u, "clash") for k, u in enumerate(urls)], "page_id long, url string, rule string")
    found = judge_addresses(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found.collect()} == {k: judge(u) for k, u in enumerate(urls)}
    assert judge_addresses(pages.where("false"), spark.createDataFrame(rules, "host string, path string, verdict string")).count() == 0


def test_very_long_texts_are_kept(spark):
    """A text longer than a JSON parser takes by default, in turn lists and in prompt pairs."""
    long = F.concat(F.repeat(F.lit("<turn é"), 3_000_000), F.lit("end"))
    turns = spark.range(1).select(F.lit(1).alias("conv_id"), F.lit(0).alias("turn"), F.lit("assistant").alias("role"), long.alias("text"))
    pair = spark.range(1).select(F.lit(2).alias("conv_id"), F.to_json(F.struct(F.lit("q").alias("prompt"), long.alias("completion"))).alias("record"))
    found = format_chats(records_of_turns(turns).unionByName(pair)).select("conv_id", F.element_at(read_turns(F.col("formatted")), -1)["text"].alias("text"))
    assert {r.conv_id: r.same for r in found.select("conv_id", (F.col("text") == long).alias("same")).collect()} == {1: True, 2: True}
    assert records_of_turns(turns.where("false")).count() == 0
