"""Conversion of differently laid out chat records to canonical turns, and their training format."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TURNS = "array<struct<role:string,text:string>>"


def read_json(text: Column, schema: str) -> Column:
    """A JSON value of any length; by default Spark gives null for values with strings of over 20 million characters."""
    return F.from_json(text, schema, {"maxStringLen": str(2**31 - 1)})


@dataclass(frozen=True)
class Layout:
    """How a record layout maps to turns.

    `turns` is the JSON path of a list of turns with the fields `role` and `text`, and
    `roles` renames role values; or `fields` lists (role, top-level field) in turn order.
    """

    turns: str | None = None
    role: str = "role"
    text: str = "content"
    roles: tuple[tuple[str, str], ...] = ()
    fields: tuple[tuple[str, str], ...] = ()

    def paths(self) -> list[str]:
        """The nested field paths of a record with this layout, in order."""
        if self.turns:
            return sorted([self.turns, f"{self.turns}[].{self.role}", f"{self.turns}[].{self.text}"])
        return sorted(field for _, field in self.fields)

    def extract(self, record: Column) -> Column:
        if not self.turns:
            read = [F.struct(F.lit(role).alias("role"), F.coalesce(F.try_element_at(read_json(record, "map<string,string>"), F.lit(field)), F.lit("")).alias("text")) for role, field in self.fields]
            return F.array(*read).cast(_TURNS)
        schema = f"array<struct<`{self.role}`:string,`{self.text}`:string>>"
        items = read_json(F.try_element_at(read_json(record, "map<string,string>"), F.lit(self.turns)), schema)

        def named(role: Column) -> Column:
            found = role
            for old, new in self.roles:
                found = F.when(role == old, new).otherwise(found)
            return F.coalesce(found, F.lit(""))

        return F.transform(items, lambda t: F.struct(named(t[self.role]).alias("role"), F.coalesce(t[self.text], F.lit("")).alias("text"))).cast(_TURNS)


#: Layouts that public instruction and chat data sets use.
LAYOUTS = (
    Layout(turns="messages"),
    Layout(turns="messages", text="text"),
    Layout(turns="conversations", role="from", text="value", roles=(("human", "user"), ("gpt", "assistant"))),
    Layout(fields=(("user", "prompt"), ("assistant", "completion"))),
    Layout(fields=(("user", "prompt"), ("assistant", "response"))),
    Layout(fields=(("user", "instruction"), ("assistant", "output"))),
    Layout(fields=(("system", "system"), ("user", "prompt"), ("assistant", "response"))),
)


def fingerprint(record: Column, lists: tuple[str, ...] = ()) -> Column:
    """Hash of the sorted nested field paths of a JSON object in text; null if it is none.

    Elements of lists share one path, so records of any number of turns agree. Two levels
    are looked at, which is as deep as the layouts go. A text that happens to hold a JSON list
    is a text, except in the fields `lists`, where some data sets write their turns as text.
    """
    names = F.json_object_keys(record)

    def below(name: Column) -> Column:
        value = F.try_element_at(read_json(record, "map<string,string>"), name)
        first = F.call_function("get_json_object", record, F.concat(F.lit("$['"), name, F.lit("'][0]")))  # null for a text
        items = F.when(name.isin(*lists) | first.isNotNull(), read_json(value, "array<map<string,string>>"))
        return F.concat(
            F.array(name),
            F.coalesce(F.transform(F.array_distinct(F.flatten(F.transform(items, F.map_keys))), lambda k: F.concat(name, F.lit("[]."), k)), F.array().cast("array<string>")),
        )

    return F.sha2(F.array_join(F.array_sort(F.flatten(F.transform(names, below))), "\n"), 256)


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """`records` (JSON text in `record`) with `turns` added: an array of (role, text).

    The fingerprint of a record's field paths selects its layout. `turns` is null where no
    layout fits, the record is null or it isn't a JSON object; null texts and roles become
    empty. Other columns are kept; a column named turns is replaced.
    """
    wanted = {layout: F.sha2(F.lit("\n".join(layout.paths())), 256) for layout in layouts}
    found = fingerprint(F.col("record"), tuple(layout.turns for layout in layouts if layout.turns))
    turns = F.lit(None).cast(_TURNS)
    for layout, paths in reversed(wanted.items()):
        turns = F.when(F.col("_fingerprint") == paths, layout.extract(F.col("record"))).otherwise(turns)
    return records.withColumn("_fingerprint", found).withColumn("turns", turns).drop("_fingerprint")


# A turn is written as "<turn ROLE>\nTEXT</turn>\n". Control strings inside a text get one more
# backslash after their first character, so an unescaped one always belongs to the template.


def escape(text: Column) -> Column:
    """`text` without any control string of the template; `unescape` restores it."""
    return F.regexp_replace(text, r"<(\\*)(/?turn)", r"<\\$1$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)(/?turn)", r"<$1$2")


def _role(role: Column) -> Column:
    """A role in one header line: percent-encoded where it holds anything but word characters."""
    return F.url_encode(role)


def format_turns(turns: Column) -> Column:
    """Training text of an array of turns."""
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit("<turn "), _role(t["role"]), F.lit(">\n"), escape(t["text"]), F.lit("</turn>\n"))), "")


def read_turns(formatted: Column) -> Column:
    """The turns back from their training text."""
    parts = F.filter(F.split(formatted, "</turn>\n"), lambda p: p != "")
    return F.transform(
        parts,
        lambda p: F.struct(
            F.url_decode(F.regexp_extract(p, r"^<turn ([^>]*)>\n", 1)).alias("role"),
            unescape(F.regexp_replace(p, r"^<turn [^>]*>\n", "")).alias("text"),
        ),
    )


def loss_spans(formatted: Column, role: str = "assistant") -> Column:
    """(start, length) in code points, from 0, of the texts of `role`: where training takes its loss."""
    header = f"<turn {role}>\n"
    parts = F.split(formatted, "</turn>\n")
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def step(state: Column, part: Column) -> Column:
        span = F.struct((state["at"] + len(header)).cast("int").alias("start"), (F.length(part) - len(header)).cast("int").alias("length"))
        return F.struct(
            (state["at"] + F.length(part) + len("</turn>\n")).cast("int").alias("at"),
            F.concat(state["spans"], F.when(F.startswith(part, F.lit(header)), F.array(span)).otherwise(F.array().cast("array<struct<start:int,length:int>>"))).alias("spans"),
        )

    return F.aggregate(parts, start, step, lambda s: s["spans"])


def format_chats(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """`records` with `formatted` (training text) and `loss` (spans of assistant texts) in place of `record`.

    Records of no known layout have both null. A record without turns has an empty text and no span.
    """
    return (
        canonical_turns(records, layouts)
        .withColumn("formatted", format_turns(F.col("turns")))
        .withColumn("loss", loss_spans(F.col("formatted")))
        .drop("record", "turns")
    )


def records_of_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, record): the rows of a turn table (conv_id, turn, role, text) as one JSON record each.

    Turns are in order of `turn`, nulls first; ties by role, then text, so repeated rows
    stay. Null texts are empty. The records hold `messages` with `role` and `content`.
    """
    rows = F.struct("turn", "role", F.coalesce("text", F.lit("")).alias("content"))
    return turns.groupBy("conv_id").agg(
        F.to_json(F.struct(F.transform(F.array_sort(F.collect_list(rows)), lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"), t["content"].alias("content"))).alias("messages"))).alias("record")
    )
