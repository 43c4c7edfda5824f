"""Chat records of different layouts as canonical turns, and turns as training text with a loss mask.

Instruction data comes as lists of messages, as pairs of prompt and answer or
as instructions with an input. The nested field paths of a record, hashed, are
its fingerprint, and the fingerprint selects the mapping that names where the
turns are. A new layout is one more entry in ``LAYOUTS``.

Everything is built from Spark's own functions on JSON text.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role string, text string>>"


@dataclass(frozen=True)
class Fields:
    """Turns in single fields: ``(role, field)`` in order. Fields in ``optional`` may be absent."""

    turns: tuple[tuple[str, str], ...]
    optional: tuple[str, ...] = ()

    def paths(self) -> tuple[str, ...]:
        return tuple(name for _, name in self.turns)

    def of(self, record: Column) -> Column:
        values = [
            F.when(F.variant_get(record, f"$.{name}", "variant").isNotNull(), _turn(F.lit(role), F.variant_get(record, f"$.{name}", "string")))
            for role, name in self.turns
        ]
        return F.array_compact(F.array(*values))


@dataclass(frozen=True)
class Messages:
    """Turns in a list: its field, those of a message's role and text, and roles with other names."""

    items: str
    role: str
    text: str
    roles: dict[str, str] = field(default_factory=dict)

    @property
    def optional(self) -> tuple[str, ...]:
        return ()

    def paths(self) -> tuple[str, ...]:
        return self.items, f"{self.items}[].{self.role}", f"{self.items}[].{self.text}"

    def of(self, record: Column) -> Column:
        found = F.variant_get(record, f"$.{self.items}", f"array<struct<`{self.role}` string, `{self.text}` string>>")
        named = lambda role: reduce(lambda c, x: F.when(role == x[0], x[1]).otherwise(c), self.roles.items(), role)
        return F.transform(found, lambda x: _turn(named(x[self.role]), x[self.text]))


LAYOUTS: dict[str, Fields | Messages] = {
    "messages": Messages("messages", "role", "content"),
    "conversations": Messages("conversations", "from", "value", {"human": "user", "gpt": "assistant"}),
    "completion": Fields((("system", "system"), ("user", "prompt"), ("assistant", "completion")), ("system",)),
    "response": Fields((("system", "system"), ("user", "prompt"), ("assistant", "response")), ("system",)),
    "instruction": Fields(
        (("system", "system"), ("user", "instruction"), ("user", "input"), ("assistant", "output")), ("system", "input")
    ),
    "question": Fields((("user", "question"), ("assistant", "answer"))),
}

BEGIN, END = "<|im_start|>", "<|im_end|>\n"
#: What follows the first character of the marks that chat and text vocabularies treat as control strings:
#: <|name|>, <s>, </s>, <unk>, <pad>, <<SYS>>, <</SYS>>, [INST], [/INST].
_CONTROL = r"(?=\|\w+\|>|/?s>|unk>|pad>|</?SYS>>|/?INST\])"


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _hashed(paths: Column) -> Column:
    return F.xxhash64(F.array_join(F.array_sort(paths), "\n"))


def fingerprint(record: Column) -> Column:
    """A hash of the nested paths of a parsed record that any layout knows; other fields do not matter."""
    known = sorted({path for layout in LAYOUTS.values() for path in layout.paths()})
    present = [F.when(F.variant_get(record, f"$.{x.replace('[]', '[0]')}", "variant").isNotNull(), F.lit(x)) for x in known]
    return _hashed(F.array_compact(F.array(*present)))


def _fingerprints(layout: Fields | Messages) -> list[Column]:
    """Those of records with any of the optional fields; a list without messages has only its own path."""
    sets = [{*layout.paths()} - {*absent} for n in range(len(layout.optional) + 1) for absent in combinations(layout.optional, n)]
    sets += [{layout.items}] if isinstance(layout, Messages) else []
    return [_hashed(F.array(*map(F.lit, sorted(paths)))) for paths in sets]


def canonical_turns(records: DataFrame, column: str = "record") -> DataFrame:
    """``records`` with the name of each one's ``layout`` and its ``turns`` as (role, text) in order.

    Null roles and texts are empty. Both columns are null for text that is not
    JSON and for records whose fields fit no layout or more than one.
    """
    parsed = records.withColumn("_parsed", F.try_parse_json(column)).withColumn("_fingerprint", fingerprint(F.col("_parsed")))
    name, turns = F.lit(None).cast("string"), F.lit(None).cast(TURNS)
    for key, layout in LAYOUTS.items():
        fits = F.col("_fingerprint").isin(*_fingerprints(layout))
        name, turns = F.when(fits, key).otherwise(name), F.when(fits, layout.of(F.col("_parsed"))).otherwise(turns)
    return parsed.select(*[records[c] for c in records.columns if c not in ("layout", "turns")], name.alias("layout"), turns.alias("turns"))


def escaped(text: Column) -> Column:
    """``text`` with one more backslash after the first character of each control string."""
    return F.regexp_replace(text, r"([<\[]\\*)" + _CONTROL, r"$1\\")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"([<\[]\\*)\\" + _CONTROL, "$1")


def segments(turns: Column, learned: str = "assistant") -> Column:
    """The training text of ``turns`` in pieces, each with ``learn``: whether the loss covers it.

    Joined, the pieces are the text. A turn is its mark, its role, a line
    break, its text and an end mark. Only texts of the role ``learned`` are
    learned. Control strings inside texts are escaped, so no text can end its turn.
    """
    def pieces(turn: Column) -> Column:
        made = (
            (F.concat(F.lit(BEGIN), F.url_encode(turn["role"]), F.lit("\n")), F.lit(False)),
            (escaped(turn["text"]), turn["role"] == learned),
            (F.lit(END), F.lit(False)),
        )
        return F.array(*[F.struct(text.alias("text"), learn.alias("learn")) for text, learn in made])

    return F.flatten(F.transform(turns, pieces))


def formatted_text(pieces: Column) -> Column:
    return F.array_join(F.transform(pieces, lambda x: x["text"]), "")


def learned_texts(pieces: Column) -> Column:
    """The texts under the loss mask as they were before escaping."""
    return F.transform(F.filter(pieces, lambda x: x["learn"]), lambda x: unescaped(x["text"]))


def read_turns(text: Column) -> Column:
    """The turns of a training text, as they were before formatting."""
    parts = F.slice(F.split(text, r"<\|im_start\|>"), F.lit(2), F.size(F.split(text, r"<\|im_start\|>")))

    def turn(part: Column) -> Column:
        body = F.substring(part, F.instr(part, "\n") + 1, F.length(part))
        return _turn(F.url_decode(F.substring_index(part, "\n", 1)), unescaped(F.left(body, F.length(body) - len(END))))

    return F.transform(parts, turn)
