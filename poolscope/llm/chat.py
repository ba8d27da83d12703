"""Chat data of several layouts as canonical turns, and turns as one training text.

Datasets keep conversations as rows per turn, as lists of messages, or as
prompt and answer columns. The nested field paths of a table, hashed, select
the mapping that turns it into (conv_id, turns). Every mapping is a set of
column expressions, so Spark runs all of it without Python.

A turn is written as ``<turn:ROLE>TEXT</turn>`` and a new line. Inside roles
and texts ``<``, ``>`` and ``\\`` are written as ``\\l``, ``\\g`` and ``\\s``, so no
text can imitate a mark and every text can be read back. The loss mask covers
what stands between an assistant's mark and its end.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURNS = "array<struct<role:string,text:string>>"
ESCAPES = (("\\", "\\s"), ("<", "\\l"), (">", "\\g"))
#: Names that datasets give to the two sides of a conversation.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def _turn(role: str | Column, text: str | Column) -> Column:
    role = F.lit(role) if isinstance(role, str) else role
    return F.struct(F.coalesce(role.cast("string"), F.lit("")).alias("role"),
                    F.coalesce(text.cast("string"), F.lit("")).alias("text"))


def _listed(column: str, role: str, text: str) -> Callable[[DataFrame], DataFrame]:
    def name(value: Column) -> Column:
        for old, new in ROLES.items():
            value = F.when(value == old, F.lit(new)).otherwise(value)
        return value

    def build(df: DataFrame) -> DataFrame:
        turns = F.transform(F.coalesce(F.col(column), F.array()), lambda m: _turn(name(m[role]), m[text]))
        return df.select(_identity(df), turns.cast(TURNS).alias("turns"))

    return build


def _fields(*turns: tuple[str, tuple[str, ...]]) -> Callable[[DataFrame], DataFrame]:
    """One turn per role; several columns are joined by an empty line, missing ones left out."""
    def build(df: DataFrame) -> DataFrame:
        made = [_turn(role, F.concat_ws("\n\n", *[F.when(F.col(c) != "", F.col(c)) for c in columns]))
                for role, columns in turns]
        return df.select(_identity(df), F.array(*made).cast(TURNS).alias("turns"))

    return build


def _rows(df: DataFrame) -> DataFrame:
    """Rows of one turn each; equal turn numbers are ordered by role and text."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (df.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: _turn(t["role"], t["text"])).alias("turns")))


def _identity(df: DataFrame) -> Column:
    return (F.col("conv_id") if "conv_id" in df.columns else F.lit(None).cast("bigint")).alias("conv_id")


#: Field paths of each known layout, and how its rows become turns.
LAYOUTS = [
    (("conv_id", "turn", "role", "text"), _rows),
    (("messages.role", "messages.content"), _listed("messages", "role", "content")),
    (("conversations.from", "conversations.value"), _listed("conversations", "from", "value")),
    (("prompt", "completion"), _fields(("user", ("prompt",)), ("assistant", ("completion",)))),
    (("prompt", "response"), _fields(("user", ("prompt",)), ("assistant", ("response",)))),
    (("question", "answer"), _fields(("user", ("question",)), ("assistant", ("answer",)))),
    (("instruction", "output"), _fields(("user", ("instruction",)), ("assistant", ("output",)))),
    (("instruction", "input", "output"), _fields(("user", ("instruction", "input")), ("assistant", ("output",)))),
]


def field_paths(kind: T.DataType, at: str = "") -> set[str]:
    """Paths of all leaves; lists add nothing to a path."""
    while isinstance(kind, T.ArrayType):
        kind = kind.elementType
    if not isinstance(kind, T.StructType):
        return {at}
    return {p for f in kind for p in field_paths(f.dataType, f"{at}.{f.name}" if at else f.name)}


def fingerprint(paths) -> str:
    return sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def canonical_turns(df: DataFrame) -> DataFrame:
    """(conv_id, turns) of a table in any of the LAYOUTS, turns being a list of role and text.

    Fields that no layout uses are ignored, so extra columns change nothing.
    conv_id is null where a layout has none. A null role or text is empty, a
    null list of messages has no turns. An unknown layout raises ValueError."""
    known = {fingerprint(paths): build for paths, build in LAYOUTS}
    used = {p for paths, _ in LAYOUTS for p in paths}
    found = field_paths(df.schema) & used
    if build := known.get(fingerprint(found)) or known.get(fingerprint(found - {"conv_id"})):
        return build(df)
    raise ValueError(f"no chat layout has the fields {sorted(found) or sorted(field_paths(df.schema))}")


def format_chat(conversations: DataFrame) -> DataFrame:
    """(conv_id, turns) as (conv_id, formatted), one training text per conversation."""
    text = F.transform("turns", lambda t: F.concat(F.lit("<turn:"), _escaped(t["role"]), F.lit(">"),
                                                   _escaped(t["text"]), F.lit("</turn>\n")))
    return conversations.select("conv_id", F.array_join(text, "").alias("formatted"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, exactly as they were."""
    pieces = F.filter(F.split(formatted, "</turn>\n"), lambda p: p != "")

    def turn(piece: Column) -> Column:
        mark = F.substring_index(piece, ">", 1)
        return F.struct(_plain(F.substr(mark, F.lit(len("<turn:") + 1))).alias("role"),
                        _plain(F.substr(piece, F.length(mark) + 2)).alias("text"))

    return F.transform(pieces, turn)


def loss_text(turns: Column) -> Column:
    """All text under the loss mask: what assistants say, in order."""
    return F.array_join(F.transform(F.filter(turns, lambda t: t["role"] == "assistant"), lambda t: t["text"]), "")


def _escaped(text: Column) -> Column:
    for plain, written in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def _plain(text: Column) -> Column:
    for plain, written in reversed(ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text
