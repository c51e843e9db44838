"""Write conversations as training text that reads back as the very same turns.

A turn is written as ``### role: text</turn>`` and a line break.  Texts may hold such marks themselves.  So each turn is
read back by the parser of the format as soon as it is written; where what comes back is not what went in, the marks in
it are escaped and it is written again.  All of this is done by Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, SAYS, CLOSE = "### ", ": ", "</turn>"
#: What stands for a mark inside a text.  The first opens every code, so it is escaped first and restored last.
CODES = {"\\~": "\\~0", OPEN: "\\~1", CLOSE: "\\~2", SAYS: "\\~3"}


def escaped(text: Column, marks: tuple[str, ...]) -> Column:
    for mark in marks:
        text = F.replace(text, F.lit(mark), F.lit(CODES[mark]))
    return text


def restored(text: Column) -> Column:
    for mark, code in reversed(CODES.items()):
        text = F.replace(text, F.lit(code), F.lit(mark))
    return text


def written(role: Column, text: Column) -> Column:
    """One turn, in the pieces that a trainer treats alike; the model learns to write the ``trained`` ones."""
    piece = lambda part, trained: F.struct(part.alias("text"), trained.alias("trained"))
    never = F.lit(False)
    opens = F.concat(F.lit(OPEN), role, F.lit(SAYS))
    return F.array(piece(opens, never), piece(text, role == "assistant"), piece(F.lit(CLOSE + "\n"), never))


def joined(pieces: Column) -> Column:
    return F.array_join(F.transform(pieces, lambda p: p["text"]), "")


def turns_of(formatted: Column) -> Column:
    """Parse formatted text: an array of turns (role, text).

    Every opening and closing mark counts as one, wherever it stands, so what lies between the first and the second, the
    third and the fourth and so on are turns.
    """
    parts = F.split(formatted, f"{OPEN}|{CLOSE}", -1)
    turns = F.filter(parts, lambda part, n: n % 2 == 1)
    halves = lambda turn: F.split(turn, SAYS, 2)
    return F.transform(
        turns,
        lambda turn: F.struct(restored(halves(turn)[0]).alias("role"), restored(F.get(halves(turn), F.lit(1))).alias("text")),
    )


def settled(role: Column, text: Column) -> Column:
    """The pieces of a turn with as few escapes as it takes to read back the same role and text."""
    source = F.array(F.struct(role.alias("role"), text.alias("text")))
    in_text, in_role = tuple(CODES)[:3], tuple(CODES)
    attempts = [written(role, text), written(role, escaped(text, in_text)), written(escaped(role, in_role), escaped(text, in_text))]
    same = [F.when(turns_of(joined(pieces)).eqNullSafe(source), pieces) for pieces in attempts]
    return F.coalesce(*same, F.raise_error(F.lit("a turn does not read back as it was written")))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Format each conversation, a table of conv_id, turn, role and text, as one training text.

    Returns conv_id and ``pieces``, an array of (text, trained) whose texts joined are the formatted conversation; trained
    pieces are what the assistant says.  Turns are in order of turn (nulls first), then role and text; a null role or text
    is empty; repeated rows are turns of their own.  A conversation is one training example and so one row.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.select("conv_id", F.struct("turn", role.alias("role"), text.alias("text"), settled(role, text).alias("pieces")).alias("row"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    return ordered.select("conv_id", F.flatten(F.col("rows.pieces")).alias("pieces"))


def read_back(formatted: DataFrame) -> DataFrame:
    """What formatted conversations (conv_id, pieces) hold, read from their text.

    Returns conv_id, n_turns, turns_sha256 (role and text of each turn, each followed by a line break), loss_chars and
    loss_sha256 (all trained text without escapes) and formatted_chars.
    """
    trained = F.transform(F.filter("pieces", lambda p: p["trained"]), lambda p: restored(p["text"]))
    texts = formatted.select("conv_id", joined(F.col("pieces")).alias("formatted"), F.array_join(trained, "").alias("loss"))
    parsed = texts.select("conv_id", F.length("formatted").alias("formatted_chars"), "loss", turns_of(F.col("formatted")).alias("turns"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long"),
    )
