"""Repair the structure of conversations with the fewest, cheapest edits.

A sound conversation is an optional system turn, then exchanges of a user and an assistant turn.  Blank turns, repeated
turns, missing turns and wrong roles break that.  The cheapest repair is the lightest derivation of the conversation
(Knuth, 1977): an item says that the rows before some place are repaired and end at some point of the grammar; one edit
of the next row, or a turn put in, deduces the next item.  An item weighs (cost, edits).  Each deduction adds to both, so
an item taken from the agenda in order of weight is final, and so is the first whole conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RETYPE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Where the grammar stands, and where a turn whose role has this initial leads.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
COMPLETE = (START, ASSISTANT)
ROLES = {"u": "user", "a": "assistant"}
SOUND = {"su", "ua", "au"}
BLANKS = " \t\n\x0b\x0c\r"
#: Rows repaired together.  A longer conversation goes on from what each point of the grammar costs at the end of a block.
BLOCK = 1000

_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
_COLUMNS = [*((c, pa.int64()) for c in ("conv_id", *_COUNTS)), ("audit", pa.string()), ("repaired_sha256", pa.string())]


def lightest(rows: list[tuple[str, str, str | None]], entries: dict[int, tuple[int, str]], last: bool) -> dict[int, tuple]:
    """Lightest derivations of these rows (role, text, fault) from each of ``entries``, given as {state: (cost, edits)}.

    Returns {state: (cost, edits, entry state, repaired turns)}; if these are the ``last`` rows, just that of the whole
    conversation.
    """
    agenda = [(cost, edits, 0, state, ()) for state, (cost, edits) in entries.items()]
    heapify(agenda)
    final, ends = {}, {}
    while agenda:
        cost, edits, at, state, came = heappop(agenda)
        if (at, state) in final:
            continue
        final[at, state] = came
        if at == len(rows) and (not last or state in COMPLETE):
            ends[state] = cost, edits
            if last:
                break
        for initial, role in ROLES.items():
            if initial in NEXT[state]:
                heappush(agenda, (cost + INSERT, edits + "I", at, NEXT[state][initial], (at, state, role, "")))
        if at == len(rows):
            continue
        role, text, fault = rows[at]
        heappush(agenda, (cost + DELETE, edits + "D", at + 1, state, (at, state, "", "")))
        if fault not in ("blank", "duplicate"):
            cost += TRUNCATED * (fault == "truncated")
            if role[:1] in NEXT[state]:
                heappush(agenda, (cost, edits + "K", at + 1, NEXT[state][role[:1]], (at, state, role, text)))
            for initial, other in ROLES.items():
                if initial in NEXT[state]:
                    heappush(agenda, (cost + RETYPE, edits + "R", at + 1, NEXT[state][initial], (at, state, other, text)))
    found = {}
    for state, (cost, edits) in ends.items():
        turns, at, entry = [], len(rows), state
        while came := final[at, entry]:
            at, entry, role, text = came
            if role:
                turns.append((role, text))
        found[state] = cost, edits, entry, turns[::-1]
    return found


def shortened(edits: dict[int, str]) -> dict[int, str]:
    """Short texts that compare like ``edits``, also after the same letters are added to both."""
    roots, short = [], {}
    for state, own in sorted(edits.items(), key=lambda x: x[1]):
        root = next((n for n, r in enumerate(roots) if own.startswith(r)), len(roots))
        if root == len(roots):
            roots.append(own)
        short[state] = str(root) + own[len(roots[root]) :]
    return short


class Conversation:
    """One conversation, read row by row.  Of earlier blocks it keeps digests and edits, and texts only if asked to."""

    def __init__(self, conv_id: int | None, with_turns: bool):
        self.conv_id, self.with_turns = conv_id, with_turns
        self.counts = dict.fromkeys(_COUNTS, 0)
        self.seen: set[bytes] = set()
        self.first_turn = self.last_turn = self.before = None
        self.distinct = 0
        self.rows: list[tuple[str, str, str | None]] = []
        self.entries = {START: (0, "")}
        self.written = {START: ("", hashlib.sha256(), None)}  # edits, digest and turns up to each entry
        self.any_turn = {START: False}

    def add(self, turn: int | None, role: str | None, text: str | None) -> None:
        role, text = " " if role is None else role, " " if text is None else text
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
            self.distinct += 1
        if self.before is not None and self.before + role[:1] not in SOUND:
            self.counts["illegal"] += 1
        self.before = role[:1]
        if len(self.rows) == BLOCK:
            self.repair(last=False)
        self.rows.append((role, text, self.fault(role, text)))

    def fault(self, role: str, text: str) -> str | None:
        said = text.rstrip(BLANKS)
        digest = hashlib.blake2b(f"{len(role)} {role}{text}".encode(), digest_size=16).digest()
        found = "blank" if not said else "duplicate" if digest in self.seen else "truncated" if said[-1] not in ".!?" else None
        self.seen.add(digest)
        if found:
            self.counts[found] += 1
        return found

    def repair(self, last: bool) -> None:
        found = lightest(self.rows, self.entries, last)
        written, any_turn = {}, {}
        for state, (_, edits, entry, turns) in found.items():
            before, digest, kept = self.written[entry]
            lines = "\n".join(f"{role}:{text}" for role, text in turns)
            digest = digest.copy()
            digest.update(("\n" * (self.any_turn[entry] and bool(turns)) + lines).encode())
            own = edits[len(self.entries[entry][1]) :]
            written[state] = (before, own), digest, (kept, turns) if self.with_turns else None
            any_turn[state] = self.any_turn[entry] or bool(turns)
        short = shortened({state: x[1] for state, x in found.items()})
        self.entries = {state: (x[0], short[state]) for state, x in found.items()}
        self.written, self.any_turn, self.rows = written, any_turn, []

    def result(self) -> dict:
        self.repair(last=True)
        [(state, (edits, digest, kept))] = self.written.items()
        if self.distinct:
            self.counts["gaps"] = self.last_turn - self.first_turn + 1 - self.distinct
        audit, turns = [], []
        while edits:
            edits, own = edits
            audit.append(own)
        while kept:
            kept, own = kept
            turns.append(own)
        row = self.counts | {"conv_id": self.conv_id, "cost": self.entries[state][0]}
        row |= {"audit": "".join(audit[::-1]), "repaired_sha256": digest.hexdigest()}
        if self.with_turns:
            row["turns"] = [{"role": role, "text": text} for own in turns[::-1] for role, text in own]
        return row


def repair_conversations(conversations: DataFrame, expected: DataFrame | None = None, with_turns: bool = False) -> DataFrame:
    """Find and mend the faults of each conversation, a table of conv_id, turn, role and text.

    Rows count in order of turn (nulls first), then role and text; a null role or text counts as one space.  A row's first
    fault counts: it is ``blank``, a ``duplicate`` of an earlier row's role and text, or ``truncated``: it does not end a
    sentence.  Edits keep a row (K, free), give it the role user or assistant (R, 3), delete it (D, 4; the only choice for
    blank rows and duplicates) or put in an empty user or assistant turn (I, 3); a truncated row that stays costs 3 more.

    Returns for each conversation: conv_id, gaps (missing turn numbers), blank, duplicate, truncated, illegal (neighbours
    whose roles may not follow each other), cost, audit (the cheapest edits in order, the least in alphabetical order if
    several cost the same), repaired_sha256 (of the mended turns as ``role:text`` lines) and, with ``with_turns``, these
    turns.  Conversations in ``expected`` (conv_id) that have no rows get zeros and an empty audit.

    Each conversation streams through one task in order, as its digest must; memory holds a block of its rows.
    """
    rows = conversations.select("conv_id", "turn", "role", "text", F.lit(True).alias("present"))
    if expected is not None:
        ids = expected.select("conv_id").distinct()
        rows = rows.unionByName(ids.withColumn("present", F.lit(False)), allowMissingColumns=True)
    schema = pa.schema([*_COLUMNS, *([("turns", _TURNS)] if with_turns else [])])

    def mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done = None, []
        for batch in batches:
            for conv_id, turn, role, text, present in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or conv_id != current.conv_id:
                    if current:
                        done.append(current.result())
                    current = Conversation(conv_id, with_turns)
                if present:
                    current.add(turn, role, text)
            yield pa.RecordBatch.from_pylist(done, schema)
            done = []
        if current:
            yield pa.RecordBatch.from_pylist([current.result()], schema)

    typed = rows.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text", "present")
    ordered = typed.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    columns = "conv_id long, " + ", ".join(f"{c} long" for c in _COUNTS) + ", audit string, repaired_sha256 string"
    return ordered.mapInArrow(mend, columns + (", turns array<struct<role: string, text: string>>" if with_turns else ""))
