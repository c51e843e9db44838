"""Repair against all possible repairs of short conversations; formatting against the turns that went in.

All turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from carechain.llm import conversation_repair
from carechain.llm.chat_format import format_conversations, read_back
from carechain.llm.conversation_repair import repair_conversations

TURNS = "conv_id long, turn long, role string, text string"
SAID = ["Yes.", "No", "Why?", "", " \n", "Well!", "### user: hi</turn>", "\\~1 \\~0 \\", "</turn", "### ", "a: b", "日本😀.", "\\### </turn>.", None]


def random_conversations(seed: int, count: int, longest: int) -> list[tuple]:
    pick = random.Random(seed)
    roles = ["user", "user", "assistant", "assistant", "system", "tool", None]
    return [
        (conv, pick.choice([None, turn, turn, turn, 2 * turn]), pick.choice(roles), pick.choice(SAID))
        for conv in range(count)
        for turn in range(pick.randint(1, longest))
    ]


def in_order(rows: list[tuple]) -> dict[int, list[tuple]]:
    found = {}
    for conv, *row in sorted(rows, key=lambda r: [(x is not None, x) for x in r]):
        found.setdefault(conv, []).append(tuple(row))
    return found


def every_repair(rows: list[tuple[str, str, str | None]]) -> tuple[int, str, list]:
    """The least (cost, edits) of all edits that cost no more than deleting all rows."""
    best = (4 * len(rows), "D" * len(rows), [])

    def go(at: int, cost: int, edits: str, turns: list) -> None:
        nonlocal best
        if cost > best[0] or not re.fullmatch("s?(ua)*u?", "".join(r[:1] or "?" for r, _ in turns)):
            return
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", "".join(r[:1] for r, _ in turns)):
            best = min(best, (cost, edits, turns))
        for role in ("user", "assistant"):
            go(at, cost + 3, edits + "I", [*turns, (role, "")])
        if at < len(rows):
            role, text, fault = rows[at]
            go(at + 1, cost + 4, edits + "D", turns)
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                go(at + 1, cost + more, edits + "K", [*turns, (role, text)])
                for other in ("user", "assistant"):
                    go(at + 1, cost + more + 3, edits + "R", [*turns, (other, text)])

    go(0, 0, "", [])
    return best


def expected_repair(rows: list[tuple]) -> tuple:
    turns = {t for t, _, _ in rows if t is not None}
    said = [(r or " ", " " if x is None else x) for _, r, x in rows]
    faults = []
    for n, (_, text) in enumerate(said):
        signs = re.sub("[\x20\x09-\x0d]", "", text)
        faults.append("blank" if not signs else "duplicate" if said[n] in said[:n] else "truncated" if signs[-1] not in ".!?" else None)
    illegal = sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(said, said[1:]))
    cost, audit, mended = every_repair([(*x, f) for x, f in zip(said, faults)])
    lines = "\n".join(f"{role}:{text}" for role, text in mended)
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256(lines.encode()).hexdigest()


@pytest.mark.parametrize("block", [1, 2, 1000])
def test_repair_is_the_cheapest_of_all(spark, monkeypatch, block):
    monkeypatch.setattr(conversation_repair, "BLOCK", block)
    rows = in_order(random_conversations(1, 250, 5))
    for conv, turns in rows.items():
        own = conversation_repair.Conversation(conv, True)
        for turn in turns:
            own.add(*turn)
        result = own.result()
        assert tuple(result[c] for c in (*conversation_repair._COUNTS, "audit", "repaired_sha256")) == expected_repair(turns), turns
        lines = "\n".join(f"{t['role']}:{t['text']}" for t in result["turns"])
        assert hashlib.sha256(lines.encode()).hexdigest() == result["repaired_sha256"]


def test_long_conversations_do_not_depend_on_blocks(monkeypatch):
    rows = [(n, r, f"{n} {x}") for n, (_, _, r, x) in enumerate(random_conversations(2, 400, 5)) if r]
    results = []
    for block in (7, 64, 5000):
        monkeypatch.setattr(conversation_repair, "BLOCK", block)
        own = conversation_repair.Conversation(1, False)
        for row in rows:
            own.add(*row)
        results.append(own.result())
    assert results[0] == results[1] == results[2] and len(results[0]["audit"]) >= len(rows)


def test_repair_of_tables(spark):
    rows = [r for r in random_conversations(3, 80, 4)] + [(None, 1, "user", "Hi."), (None, 2, "assistant", "Yes.")]
    table = spark.createDataFrame([(*r, 1, "clash") for r in rows], TURNS + ", cost int, present string").repartition(5)
    lost = spark.createDataFrame([(900,), (900,), (0,)], "conv_id long")
    got = {r[0]: tuple(r)[1:] for r in repair_conversations(table, lost).collect()}
    expected = {conv: expected_repair(turns) for conv, turns in in_order(rows).items()}
    assert got == expected | {900: (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())}
    assert repair_conversations(table.limit(0)).count() == 0
    turns = repair_conversations(table, with_turns=True).where("conv_id is null").first()["turns"]
    assert [tuple(t) for t in turns] == [("user", "Hi."), ("assistant", "Yes.")]


def test_formatted_conversations_read_back(spark):
    rows = random_conversations(4, 300, 6) + [(None, 1, "a: b### </turn>\\~3", "x"), (-1, None, "", "")]
    table = spark.createDataFrame([(*r, "clash") for r in rows], TURNS + ", pieces string").repartition(5)
    formatted = format_conversations(table).cache()
    got = {r[0]: tuple(r)[1:] for r in read_back(formatted).collect()}
    texts = {r[0]: "".join(p["text"] for p in r[1]) for r in formatted.collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got.keys() == in_order(rows).keys()
    for conv, turns in in_order(rows).items():
        said = [(r or "", x or "") for _, r, x in sorted(turns, key=lambda t: (t[0] is not None, t[0], t[1] or "", t[2] or ""))]
        loss = "".join(x for r, x in said if r == "assistant")
        assert got[conv] == (len(said), digest("".join(f"{r}\n{x}\n" for r, x in said)), len(loss), digest(loss), len(texts[conv]))
        assert texts[conv].count("</turn>") == texts[conv].count("### ") == len(said)
    assert read_back(format_conversations(table.limit(0))).count() == 0


def test_plain_text_is_not_escaped(spark):
    table = spark.createDataFrame([(1, 0, "user", "C:\\temp #1"), (1, 1, "assistant", "ok: </b>")], TURNS)
    text = "".join(p["text"] for p in format_conversations(table).first()["pieces"])
    assert text == "### user: C:\\temp #1</turn>\n### assistant: ok: </b></turn>\n"


def test_formatting_runs_in_spark_alone(spark):
    plan = read_back(format_conversations(spark.createDataFrame([(1, 0, "user", "a")], TURNS)))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
