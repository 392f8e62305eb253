"""Repairs against a plain search through all edits, on made-up conversations."""

import hashlib
import random
from functools import lru_cache

from pyspark.sql import functions as F

from postpulse.llm import repair

THEN = {"": "u", "s": "u", "u": "a", "a": "u"}


def plain(signs: str) -> tuple[int, str]:
    """Least (cost, letters) by trying every edit at every turn."""
    turns = [signs[i:i + 2] for i in range(0, len(signs), 2)]

    @lru_cache(maxsize=None)
    def rest(i: int, last: str, inserted: int) -> tuple[int, str]:
        found = [(0, "")] if i == len(turns) and last in ("", "a") else []

        def add(cost: int, letter: str, then: tuple[int, str]) -> None:
            found.append((cost + then[0], letter + then[1]))
        if inserted < 3:
            add(2, "I", rest(i, THEN[last], inserted + 1))
        if i < len(turns):
            role, fault = turns[i]
            add(3, "D", rest(i + 1, last, 0))
            if fault not in "bd":
                if role == THEN[last] or role == "s" and last == "":
                    add(int(fault == "t"), "K", rest(i + 1, role, 0))
                add(2 + int(fault == "t"), "R", rest(i + 1, THEN[last], 0))
        return min(found, default=(10 ** 6, ""))
    return rest(0, "", 0)


def test_equals_a_search_through_all_edits(monkeypatch):
    draw = random.Random(5)
    for part in (2, 3, 32):
        monkeypatch.setattr(repair, "PART", part)
        for _ in range(1500):
            signs = "".join(draw.choice("suuaax") + draw.choice("...tbd") for _ in range(draw.randint(0, 9)))
            assert repair.cheapest_edits(signs) == plain(signs), signs


def test_long_conversations_take_seconds():
    draw = random.Random(7)
    signs = "".join(draw.choice("ua") + draw.choice(".....tbd") for _ in range(20_000))
    cost, audit = repair.cheapest_edits(signs)
    assert cost > 0 and len(audit) >= 20_000


def test_repairs_turns(spark, monkeypatch):
    monkeypatch.setattr(repair, "CHUNK", 3)
    turns = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),                          # sound
        (2, 5, "system", "Be kind."), (2, 6, "assistant", "cut of"), (2, 9, "assistant", "Yes."),
        (3, 0, "user", "Again?"), (3, 0, "user", "Again?"), (3, 1, "assistant", "No. \n"), (3, 1, "assistant", "No. \n"),
        (4, None, None, None), (None, 0, "user", " \t"), (None, 3, "tool", "Done."),
        *((7, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(10)),
    ]
    report, messages = repair.repair(spark.createDataFrame(
        [(*turn, "clash") for turn in turns], "conv_id long, turn long, role string, text string, place string"))
    found = {r[0]: tuple(r[1:]) for r in report.collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KK"),
        2: (2, 0, 0, 1, 2, 3, "KRK"),
        3: (0, 0, 2, 0, 2, 6, "KDKD"),
        4: (0, 1, 0, 0, 0, 3, "D"),
        None: (2, 1, 0, 0, 1, 6, "DD"),
        7: (0, 0, 0, 0, 0, 0, "K" * 10),
    }
    lines = {}
    for r in messages.orderBy("conv_id", "position").collect():
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert lines[2] == ["system:Be kind.", "user:cut of", "assistant:Yes."]
    assert lines[3] == ["user:Again?", "assistant:No. \n"]
    assert set(lines) == {1, 2, 3, 7}
    assert {r.conv_id: r.sha256 for r in repair.digests(messages).collect()} == {
        conv: hashlib.sha256("\n".join(text).encode()).hexdigest() for conv, text in lines.items()}


def test_no_conversations(spark):
    report, messages = repair.repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.collect() == [] and messages.where(F.lit(True)).collect() == [] == repair.digests(messages).collect()
