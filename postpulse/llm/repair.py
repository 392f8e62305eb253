"""Conversations put back into a form that training accepts, by the cheapest edits.

A sound conversation is empty, or holds user and assistant turns in exchange,
maybe behind a system turn.  Every turn is kept, given the other role or
deleted, and turns without text may be inserted.  The edits of a conversation
are a path through a lattice of turns and last roles, whose arcs cost whole
numbers.

The cheapest path is found by auction: every node has a price, at first no
higher than the cost of any way out.  A path grows from the start along the
cheapest arc; where its last node is priced under its best arc, the price is
raised to it and the path steps back.  In the end all shortest paths run along
arcs that just bear the difference of their prices, and the one whose edits come
first by letter is traced among these.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .places import numbered
from .store import materialize

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
# Last role of the repaired turns so far, the role that must follow, and the state it leads to.
START, SYSTEM, USER, ASSISTANT = range(4)
WANTED = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
THEN = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
# Turns to insert behind the last one, by state.
ENDING = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
ROLES = {"u": "user", "a": "assistant"}
# Turns of a lattice; longer conversations are solved part by part, from the end.
PART = 32
# Turns of a conversation that are first gathered together.
CHUNK = 4096


def _arcs(part: str) -> list[list[tuple[str, int, int]]]:
    """(letter, cost, node behind it) per node, by letter.

    ``part`` holds two signs a turn: its role's initial, and its fault or ``.``.
    Node 4 * turn + state stands before that turn."""
    arcs = []
    for turn in range(len(part) // 2):
        role, fault = part[2 * turn:2 * turn + 2]
        here, behind = 4 * turn, 4 * turn + 4
        for state in range(4):
            out = [("D", DELETE, behind + state), ("I", INSERT, here + THEN[state])]
            if fault in ".t":
                more = TRUNCATED if fault == "t" else 0
                if role == WANTED[state]:
                    out.append(("K", KEEP + more, behind + THEN[state]))
                elif role == "s" and state == START:
                    out.append(("K", KEEP + more, behind + SYSTEM))
                out.append(("R", REROLE + more, behind + THEN[state]))
            arcs.append(out)
    return arcs


@lru_cache(maxsize=1 << 15)
def _auction(part: str, exits: tuple[int, ...]) -> list[int]:
    """Prices of all nodes, exact for those before the first turn; ``exits`` are the costs behind the last."""
    end = 2 * len(part) + 4
    arcs = _arcs(part) + [[("", cost, end)] for cost in exits]
    prices = [min(exits)] * end + [0]
    for origin in range(4):
        path = [origin]
        while path[-1] != end:
            node = path[-1]
            best, ahead = min((cost + prices[to], to) for _, cost, to in arcs[node])
            if prices[node] < best:
                prices[node] = best
                if len(path) > 1:
                    path.pop()
            else:
                path.append(ahead)
    return prices


@lru_cache(maxsize=1 << 15)
def _trace(part: str, exits: tuple[int, ...], state: int) -> tuple[str, int]:
    """First letters by order among the shortest paths of a part, and the state behind it."""
    prices, arcs, last = _auction(part, exits), _arcs(part), 2 * len(part)
    dead, path, letters = set(), [state], []
    while True:
        node = path[-1]
        if node >= last:
            if prices[node] == exits[node - last]:
                return "".join(letters), node - last
            ways = []
        else:
            ways = [(letter, to) for letter, cost, to in arcs[node] if prices[node] == cost + prices[to] and to not in dead]
        if ways:
            letters.append(ways[0][0])
            path.append(ways[0][1])
        else:
            dead.add(path.pop())
            letters.pop()


def cheapest_edits(signs: str) -> tuple[int, str]:
    """Cost and letters of the edits of a whole conversation, two signs a turn."""
    parts = [signs[i:i + 2 * PART] for i in range(0, len(signs), 2 * PART)]
    exits = tuple(INSERT * len(ENDING[state]) for state in range(4))
    total, behind = 0, []
    for part in reversed(parts):
        # Only differences matter, so that parts like earlier ones are looked up.
        least = min(exits)
        exits = tuple(cost - least for cost in exits)
        total += least
        behind.append(exits)
        exits = tuple(_auction(part, exits)[:4])
    state, letters = START, []
    for part, costs in zip(parts, reversed(behind)):
        some, state = _trace(part, costs, state)
        letters.append(some)
    return total + exits[START], "".join(letters) + ENDING[state]


def repaired_turns(signs: str, audit: str) -> tuple[list[int], list[str]]:
    """Per turn that results: the place of its source, or -1, and its new role, or nothing if kept."""
    places, roles, at, state = [], [], 0, START
    for letter in audit:
        if letter != "D":
            places.append(-1 if letter == "I" else at)
            roles.append("" if letter == "K" else ROLES[WANTED[state]])
            state = SYSTEM if letter == "K" and signs[2 * at] == "s" else THEN[state]
        at += letter != "I"
    return places, roles


def _solve(signs: pd.Series) -> pd.DataFrame:
    rows = []
    for text in signs:
        cost, audit = cheapest_edits(text)
        initials, faults = text[::2], text[1::2]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        rows.append((*(faults.count(f) for f in "bdt"), illegal, cost, audit, *repaired_turns(text, audit)))
    return pd.DataFrame(rows, columns=["blank", "duplicate", "truncated", "illegal", "cost", "audit", "places", "roles"])


SOLVED = ("blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "places array<long>, roles array<string>")


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Report and repaired turns of conversations (conv_id, turn, role, text, any others).

    Turns are taken by turn, NULL first, then role and the start of their text;
    a NULL role or text counts as empty.  The report has a row per conversation:
    ``gaps`` in its turn numbers, turns by their first fault (``blank``,
    ``duplicate`` of an earlier role and text, ``truncated`` before a sentence's
    end), ``illegal`` neighbours, and the ``cost`` and letters (``audit``) of the
    edits: Keep, Rerole, Delete, Insert.  Repaired turns are (conv_id, position,
    role, text) from position 0; a conversation may have none left.

    A conversation is worked on as two signs a turn; its texts may span tasks."""
    rows = turns.select(F.struct(
        F.struct("conv_id").alias("conv"), F.col("turn"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")).alias("row"))
    text = F.col("row.text")
    placed = materialize(numbered(rows, F.col("row.conv"), [
        F.col("row.turn"), F.col("row.role"), F.substring(text, 1, 256), F.sha2(text, 256)]).select("row.*", "place"),
        "ordered-turns")
    initial = F.substring("role", 1, 1)
    plain = F.rtrim("text", F.lit(" \t\n\x0b\f\r"))
    signs = materialize(placed.select(
        "conv", "place", "turn", F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"),
        F.when(plain == "", "b").when(~plain.rlike(r"[.!?]\z"), "t").otherwise(".").alias("fault"),
        F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256).alias("said")), "turn-signs")
    firsts = signs.groupBy("conv", "said").agg(F.min("place").alias("place")).select("conv", "place", F.lit(1).alias("new"))
    fault = F.when((F.col("fault") != "b") & F.col("new").isNull(), "d").otherwise(F.col("fault"))

    def joined(place: str, sign: str):
        return F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(place, sign))), lambda s: s[sign]), "")
    chunks = (signs.join(firsts, ["conv", "place"], "left")
              .select("conv", "place", F.floor(F.col("place") / CHUNK).alias("chunk"), F.concat("initial", fault).alias("sign"))
              .groupBy("conv", "chunk").agg(joined("place", "sign").alias("signs")))
    solved = chunks.groupBy("conv").agg(joined("chunk", "signs").alias("signs")).select(
        "conv", F.pandas_udf(_solve, SOLVED)("signs").alias("solved")).select("conv", "solved.*")
    solved = materialize(solved, "repairs")
    numbers = signs.groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    report = solved.join(numbers, "conv").select(
        "conv.conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    kept = solved.select("conv", F.posexplode(F.arrays_zip("places", "roles")).alias("position", "edit")).select(
        "conv", "position", F.col("edit.places").alias("place"), F.col("edit.roles").alias("new_role"))
    repaired = (kept.where("place >= 0").join(placed, ["conv", "place"])
                .select("conv", "position", "new_role", "role", "text")
                .unionByName(kept.where("place < 0").select("conv", "position", "new_role", F.lit("").alias("role"),
                                                            F.lit("").alias("text"))))
    return report, repaired.select(
        "conv.conv_id", "position", F.when(F.col("new_role") == "", F.col("role")).otherwise(F.col("new_role")).alias("role"), "text")


def digests(messages: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's lines ``role:text``, from (conv_id, position, role, text).

    Each conversation streams through one task in order; only the running digest is held."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, digest = object(), None
        for batch in batches:
            done = []
            for conv_id, role, text in batch.itertuples(index=False, name=None):
                conv_id = None if pd.isna(conv_id) else int(conv_id)
                if digest is None or conv_id != at:
                    if digest is not None:
                        done.append((at, digest.hexdigest()))
                    at, digest = conv_id, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield pd.DataFrame(done, columns=["conv_id", "sha256"]).astype({"conv_id": "Int64"})
        if digest is not None:
            yield pd.DataFrame([(at, digest.hexdigest())], columns=["conv_id", "sha256"]).astype({"conv_id": "Int64"})
    return (messages.select("conv_id", "position", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "position").drop("position").mapInPandas(run, "conv_id long, sha256 string"))
