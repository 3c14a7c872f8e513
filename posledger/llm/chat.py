"""Repair of conversation roles at minimum cost, and rendering for training.

A legal conversation has at most one system turn, at its start, and then user and assistant in
turns up to an assistant. An automaton knows which turn may follow which. Each turn of a
conversation may keep its role, get another, be merged into the turn before it, or have an empty
turn put before it; dynamic programming over the automaton's states finds the cheapest way.

Rows are sorted and dealt to tasks in slices of equal size, wherever conversations end. What a part
of a conversation costs between any two states is a small table, so parts in different slices
are solved apart: the driver joins the tables of conversations that cross a border, two per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posledger.llm.common import stored
from posledger.sources.tables import read_table

START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {"system": SYSTEM, "user": USER, "assistant": ASSISTANT}
NAMES = {state: role for role, state in ROLES.items()}
FOLLOWS = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
MERGE, RELABEL, INSERT = 1.0, 2.0, 3.0
NEVER = float("inf")


def _moves(role: str | None) -> list[tuple[int, int, float, tuple]]:
    """All ways to place a turn: state before, state after, cost, and (inserted roles, merged)."""
    own, moves = ROLES.get(role), []
    for state, after in FOLLOWS.items():
        relabel = {new: 0.0 if new == own else RELABEL for new in NAMES}
        if state != START:
            moves.append((state, state, MERGE + relabel[state], ((), True)))
        for new in after:
            moves.append((state, new, relabel[new], ((), False)))
            for later in FOLLOWS[new]:
                moves.append((state, later, INSERT + relabel[later], ((new,), False)))
    return moves


MOVES = {role: _moves(role) for role in (*ROLES, None)}
#: What ending in a state costs, and the empty turns that it takes.
ENDINGS = {START: (0.0, ()), SYSTEM: (2 * INSERT, (USER, ASSISTANT)), USER: (INSERT, (ASSISTANT,)), ASSISTANT: (0.0, ())}


def _forward(roles: list[str | None], entry: int) -> tuple[list[float], list[dict]]:
    cost, trail = [NEVER] * 4, []
    cost[entry] = 0.0
    for role in roles:
        now, back = [NEVER] * 4, {}
        for before, after, price, how in MOVES[role if role in ROLES else None]:
            if cost[before] + price < now[after]:
                now[after], back[after] = cost[before] + price, (before, how)
        cost = now
        trail.append(back)
    return cost, trail


def repair(roles: list[str | None], entry: int = START, leave: int | None = None) -> list[tuple[int, int, tuple]]:
    """For each turn the state before it, its new role, and (inserted roles, merged); from state
    ``entry`` to ``leave``, or to the cheapest ending."""
    cost, trail = _forward(roles, entry)
    state = min(range(4), key=lambda s: cost[s] + ENDINGS[s][0]) if leave is None else leave
    steps = []
    for back in reversed(trail):
        before, how = back[state]
        steps.append((before, state, how))
        state = before
    return steps[::-1]


def _crossings(parts: list[tuple[int, list[float]]]) -> dict[int, tuple[int, int | None]]:
    """Entry and exit state of each slice of one conversation, given the slices' cost tables."""
    cost, trail = [0.0, NEVER, NEVER, NEVER], []
    for _, table in parts:
        ways = [min((cost[a] + table[4 * a + b], a) for a in range(4)) for b in range(4)]
        cost = [c for c, _ in ways]
        trail.append([a for _, a in ways])
    state, states = min(range(4), key=lambda s: cost[s] + ENDINGS[s][0]), {}
    for i in range(len(parts) - 1, -1, -1):
        states[parts[i][0]] = (trail[i][state], state if i < len(parts) - 1 else None)
        state = trail[i][state]
    return states


def _turn(role: int, opened: bool, text: str = "") -> str:
    return ("<|im_end|>\n" if opened else "") + f"<|im_start|>{NAMES[role]}\n{text}"


def _render(step: tuple[int, int, tuple], text: str, last: bool) -> str:
    before, role, (inserted, merged) = step
    if merged:
        out = "\n" + text
    else:
        out, opened = "", before != START
        for new in inserted:
            out, opened = out + _turn(new, opened), True
        out += _turn(role, opened, text)
    return out + "".join(_turn(new, True) for new in ENDINGS[role][1]) + "<|im_end|>\n" if last else out


def format_conversations(turns: DataFrame, slices: int | None = None) -> DataFrame:
    """Every row of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) with its repaired role.

    Adds ``place`` (the order of all rows), ``new_role``, ``merged`` (into the turn before it),
    ``inserted`` (the number of empty turns before it) and ``rendered``: joined in the order of
    ``place``, these are the training text of a conversation.

    Roles that are null or unknown count as wrong ones. A null text is empty. Rows with the same
    turn number, repeated rows included, are ordered by role and text and kept. Rows without a
    conversation id form one conversation; those without a turn number come first in theirs. Other
    columns are ignored.
    """
    order = ["conv_id", "turn", "role", "hash"]
    rows = turns.select("conv_id", "turn", "role", "text", F.xxhash64("text").alias("hash"))
    dealt = rows.repartitionByRange(slices, *order) if slices else rows.repartitionByRange(*order)
    dealt = stored(dealt.withColumn("slice", F.spark_partition_id()).drop("hash"), "turns")

    def conversations(table: pa.Table) -> Iterator[tuple[object, list[dict]]]:
        hashed = sorted(table.to_pylist(), key=lambda r: [(r[c] is not None, r[c] if r[c] is not None else 0)
                                                          for c in ("conv_id", "turn")] + [r["role"] or "", r["hash"]])
        return ((key, list(own)) for key, own in groupby(hashed, key=lambda r: r["conv_id"]))

    def in_slices(work: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        return dealt.withColumn("hash", F.xxhash64("text")).groupBy("slice").applyInArrow(work, schema)

    id_kind, turn_kind = (turns.schema[c].dataType.simpleString() for c in ("conv_id", "turn"))

    def border(table: pa.Table) -> pa.Table:
        own = list(conversations(table))
        ends = own if len(own) < 3 else [own[0], own[-1]]
        costs = [[c for entry in range(4) for c in _forward([r["role"] for r in part], entry)[0]] for _, part in ends]
        return pa.table({"conv_id": pa.array([key for key, _ in ends], table.schema.field("conv_id").type),
                         "slice": pa.array([table.column("slice")[0].as_py()] * len(ends), pa.int32()), "costs": costs})

    parts: dict[object, list[tuple[int, list[float]]]] = {}
    for row in in_slices(border, f"conv_id {id_kind}, slice int, costs array<double>").collect():
        parts.setdefault(row.conv_id, []).append((row.slice, row.costs))
    crossings = {(key, part): states for key, own in parts.items() for part, states in _crossings(sorted(own)).items()}

    def solve(table: pa.Table) -> pa.Table:
        part, out = table.column("slice")[0].as_py(), []
        for key, own in conversations(table):
            entry, leave = crossings.get((key, part), (START, None))
            for i, (row, step) in enumerate(zip(own, repair([r["role"] for r in own], entry, leave))):
                last = leave is None and i == len(own) - 1
                out.append((key, row["turn"], row["role"], row["text"], (part << 33) + len(out), NAMES[step[1]], step[2][1],
                            len(step[2][0]), _render(step, row["text"] or "", last)))
        kinds = [table.schema.field("conv_id").type, table.schema.field("turn").type, pa.string(), pa.string(), pa.int64(),
                 pa.string(), pa.bool_(), pa.int32(), pa.string()]
        names = ["conv_id", "turn", "role", "text", "place", "new_role", "merged", "inserted", "rendered"]
        return pa.table([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)

    return in_slices(solve, f"conv_id {id_kind}, turn {turn_kind}, role string, text string, place long, new_role string, "
                            "merged boolean, inserted int, rendered string")


def run_format_conversations(spark: SparkSession, base: str) -> DataFrame:
    return format_conversations(read_table(spark, base, "conversations"))
