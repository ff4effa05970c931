"""Repair of conversations whose roles do not alternate, at the least total cost.

A legal conversation is one that a small automaton accepts: an optional system turn, then
user and assistant in turn. Each turn of the input may be kept, relabelled, merged into
the turn before it, or preceded by an empty turn that was left out, all at a cost. Dynamic
programming over the automaton's states finds the cheapest legal reading.

The cost of a stretch of turns is a small matrix, from each state before it to each state
after it, and stretches combine by adding costs. Turns are therefore sorted into
partitions wherever these cut a conversation; one matrix per cut piece decides the states
at the cuts, and every partition then reads its turns on its own. No conversation has to
fit into one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import inf

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {"system": SYSTEM, "user": USER, "assistant": ASSISTANT}
_NAMES = {state: name for name, state in ROLES.items()}
_NEXT = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
#: A conversation may end after these.
_ENDS = (USER, ASSISTANT)

#: Costs; an unknown role is labelled for less than a known one is changed.
MERGE, LABEL, RELABEL, INSERT = 2, 1, 3, 4

_OPEN, _CLOSE = "<|im_start|>{}\n", "<|im_end|>\n"
_STATES = range(4)


def _moves(role: int) -> list[list[tuple[float, str, int]]]:
    """``[before][after]`` = cost, action and inserted state of one turn with the given role (0: unknown)."""
    table = [[(inf, "", 0)] * 4 for _ in _STATES]
    for before in _STATES:
        for after in (SYSTEM, USER, ASSISTANT):
            label = 0 if role == after else RELABEL if role else LABEL
            options = []
            if after in _NEXT[before]:
                options.append((label, "keep" if role == after else "relabel", 0))
            if after == before:
                options.append((label + MERGE, "merge", 0))
            options += [(label + INSERT, "insert", x) for x in _NEXT[before] if after in _NEXT[x]]
            table[before][after] = min(options, default=(inf, "", 0))
    return table


_MOVES = [_moves(role) for role in _STATES]


def repair_roles(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """All columns of ``turns`` with ``new_role``, ``action`` and ``rendered``; columns of these names are replaced.

    Turns are ordered by number, then role and text; NULLs come first, and repeated rows are turns
    of their own. ``action`` is keep, relabel, merge or insert (an empty turn before this one).
    Roles are matched without case and outer spaces. ``rendered`` is the turn's part of the chat text: the
    parts of a conversation, joined in order, are its whole text with role markers. NULL texts
    are empty. Turns without a conversation id form one conversation.
    """
    columns = [c for c in turns.columns if c not in ("new_role", "action", "rendered")]
    turns = turns.select(*columns)
    order = [F.col(conv_col), F.col(turn_col), F.col(role_col), F.xxhash64(text_col)]
    # Written once: both passes below must see the same cuts.
    ordered = turns.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    pieces = ordered.select(F.col(conv_col).cast("string").alias("conv"), F.col(role_col).alias("role"))
    ends = pieces.mapInArrow(_edge_pieces, "part int, last boolean, conv string, costs array<double>")
    cuts = _states_at_cuts([tuple(r) for r in ends.collect()])  # two rows per partition at most
    schema = StructType([*turns.schema.fields])
    for name in ("new_role", "action", "rendered"):
        schema.add(name, StringType())
    return ordered.mapInArrow(lambda batches: _repair(batches, cuts, conv_col, role_col, text_col), schema)


def _roles(column: pa.Array) -> list[int]:
    return [ROLES.get((x or "").strip().lower(), 0) for x in column.to_pylist()]


def _edge_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Costs of the first and the last conversation of a partition, by state before and after."""
    part, done, conv, costs = TaskContext.get().partitionId(), [], None, None
    for batch in batches:
        for name, role in zip(batch.column("conv").to_pylist(), _roles(batch.column("role"))):
            if costs is None or name != conv:
                if costs is not None and not done:
                    done.append((part, False, conv, sum(costs, [])))
                conv, costs = name, [[0 if a == b else inf for b in _STATES] for a in _STATES]
            moves = _MOVES[role]
            costs = [[min(row[b] + moves[b][a][0] for b in _STATES) for a in _STATES] for row in costs]
    if costs is not None:
        done.append((part, True, conv, sum(costs, [])))
    if done:
        kinds = (pa.int32(), pa.bool_(), pa.string(), pa.list_(pa.float64()))
        arrays = [pa.array([r[k] for r in done], kind) for k, kind in enumerate(kinds)]
        yield pa.RecordBatch.from_arrays(arrays, names=["part", "last", "conv", "costs"])


def _best_path(steps: list, start: int, ends: tuple[int, ...]) -> list[int]:
    """States after each step on the cheapest way; ``steps[k](before, after)`` is a cost."""
    costs, back = [0 if s == start else inf for s in _STATES], []
    for step in steps:
        came = [min(_STATES, key=lambda b: costs[b] + step(b, a)) for a in _STATES]
        costs = [costs[came[a]] + step(came[a], a) for a in _STATES]
        back.append(came)
    state = min(ends, key=lambda a: costs[a])
    path = []
    for came in reversed(back):
        path.append(state)
        state = came[state]
    return path[::-1]


def _states_at_cuts(pieces: list[tuple]) -> dict[tuple[int, bool], tuple[int, int | None, bool]]:
    """Per cut piece (partition, whether its last): state before it, after it, whether turns follow."""
    chains: list[list[tuple]] = []
    for piece in sorted(pieces, key=lambda p: p[:2]):
        if chains and chains[-1][-1][0] != piece[0] and chains[-1][-1][2] == piece[2]:
            chains[-1].append(piece)
        else:
            chains.append([piece])
    cuts = {}
    for chain in (c for c in chains if len(c) > 1):
        path = _best_path([lambda b, a, m=piece[3]: m[4 * b + a] for piece in chain], START, _ENDS)
        for k, piece in enumerate(chain):
            cuts[piece[:2]] = (path[k - 1] if k else START, path[k], k + 1 < len(chain))
    return cuts


def _repair(batches: Iterator[pa.RecordBatch], cuts: dict, conv_col: str, role_col: str, text_col: str) -> Iterator[pa.RecordBatch]:
    part = TaskContext.get().partitionId()
    held: list[pa.RecordBatch] = []
    first = True

    def finish(last: bool) -> pa.RecordBatch:
        nonlocal first
        whole = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        # A partition with a single conversation has one piece, its last.
        before, after, goes_on = cuts.get((part, last), (START, None, False)) if first or last else (START, None, False)
        first = False
        roles = _roles(whole.column(role_col))
        path = _best_path([lambda b, a, m=_MOVES[r]: m[b][a][0] for r in roles], before, _ENDS if after is None else (after,))
        out = []
        for text, role, state in zip(whole.column(text_col).to_pylist(), roles, path):
            _, action, inserted = _MOVES[role][before][state]
            shown = "\n" if action == "merge" else _CLOSE if before != START else ""
            if action == "insert":
                shown += _OPEN.format(_NAMES[inserted]) + _CLOSE
            if action != "merge":
                shown += _OPEN.format(_NAMES[state])
            out.append((_NAMES[state], action, shown + (text or "")))
            before = state
        if not goes_on:
            out[-1] = (*out[-1][:2], out[-1][2] + _CLOSE)
        new = [pa.array([r[k] for r in out], pa.string()) for k in range(3)]
        return pa.RecordBatch.from_arrays([*whole.columns, *new], names=[*whole.schema.names, "new_role", "action", "rendered"])

    for batch in batches:
        names = batch.column(conv_col).to_pylist()
        start = 0
        for k, name in enumerate(names):
            if held and k == start and name != held[-1].column(conv_col)[-1].as_py() or k > start and name != names[k - 1]:
                if k > start:
                    held.append(batch.slice(start, k - start))
                yield finish(last=False)
                held, start = [], k
        held.append(batch.slice(start))
    if held:
        yield finish(last=True)
