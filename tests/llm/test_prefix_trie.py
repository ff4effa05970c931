"""The trie of conversation openings, against one built in memory. All turns are made up for the test."""

import hashlib
import random

import pytest

from stratum.llm import prefix_trie as module
from stratum.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def by_hand(turns, ids=()):
    convs = {c: [] for c in [*ids, *(r[0] for r in turns)] if c is not None}
    for c, turn, role, text, _ in sorted(turns, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        if c is not None:
            convs[c].append((role or "", text or ""))
    nodes = {}
    for c, path in convs.items():
        for d in range(len(path) + 1):
            nodes.setdefault(tuple(path[:d]), []).append(c)
    rows = []
    for path, members in nodes.items():
        subtree = [p for p in nodes if p[: len(path)] == path]
        parents = {p[:-1] for p in nodes if p}
        ends = ",".join(map(str, sorted(c for c in members if len(convs[c]) == len(path))))
        rows.append((
            min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members),
            sum(len(p) == len(path) + 1 for p in subtree), sum(p not in parents for p in subtree),
            sum((len(nodes[p]) - 1) * len(p[-1][1]) for p in subtree if p), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


def found(spark, turns, ids=None, **options):
    frame = spark.createDataFrame(turns, SCHEMA).repartition(5)
    if ids is not None:
        ids = spark.createDataFrame([(i,) for i in ids], "conv_id long")
    return sorted(map(tuple, prefix_trie(frame, ids, **options).collect()), key=str)


@pytest.mark.parametrize("most_counters, hot_part", [(1 << 20, 1e-5), (64, 0.05)])
def test_equals_trie_in_memory(spark, most_counters, hot_part):
    rng = random.Random(5)
    turns = [(c, t, rng.choice(["user", "assistant"]), rng.choice(["hi", "ho", "é😀"]), "own") for c in range(-3, 60) for t in range(rng.randint(0, 6))]
    turns += [(100 + c, t, "user", "same", None) for c in range(40) for t in range(3)]  # a group of copies
    turns += [(7, None, None, None, None), (7, None, None, None, None), (None, 1, "user", "x", None), (8, 1, "user", None, None)]
    ids = [*range(-3, 60), 900, 900, None]
    assert found(spark, turns, ids, most_counters=most_counters, hot_part=hot_part) == by_hand(turns, ids)


def test_long_conversations(spark):
    turns = [(c, t, "user", f"turn {t}" if t < 900 else f"{c} {t}", None) for c in (1, 2) for t in range(1000)]
    turns += [(3, 0, "user", "long " * 100_000, None)]
    got = found(spark, turns)
    assert len(got) == 1 + 900 + 200 + 1
    assert next(r for r in got if r[1] == 0)[:7] == (1, 0, None, 3, 2, 3, sum(len(f"turn {t}") for t in range(900)))


def test_many_ends_at_one_node(spark, monkeypatch):
    turns = [(c, 0, "user", "x", None) for c in range(120_000)]
    digest = hashlib.sha256(",".join(map(str, range(120_000))).encode()).hexdigest()
    assert found(spark, turns)[1] == (0, 1, 0, 120_000, 0, 1, 119_999, digest)
    assert module.PIECE_IDS < 120_000


def test_empty_tables(spark):
    assert found(spark, []) == []
    assert found(spark, [], [4]) == by_hand([], [4])
