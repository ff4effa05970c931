"""Role repair against all possible repairs of short conversations made up for the test."""

import random
from itertools import product
from math import inf

from stratum.llm import role_repair as R

SCHEMA = "conv_id long, turn int, role string, text string, action int"


def cheapest(roles):
    """Try every label, merge and insertion."""
    best = inf
    for labels in product(R.ROLES, repeat=len(roles)):
        for ways in product(("plain", "merge", "insert"), repeat=len(roles)):
            cost, said = 0, []
            for old, new, way in zip(roles, labels, ways):
                cost += 0 if old == new else R.RELABEL if old in R.ROLES else R.LABEL
                if way == "merge":
                    cost += R.MERGE if said and said[-1] == new else inf
                    continue
                if way == "insert":
                    cost += R.INSERT
                    said.append("*")
                said.append(new)
            cost += 0 if legal(said) else inf
            best = min(best, cost)
    return best


def legal(said):
    for filled in product(R.ROLES, repeat=said.count("*")) if said else ():
        fill = iter(filled)
        roles = [next(fill) if x == "*" else x for x in said]
        rest = roles[1:] if roles[0] == "system" else roles
        if rest and all(x == ("user", "assistant")[k % 2] for k, x in enumerate(rest)):
            return True
    return False


def cost_of(rows):
    actions = {"merge": R.MERGE, "insert": R.INSERT}
    labels = sum(0 if r["role"] == r["new_role"] else R.RELABEL if r["role"] in R.ROLES else R.LABEL for r in rows)
    return labels + sum(actions.get(r["action"], 0) for r in rows)


def test_least_cost_and_legal_text(spark):
    rng = random.Random(6)
    conversations = {k: [rng.choice([*R.ROLES, "tool"]) for _ in range(rng.randint(1, 4))] for k in range(60)}
    rows = [(k, t, role, f"text {t}", None) for k, roles in conversations.items() for t, role in enumerate(roles)]
    got = R.repair_roles(spark.createDataFrame(rows, SCHEMA)).collect()
    for k, roles in conversations.items():
        mine = sorted((r for r in got if r["conv_id"] == k), key=lambda r: r["turn"])
        assert cost_of(mine) == cheapest(roles), roles
        shown = "".join(r["rendered"] for r in mine)
        assert legal([x.split("\n")[0] for x in shown.split("<|im_start|>")[1:]])
        assert shown.count("<|im_start|>") == shown.count("<|im_end|>") and shown.endswith("<|im_end|>\n")


def test_long_conversation_over_many_partitions(spark):
    rng = random.Random(7)
    roles = [rng.choice([*R.ROLES, None]) for _ in range(3000)]
    rows = [(1, t, role, "x", None) for t, role in enumerate(roles)] + [(0, 1, "user", None, None), (2, None, "assistant", "", None)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    got = R.repair_roles(spark.createDataFrame(rows, SCHEMA))
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got.rdd.getNumPartitions() > 2
    mine = sorted((r for r in got.collect() if r["conv_id"] == 1), key=lambda r: r["turn"])
    costs = [0, inf, inf, inf]
    for role in roles:
        moves = R._MOVES[R.ROLES.get(role, 0)]
        costs = [min(costs[b] + moves[b][a][0] for b in range(4)) for a in range(4)]
    assert cost_of(mine) == min(costs[2:])
    shown = "".join(r["rendered"] for r in mine)
    assert legal([x.split("\n")[0] for x in shown.split("<|im_start|>")[1:]]) and shown.count("<|im_end|>") == shown.count("<|im_start|>")


def test_odd_rows(spark):
    rows = [(None, None, None, None, 1), (None, None, None, None, 1), (5, 0, "USER ", "a", 1), (5, 0, "USER ", "a", 1), (6, 0, "system", "long " * 50_000, 1)]
    got = R.repair_roles(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 5 and {r["action"] for r in got if r["conv_id"] == 5} == {"keep", "merge"}
    assert R.repair_roles(spark.createDataFrame([], SCHEMA)).count() == 0
