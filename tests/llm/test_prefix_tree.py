"""The tree of conversation prefixes against a plain tree of tuples."""

import hashlib
from collections import defaultdict

import pytest

from fleetpulse.llm.prefix_tree import prefix_tree


def plain(rows):
    convs = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            convs[conv] += [] if turn is role is text is None else [(turn is not None, turn or 0, role or "", text or "")]
    members = defaultdict(list)
    paths = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in convs.items()}
    for c, path in sorted(paths.items()):
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    sums = {}
    for path in sorted(members, key=len, reverse=True):
        own = (len(members[path]) - 1) * len(path[-1][1].split()) if path else 0
        below = [sums[c] for c in children[path]]
        sums[path] = (sum(b[0] for b in below) or 1, own + sum(b[1] for b in below))
    return [
        (m[0], len(p), members[p[:-1]][0] if p else None, len(m), len(children[p]), *sums[p],
         hashlib.sha256(",".join(str(c) for c in m if paths[c] == p).encode()).hexdigest())
        for p, m in members.items()
    ]


def key(row):
    return tuple((x is None, x) for x in row)


# Conversations made up for the test.
FAMILIES = [
    (c, t, "user" if t % 2 == 0 else "assistant", f"turn {t} of {c % 3 if t < 2 else c % 7 if t < 4 else c}" + " word" * (t % 3))
    for c in range(60) for t in range(c % 9)
]
# A log of requests that each hold all turns so far: every node has another smallest member.
STAIRS = [(1000 + c, t, "user", f"step {t}") for c in range(40) for t in range(c)]
COPIES = [(2000 + c, t, "user", "same again") for c in range(100) for t in range(3)]
ODD = [
    (3000, None, "user", "first"), (3000, 0, "user", "second"), (3000, 0, "user", "second"), (3001, 0, None, None),
    (3001, 1, "", ""), (3002, None, None, None), (3003, 5, None, "x y"), (None, 0, "user", "nobody's"), (-4, 0, "user", "same again"),
]


@pytest.mark.parametrize("shard", [4096, 7])
def test_tree_matches_plain_tree(spark, shard):
    rows = FAMILIES + STAIRS + COPIES + ODD
    turns = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn int, role string, text string, node string")
    got = prefix_tree(turns.repartition(5), shard).collect()
    assert sorted(map(tuple, got), key=key) == sorted(plain(rows), key=key)


def test_empty_table(spark):
    assert prefix_tree(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
