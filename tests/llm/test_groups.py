"""Near-duplicate groups against all pairs, components, and exact search against plain sorting."""

import re

import numpy as np
import pytest

from fleetpulse.llm import near_duplicates
from fleetpulse.llm.components import connect
from fleetpulse.llm.near_duplicates import near_duplicate_groups
from fleetpulse.llm.vector_search import nearest_vectors


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_groups_match_all_pairs(odd_docs):
    rows = [(r.doc_id, shingles(r.text, 5)) for r in odd_docs.collect()]
    group = {d: d for d, _ in rows}
    for _ in rows:
        for a, s in rows:
            for b, t in rows:
                if None not in (a, b) and s and t and 100 * len(s & t) >= 80 * len(s | t):
                    group[a] = group[b] = min(group[a], group[b])
    got = near_duplicate_groups(odd_docs, words=5, percent=80).collect()
    order = lambda r: (r[0] is None, r[0])
    assert sorted(map(tuple, got), key=order) == sorted(
        [(d, len(s), group[d], d == group[d]) for d, s in rows], key=order
    )
    assert near_duplicate_groups(odd_docs.limit(0)).count() == 0


@pytest.mark.parametrize("part_bytes", [4 << 20, 2000])
def test_groups_in_a_crowd_of_near_misses(spark, monkeypatch, part_bytes):
    # Made up for the test: edits of one text, most of them a little too far from each other to be linked.
    monkeypatch.setattr(near_duplicates, "PART_BYTES", part_bytes)
    dice = np.random.default_rng(4)
    base = [f"w{i}" for i in range(90)]
    texts = []
    for i in range(150):
        words = list(base)
        for k in dice.integers(0, 90, 1 + i % 4):
            words[k] = f"x{dice.integers(0, 6)}"
        texts.append(" ".join(words))
    rows = [(i, shingles(t, 5)) for i, t in enumerate(texts)]
    group = list(range(len(rows)))
    for a, s in rows:
        for b, t in rows[:a]:
            if 100 * len(s & t) >= 80 * len(s | t) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(group)) and len(set(group)) > 5


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 20)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    got = {r.node: r.component for r in connect(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(2, 21)} | {i: 100 for i in range(101, 120)}


def test_nearest_vectors_match_sorting(spark):
    vectors = [(i, [(i * i) % 17 - 8, (3 * i) % 11 - 5, i % 2]) for i in range(60)] + [(60, [1, 1, 1])] * 2
    odd = [(61, None), (62, [1, None, 2]), (None, [1, 2, 3]), (63, []), (64, [4])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, vector array<long>")
    valid = vectors + odd[3:]
    want = []
    for q, a in [v for v in valid if v[0] % 20 == 0]:
        best = sorted((-sum(x * y for x, y in zip(a, b)), v) for v, b in valid if v != q)[:5]
        want += [(q, n + 1, v, -s) for n, (s, v) in enumerate(best)]
    got = nearest_vectors(table.filter("vec_id % 20 = 0"), table, k=5).collect()
    assert sorted(map(tuple, got)) == sorted(want)
    assert nearest_vectors(table.limit(0), table.limit(0)).count() == 0


def test_blocks_of_vectors_are_not_broadcast(spark):
    table = spark.range(300).selectExpr("id AS vec_id", "array(id, id % 7) AS vector")
    nearest = nearest_vectors(table.filter("vec_id % 20 = 0"), table)
    assert len(nearest.collect()) == 150
    final = nearest._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "SortMergeJoin [q" in final
