"""Near copies whose shingles are all common ones, on texts made up here."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from simbill.llm import near_copies


def pairs_of(text: str) -> frozenset:
    w = text.split()
    return frozenset(zip(w, w[1:]))


def test_lone_pairs_are_found_where_every_shingle_is_in_a_long_list(spark):
    rng = random.Random(3)
    vocabulary = [f"w{x}" for x in range(12)]  # 144 word pairs, each in over 1,000 of the texts' sketches
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(40, 60))) for _ in range(6_000)]
    planted = []
    for at in range(0, 6_000, 15):
        words = texts[at].split()
        while 100 * len(pairs_of(texts[at]) & pairs_of(" ".join(words))) >= 84 * len(pairs_of(texts[at]) | pairs_of(" ".join(words))):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        a, b = pairs_of(texts[at]), pairs_of(" ".join(words))
        if 100 * len(a & b) >= 80 * len(a | b):
            planted.append((at, len(texts)))
            texts.append(" ".join(words))
    assert len(planted) > 200
    out = near_copies.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), width=2).collect()
    group = {r.doc_id: r.component_id for r in out}
    assert [p for p in planted if group[p[0]] != group[p[1]]] == []
    assert len(set(group.values())) > 5_500  # strangers stay apart


@pytest.mark.parametrize("size", [4, 5, 6, 9, 10, 11])
def test_small_sets_that_are_alike_share_a_run(size):
    """Every way to leave out at most a fifth of the union's values leaves both sets a run in common."""
    union = list(range(size))
    for n in range(1, size // 5 + 1):
        for gone in combinations(union, n):
            for split in range(n + 1):
                a, b = ([x for x in union if x not in part] for part in (gone[:split], gone[split:]))
                runs = [{tuple(s[i : i + k]) for k in near_copies.run_lengths(len(s)) for i in range(len(s) - k + 1)} for s in (a, b)]
                assert runs[0] & runs[1]


def test_pairs_that_are_unlike_the_leaders_of_a_long_list_still_meet(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "LIST_BLOCK", 32)
    rng = random.Random(5)
    number = lambda: rng.getrandbits(63)
    nodes, pairs = [], []
    for _ in range(60):
        marks, sketch = number(), [number() for _ in range(64)]
        pairs.append((number(), number()))
        nodes += [(node, 500, marks, sorted([*sketch[:60], *(number() for _ in range(4))])) for node in pairs[-1]]
    nodes = spark.createDataFrame(nodes, "node long, n_shingles long, marks long, sketch array<long>")
    lists = nodes.selectExpr("7L as value", "struct(node, n_shingles, marks) as text", "cast(null as long) as df")
    found = {(r.a, r.b) for r in near_copies.candidates(lists, nodes, 80).collect()}
    assert found == {tuple(sorted(p)) for p in pairs}


def test_a_long_list_gives_pairs_in_proportion_to_its_texts(spark):
    """Forty families of texts in one list, none of them like a leader: each is gathered, but not by all of its pairs."""
    rng = random.Random(8)
    number = lambda: rng.getrandbits(63)
    families, nodes = [], []
    for _ in range(40):
        marks, sketch = number(), [number() for _ in range(64)]
        families.append([number() for _ in range(30)])
        nodes += [(node, 500, marks, sorted([*sketch[:60], *(number() for _ in range(4))])) for node in families[-1]]
    nodes = spark.createDataFrame(nodes, "node long, n_shingles long, marks long, sketch array<long>")
    lists = nodes.selectExpr("7L as value", "struct(node, n_shingles, marks) as text", "cast(null as long) as df")
    found = near_copies.candidates(lists, nodes, 80)
    group = {r.node: r.root for r in near_copies.connected(found).collect()}
    assert [group[x] for f in families for x in f] == [min(f) for f in families for _ in f]
    assert found.count() < 2 * len(group)  # all pairs of the families would be 17,400


def test_likeness_is_the_share_of_common_values_in_the_sketch_of_both():
    rng = random.Random(4)
    for _ in range(200):
        sets = [set(rng.sample(range(150), rng.randint(1, 120))) for _ in range(2)]
        held = [sorted(s)[: near_copies.SKETCH] for s in sets]
        a, b = (np.array(h + [near_copies.NO_VALUE] * (near_copies.SKETCH - len(h))) for h in held)
        union = sorted(sets[0] | sets[1])[: near_copies.SKETCH]
        assert near_copies.likeness(a, b[None])[0] == len(set(union) & sets[0] & sets[1]) / len(union)
