"""Signature trees and the join of similar n-gram sets against plain comparisons."""

import numpy as np

from lofspark.llm import similar_sets as S
from tests.llm import brute


def _alike(sets, groups):
    wanted = set()
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            if groups[i] != groups[j] and 100 * len(a & b) >= 80 * len(a | b):
                wanted.add((i, j))
    return wanted


def test_traversal_keeps_every_similar_pair():
    random = np.random.default_rng(3)
    sets = []
    for _ in range(60):
        base = random.integers(0, 10_000, random.integers(1, 400))
        sets += [set(base[random.random(len(base)) > loss].tolist()) | {int(base[0])} for loss in random.uniform(0, 0.3, 10)]
    sets.sort(key=len)
    groups = random.integers(0, 400, len(sets))
    groups[100:300] = 7
    bits = np.zeros((len(sets), S.BITMAP_BITS), bool)
    for i, s in enumerate(sets):
        bits[i, np.array(list(s)) * 7919 % S.BITMAP_BITS] = True
    tree = S.signature_tree(np.packbits(bits, axis=1).view(np.uint64), np.array([len(s) for s in sets]), groups)
    assert len(tree) == 3
    i, j, most = S.dual_traversal(tree, tree)
    assert (groups[i] != groups[j]).all()
    assert all(len(sets[a] & sets[b]) <= m for a, b, m in zip(i, j, most, strict=True))
    assert _alike(sets, groups) <= set(zip(i.tolist(), j.tolist(), strict=True))
    assert len(i) < len(sets) ** 2 / 20


def test_groups_by_plain_comparison(spark, monkeypatch):
    random = np.random.default_rng(2)

    def text(n):
        return [f"w{x}" for x in random.integers(0, 5000, n)]

    rows = []
    for _ in range(12):
        base = text(int(random.integers(30, 200)))
        for changes in (0, 0, 1, 1, 2, 3, 4, 5):
            copy = list(base)
            for at in random.integers(0, len(copy), changes):
                copy[at] = f"new{random.integers(1_000_000)}"
            rows.append(" ".join(copy))
    passage = text(60)
    rows += [" ".join([*text(8), *passage, *text(int(random.integers(0, 9)))]) for _ in range(60)]
    rows += [None, "", " \n", "One two", "one  TWO", "one three", "x " * 40_000, "x " * 40_000]
    rows = [(int(i), t) for i, t in zip(random.permutation(len(rows)), rows, strict=True)]
    documents = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, component_id int")
    wanted = [r[:3] for r in brute.groups(rows, 80)]
    assert sorted(map(tuple, S.similar_sets(documents).collect())) == wanted
    monkeypatch.setattr(S, "OUTSIDERS_AT_ONCE", 3)
    monkeypatch.setattr(S, "MEMBERS_AT_ONCE", 5)
    assert sorted(map(tuple, S.similar_sets(documents).collect())) == wanted


def test_nothing_to_join(spark):
    assert S.similar_sets(spark.createDataFrame([], "doc_id long, text string")).count() == 0
