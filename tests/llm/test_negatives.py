"""Hard negatives against scoring all pairs."""

import numpy as np
import pytest

from optionledger.llm import hard_negatives
from optionledger.llm.hard_negatives import CoverTree, mine_hard_negatives


def _plain(rows, anchors, positives=5, negatives=5, low=80, high=100):
    usable = [(i, v, x) for i, v, x in rows if i is not None and v and None not in v and x is not None]
    out = set()
    for a, v, x in usable:
        if a not in anchors:
            continue
        scored = sorted((-sum(p * q for p, q in zip(v, w)), i, y == x) for i, w, y in usable
                        if i != a and len(w) == len(v))
        for p, positive, _ in [s for s in scored if s[2]][:positives]:
            fitting = [s for s in scored if not s[2] and low * -p <= 100 * -s[0] <= high * -p][:negatives]
            out |= {(a, positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(fitting, 1)}
    return out


def _made_up_rows(rng, count=500):
    centres = rng.normal(size=(6, 8)) * 40
    vectors = np.floor(centres[rng.integers(0, 6, count)] + rng.normal(size=(count, 8)) * 12).astype(int)
    vectors[::11] *= 3
    rows = [(i * 7 % 1009, v.tolist(), int(rng.integers(0, 3))) for i, v in enumerate(vectors)]
    rows += [(2000 + i, rows[0][1], i % 3) for i in range(12)]
    return rows + [(3000, None, 1), (3001, [1] * 7 + [None], 1), (3002, [5] * 8, None), (3003, [0] * 8, 1),
                   (3004, [2, 3], 1), (3005, [3, 3], 2), (3006, [4, 4], 1), (None, [9] * 8, 1)]


@pytest.mark.parametrize("block, pack", [(4096, 2048), (100, 10)])
def test_negatives_equal_all_pairs(spark, monkeypatch, block, pack):
    monkeypatch.setattr(hard_negatives, "LEAF", 16)
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "PACK", pack)
    rows = _made_up_rows(np.random.default_rng(4))
    table = spark.createDataFrame([(*r, "clash") for r in rows],
                                  "vec_id long, embedding array<long>, label int, score string")
    found = mine_hard_negatives(table, "vec_id % 20 = 0 or vec_id > 2000").collect()
    anchors = {i for i, *_ in rows if i is not None and (i % 20 == 0 or i > 2000)}
    expected = _plain(rows, anchors)
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert mine_hard_negatives(table.limit(0), "true").count() == 0


def test_bounds_hold_for_every_node():
    rng = np.random.default_rng(5)
    vectors, anchors = rng.normal(size=(700, 6)) * rng.choice([1, 9], (700, 1)), rng.normal(size=(9, 6)) * 5
    tree = CoverTree(vectors, leaf=16)
    lowest, highest = tree.bounds(anchors)
    for node, rows in enumerate(tree.members):
        scores = anchors @ vectors[rows].T
        assert (scores.max(axis=1) <= highest[:, node]).all() and (scores.min(axis=1) >= lowest[:, node]).all()
        below = [tree.members[c] for c in tree.children[node]]
        assert not below or sorted(np.concatenate(below)) == sorted(rows)
