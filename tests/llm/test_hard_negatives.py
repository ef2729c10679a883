"""Hard negatives against every row compared with every anchor."""

import numpy as np
import pytest

from sentiscope.llm import hard_negatives

SCHEMA = "id long, label int, vector array<long>, anchor_id string"


def brute_force(rows, anchors, positives=5, k=3):
    found = []
    for i, label, v in anchors:
        scores = sorted(((-sum(x * y for x, y in zip(v, w)), j, other) for j, other, w in rows if j != i))
        for s, j, _ in [x for x in scores if x[2] == label][:positives]:
            fits = [x for x in scores if x[2] != label and 50 * -s <= 100 * -x[0] <= 95 * -s][:k]
            found += [(i, j, rank, x[1], -s, -x[0]) for rank, x in enumerate(fits, 1)]
    return sorted(found)


@pytest.mark.parametrize("spread, block", [(40, 8192), (3, 100)])
def test_equals_all_pairs(spark, monkeypatch, spread, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block // 4)
    r = np.random.default_rng(3)
    centres = r.integers(-50, 50, (6, 7))
    rows = [(int(i), int(r.integers(4)), [int(x) for x in centres[i % 6] + r.integers(-spread, spread, 7)]) for i in range(900)]
    rows += [(1000 + i, *rows[7][1:]) for i in range(9)]
    anchors = [x for x in rows if x[0] % 25 == 0]
    odd = [(None, 1, [1] * 7), (25, None, [9] * 7), (2000, 1, None), (2001, 2, []), (2002, 2, [1, 2]), (2003, 1, [None] * 7)]
    table = spark.createDataFrame([(*x, "extra") for x in rows + odd], SCHEMA)
    asking = spark.createDataFrame([(*x, "extra") for x in anchors + anchors[:3] + odd], SCHEMA)
    found = hard_negatives.hard_negatives(table, asking)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, anchors)


def test_few_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    one = spark.createDataFrame([(1, 1, [2, 3], "")], SCHEMA)
    assert hard_negatives.hard_negatives(none, none).count() == 0
    assert hard_negatives.hard_negatives(one, one).count() == 0
    assert hard_negatives.hard_negatives(one, none).count() == 0


def test_leaves_are_left_out():
    r = np.random.default_rng(1)
    rows = np.concatenate([r.normal(c, 1, (500, 3)) for c in ([90, 0, 0], [0, 90, 0], [0, 0, 90], [-90, 0, 0])])
    tree = hard_negatives.HyperplaneTree(rows[::4], float((rows * rows).sum(axis=1).max()))
    leaf = tree.place(rows)
    anchor = np.array([90.0, 0.0, 0.0])
    possible = tree.possible(anchor, np.array([7500]), np.array([9000]))
    scores = rows @ anchor
    assert set(leaf[(scores >= 7500) & (scores <= 9000)]) <= set(possible)
    assert len(possible) < tree.leaves / 2
