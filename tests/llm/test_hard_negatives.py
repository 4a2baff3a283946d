"""Hard-negative mining on small made-up vectors, against comparing all of them."""

from __future__ import annotations

import numpy as np
import pytest

from cairn.llm.hard_negatives import PackedVectors, mine_hard_negatives

VECTORS = "vec_id long, label int, embedding array<double>, v string, block int"


def _expected(rows):
    whole = {i: (label, [int(np.floor(256 * x)) for x in v]) for i, label, v in rows}
    for anchor, (label, v) in whole.items():
        if anchor % 100:
            continue
        scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, (_, w) in whole.items() if i != anchor)
        for s, positive in [x for x in scores if whole[x[1]][0] == label][:5]:
            near = [x for x in scores if whole[x[1]][0] != label and 80 * -s <= 100 * -x[0] <= 100 * -s][:5]
            yield from ((anchor, positive, k, i, -s, -t) for k, (t, i) in enumerate(near, 1))


@pytest.mark.parametrize("scale, block", [(0.1, 16_384), (0.1, 90), (300_000.0, 200)])
def test_mining_equals_comparing_all(spark, scale, block):
    # Made-up vectors: many equal ones, short ones, and rows that take no part.
    draw = np.random.default_rng(7)
    vectors = [v.tolist() for v in draw.normal(size=(560, 6)) + 0.4] + [[1.0, 0.5, 0.5, 0.0, 0.2, 1.0]] * 140
    rows = [(i, int(draw.integers(0, 4)), [scale * x for x in v[: 3 if i % 50 == 9 else 6]]) for i, v in enumerate(vectors)]
    odd = [(1000, None, [1.0]), (1100, 1, None), (1200, 1, [1.0, None]), (1300, 1, [float("nan")]), (1400, 1, [float("inf")]), (None, 1, [1.0])]
    table = [(*r, "clash", 1) for r in rows + odd + rows[::90]]
    found = mine_hard_negatives(spark.createDataFrame(table, VECTORS).repartition(3), block=block).collect()
    expected = sorted(_expected(rows))
    assert len(expected) > 50 and sorted(map(tuple, found)) == expected


@pytest.mark.parametrize("size", [1, 10**3, 10**8, 2**61])
def test_packed_products_are_exact(size):
    draw = np.random.default_rng(1)
    vectors = draw.integers(-size, size + 1, (50, 4))
    for anchor in ([0, 0, 0, 0], [1, -1, 0, 1], [-3, 7], [5, 0, -2, 1, 9]):
        exact = [sum(a * b for a, b in zip(anchor, v)) for v in vectors.tolist()]
        found = PackedVectors(vectors).scores(anchor).tolist()
        assert all(x == y for x, y in zip(found, exact) if abs(y) < 2**63)


def test_no_vectors(spark):
    assert mine_hard_negatives(spark.createDataFrame([], VECTORS)).count() == 0
