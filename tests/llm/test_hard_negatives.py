"""Hard negatives against brute force, on vectors made up for these tests."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from mercato.llm import hard_negatives

VECTORS = "vec_id long, label int, embedding array<float>, id long, anchor string, scores string, slot int"


def expected(rows, lower, upper, positives, negatives):
    usable = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
              if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, label, anchor in {r[0]: r for r in usable if r[0] % 5 == 0}.values():
        scored = sorted(((-sum(a * b for a, b in zip(anchor, v)), j, other) for j, other, v in usable))
        for s, j, _ in [x for x in scored if x[2] == label and x[1] != i][:positives]:
            inside = [x for x in scored if x[2] != label and -lower * s <= -100 * x[0] <= -upper * s][:negatives]
            out += [(i, j, n, k, -s, -t) for n, (t, k, _) in enumerate(inside, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    vectors = [[rng.choice([-1.0, -0.5, 0.25, 0.5, 1.0, 1.5]) for _ in range(4)] for _ in range(150)]
    made = [(i, i % 3, v) for i, v in enumerate(vectors)]
    made += [(200 + i, i % 2, [0.5, 0.5, 0.5, 0.5]) for i in range(60)]  # a large group of equal vectors
    made += [(300, 1, None), (301, None, [1.0] * 4), (302, 1, [1.0, None, 1.0, 1.0]), (303, 2, [math.nan] * 4),
             (305, 2, [math.inf] * 4), (None, 1, [1.0] * 4), (310, 1, [1.0, 1.0]), (315, 9, [1.0] * 4), (320, 1, [0.0] * 4), (325, 1, [])]
    return made + [made[7], made[7]]


@pytest.mark.parametrize("block", [10_000, 7])
def test_equal_to_brute_force(spark, monkeypatch, rows, block):
    monkeypatch.setattr(hard_negatives, "ROWS", 4 * block)
    monkeypatch.setattr(hard_negatives, "ANCHORS", block)
    monkeypatch.setattr(hard_negatives, "SCORES", 10 * block)
    vectors = spark.createDataFrame([(*r, 1, "x", "y", 2) for r in rows], VECTORS)
    found = hard_negatives.mine(vectors, F.col("vec_id") % 5 == 0, 20, 95, positives=4, negatives=6)
    assert sorted(tuple(r) for r in found.collect()) == expected(rows, 20, 95, 4, 6)


def test_large_components_are_multiplied_exactly():
    a, b = hard_negatives.np.array([[2.0**30 + 1, 1.0]]), hard_negatives.np.array([[2.0**30 + 1, 1.0]])
    assert int(hard_negatives.products(a, b)[0, 0]) == (2**30 + 1) ** 2 + 1


def test_empty_tables_and_no_anchors(spark, rows):
    vectors = spark.createDataFrame([(*r, 1, "x", "y", 2) for r in rows], VECTORS)
    assert hard_negatives.mine(vectors.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.mine(vectors, F.lit(False)).count() == 0
