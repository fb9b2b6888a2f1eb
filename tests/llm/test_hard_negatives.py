"""Hard negatives against a comparison of every anchor with every vector."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pairforge.llm.hard_negatives import hard_negatives, score_bounds

SCHEMA = "vec_id long, embedding array<float>, label int, rank int, cell string"


def usable(row) -> bool:
    return row[2] is not None and row[1] is not None and all(x is not None and math.isfinite(x) for x in row[1])


def by_brute_force(rows, k=5, n=10):
    whole = {r[0]: (r[2], [math.floor(256 * float(np.float32(x))) for x in r[1]]) for r in rows if usable(r)}
    out = []
    for anchor in (i for i in whole if i % 100 == 0):
        label, mine = whole[anchor]
        scores = {i: sum(a * b for a, b in zip(mine, v, strict=False)) for i, (_, v) in whole.items() if i != anchor}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for positive in [i for i in order if whole[i][0] == label][:k]:
            p = scores[positive]
            fit = [i for i in order if whole[i][0] != label and 30 * p <= 100 * scores[i] <= 90 * p][:n]
            out += [(anchor, positive, rank, i, p, scores[i]) for rank, i in enumerate(fit, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors: clusters, many equal ones, zeros, nulls and components without a number."""
    draw = random.Random(8)
    centres = [[draw.gauss(0, 1) for _ in range(12)] for _ in range(6)]
    made = []
    for i in range(3000):
        vector = [x + draw.gauss(0, 0.4) for x in centres[i % 6]]
        made.append((i, vector if i % 5 else centres[0], draw.randint(0, 3), i, "clash"))
    odd = [None, [0.0] * 12, [1.0, None] * 6, [float("nan")] * 12, [float("inf")] * 12, [1.0, 2.0], []]
    made += [(5000 + 100 * i, x, 1, 0, "clash") for i, x in enumerate(odd)]
    return made + [(6000, centres[1], None, 0, "clash"), (-100, centres[1], 2, 0, "clash")]


def test_equals_brute_force(spark, rows):
    vectors = spark.createDataFrame([*rows, rows[7]], SCHEMA).repartition(7)
    found = hard_negatives(vectors, F.col("vec_id") % 100 == 0)
    assert sorted(map(tuple, found.collect())) == by_brute_force(rows)


def test_few_and_no_rows(spark, rows):
    few = [r for r in rows if r[0] in (0, 1, 2, 3, 4, 100, 101)]
    found = hard_negatives(spark.createDataFrame(few, SCHEMA), F.col("vec_id") % 100 == 0)
    assert sorted(map(tuple, found.collect())) == by_brute_force(few)
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 100 == 0).count() == 0


def test_bounds_hold_every_score():
    draw = np.random.default_rng(3)
    lines = draw.normal(size=(16, 8))
    anchors, tile = draw.normal(size=(50, 8)) * 100, draw.normal(size=(40, 8)) * 100 + 300

    def angles(x):
        cosines = x @ lines.T / np.linalg.norm(x, axis=1)[:, None] / np.linalg.norm(lines, axis=1)
        return np.arccos(np.clip(cosines, -1, 1))

    norms = [np.linalg.norm(x, axis=1) for x in (anchors, tile)]
    least, most = score_bounds(angles(anchors), norms[0], angles(tile), norms[1])
    scores = anchors @ tile.T
    assert (least <= scores.min(axis=1)).all() and (scores.max(axis=1) <= most).all()
    assert (most < norms[0] * norms[1].max()).any()
