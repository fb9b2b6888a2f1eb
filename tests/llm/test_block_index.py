"""The block-max index against cosines with every example."""

from __future__ import annotations

import pickle

import numpy as np
import pytest

from pairforge.llm.toxicity import BlockMaxIndex


@pytest.mark.parametrize("n", [0, 3, 64, 1000])
def test_nearest_equals_full_search(n):
    draw = np.random.default_rng(n)
    vectors = draw.integers(1, 4, (n, 40)) * (draw.random((n, 40)) < 0.1).astype(float)
    vectors[:, 0] += vectors.sum(axis=1) == 0
    vectors[n // 2 :] = vectors[: n - n // 2]  # repeated examples tie
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids = draw.permutation(n) + 100
    index = BlockMaxIndex(vectors, np.zeros(n), ids)
    for size in (1, 2, 7) * 20:
        terms = np.sort(draw.choice(40, size, replace=False))
        weights = draw.random(size) + 0.1
        weights /= np.linalg.norm(weights)
        cosines = np.round(vectors[:, terms] @ weights, 12)
        want = [int(ids[i]) for i in np.lexsort((ids, -cosines)) if cosines[i] > 0][:15]
        at, found = index.nearest(terms, weights, 15)
        assert index.ids[at].tolist() == want
        assert np.all(np.diff(found) <= 0)


def test_index_travels_small():
    vectors = np.zeros((4096, 1024))
    vectors[np.arange(4096), np.arange(4096) % 1000] = 1.0
    index = BlockMaxIndex(vectors, np.arange(4096) % 2, np.arange(4096))
    sent = pickle.dumps(index)
    assert len(sent) < 1_000_000
    got = pickle.loads(sent)
    for name in ("vectors", "toxic", "ids", "postings", "highest"):
        assert np.array_equal(getattr(got, name), getattr(index, name))
