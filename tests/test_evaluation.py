"""Scores on unseen files and the bootstrap interval, against plain Python."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import pandas as pd
import pytest

from pairforge.plans import catalog
from tests import brute


def lines(text) -> set[str]:
    found = {brute.strip(x) for x in (text or "").split("\n")}
    return found - {"", "<요약 결과>", "</요약 결과>"}


def overlap(one, other) -> float:
    one, other = lines(one), lines(other)
    return len(one & other) / len(one | other) if one | other else 0.0


def weight(resample: int, path: str) -> int:
    draw = int(hashlib.md5(f"42:{resample}:{path}".encode()).hexdigest()[:8], 16) / 2**32
    total, w = math.exp(-1), 0
    while total <= draw:
        w += 1
        total += math.exp(-1) / math.factorial(w)
    return w


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scores_and_gain(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    runs, pairs, replies = (pd.read_parquet(f"{base}/{x}.parquet") for x in ("train_runs", "run_pairs", "eval_replies"))
    documents = {r["doc_id"]: r["document"] for r in catalog.json_corpus_scan(spark, base).collect() if r["status"] == "ok"}
    teacher = {r["doc_id"]: r["summary"] for r in catalog.pairs_upsert(spark, base).collect()}
    latest = {}
    for r in replies.itertuples():
        key = (r.model, r.path)
        latest[key] = max(latest.get(key, (r.answered_at, -1, None)), (r.answered_at, r.reply_id, r.output), key=lambda x: x[:2])
    trained = defaultdict(set)
    for r in pairs.itertuples():
        trained[r.pairs_path].add(documents.get(r.path))
    want = {}
    for run in runs.itertuples():
        for path, summary in teacher.items():
            outputs = [latest.get((m, path)) for m in (run.model, run.base_model)]
            if all(outputs) and documents[path] not in trained[run.pairs_path]:
                want[run.run_id, path] = tuple(overlap(x[2], summary) for x in outputs)
    found = {(r["run_id"], r["path"]): tuple(r)[2:] for r in catalog.unseen_file_scores(spark, base).collect()}
    assert set(found) == set(want) and want
    assert all(found[key] == pytest.approx(want[key]) for key in want)

    gains = {r["run_id"]: r for r in catalog.finetune_gain(spark, base).collect()}
    assert set(gains) == set(runs.run_id)
    weights = {path: [weight(b, path) for b in range(1000)] for _, path in want}
    for run, row in gains.items():
        mine = {path: (s, b) for (r, path), (s, b) in want.items() if r == run}
        assert row["n_files"] == len(mine)
        if not mine:
            assert tuple(row)[2:] == (None,) * 5
            continue
        means = [sum(x) / len(mine) for x in zip(*mine.values(), strict=True)]
        resampled = []
        for b in range(1000):
            total = sum(weights[p][b] for p in mine)
            if total:
                resampled.append(sum(weights[p][b] * (s - o) for p, (s, o) in mine.items()) / total)
        resampled.sort()
        tail = math.ceil(len(resampled) / 40)
        ends = (resampled[tail - 1], resampled[-tail]) if resampled else (None, None)
        assert tuple(row)[2:] == pytest.approx((*means, means[0] - means[1], *ends), abs=2e-6)
