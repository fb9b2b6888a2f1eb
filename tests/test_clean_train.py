"""Whole answers, groups on one side and batches of similar length, against plain Python."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pairforge.operators.batches import length_batch_plan
from pairforge.operators.split import grouped_split
from pairforge.plans.clean_train import clean_train_job
from tests import brute


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def plain_split(keys: dict[str, str], share: float = 0.2) -> dict[str, str]:
    """Groups tried one after the other."""
    groups = defaultdict(list)
    for example, key in keys.items():
        groups[key].append(example)
    free, side = math.ceil(share * len(keys)), {}
    for key in sorted(groups):
        fits = len(groups[key]) <= free
        free -= len(groups[key]) if fits else 0
        side |= dict.fromkeys(groups[key], "valid" if fits else "train")
    return side


@pytest.mark.parametrize("sizes", [[1] * 50, [30, 9, 5, 5, 3, 2, 2, 1, 1, 1], [100], [7] * 9 + [2] * 4, []])
def test_groups_stay_together(spark, tmp_dir, sizes):
    for seed in range(3):
        keys = {f"{g}-{i}": md5(f"{seed}:{g}") for g, n in enumerate(sizes) for i in range(n)}
        rows = spark.createDataFrame(list(keys.items()), "id string, key string").repartition(5)
        found = grouped_split(rows, "key", "id", f"{tmp_dir}/{seed}").collect()
        assert {r["id"]: r["split"] for r in found} == plain_split(keys)


def plain_plan(lengths: dict[str, int], size: int, per_window: int) -> set[tuple]:
    out, n_batches = set(), math.ceil(len(lengths) / size)
    for epoch in (0, 1):
        order, number = sorted(lengths, key=lambda i: (md5(f"42:{epoch}:{i}"), i)), 0
        for start in range(0, len(order), size * per_window):
            window = order[start : start + size * per_window]
            window = sorted(window, key=lambda i: (-lengths[i], order.index(i)))
            batches = [window[i : i + size] for i in range(0, len(window), size)]
            for batch in sorted(batches, key=lambda b: min(map(order.index, b))):
                width = max(lengths[i] for i in batch)
                out |= {(epoch, i, number, epoch * n_batches + number + 1, width) for i in batch}
                number += 1
    return out


def test_batches_of_similar_length(spark):
    draw = random.Random(2)
    lengths = {f"p{i}": draw.choice([3, 5, 90, draw.randint(1, 2000)]) for i in range(333)}
    rows = spark.createDataFrame(list(lengths.items()), "pair_id string, n_tokens int").repartition(6)
    found = length_batch_plan(rows, window_batches=5).collect()
    assert {tuple(r) for r in found} == plain_plan(lengths, 4, 5) and len(found) == 666


def test_no_answer_is_cut(spark, sf0001, tmp_dir):
    templates = spark.read.parquet(f"{sf0001}/prompt_templates.parquet")
    template = templates.where("is_default").first()["template"]
    # Made-up pairs: long documents, long answers, edges that strip removes, and copies.
    words = [f"w{i}" for i in range(3000)]
    texts = [" ".join(words[:n]) for n in (0, 1, 2015, 2020, 2025, 2026, 2027, 2999)]
    documents = texts + ["\n " + texts[-1] + " 　\n", "  ", texts[-1], "　" + texts[4]]
    answers = ["- a\n- b", " ".join(words[:1500]), " ".join(words[:2100])]
    pairs = {f"{i}-{j}": (d, s) for i, d in enumerate(documents) for j, s in enumerate(answers)}
    rows = spark.createDataFrame([(k, *v) for k, v in pairs.items()], "example_id string, document string, summary string")
    found = {r["example_id"]: r for r in clean_train_job(rows.repartition(4), templates, tmp_dir).collect()}

    want, keys = {}, {}
    for example, (document, answer) in pairs.items():
        ends = [m.end() for m in brute.TOKEN.finditer(document)]
        for cut in range(len(ends) + 1):
            short = document if not cut else document[: ends[-cut - 1]] if cut < len(ends) else ""
            n = len(brute.tokens(brute.training_text(brute.render(template, short), answer)))
            if n <= 2048:
                want[example], keys[example] = (n, cut), md5("42:" + document)
                break
    assert {k: (r["n_tokens"], r["tokens_cut"]) for k, r in found.items()} == want
    assert {k: r["split"] for k, r in found.items()} == plain_split(keys)
    quarantine = spark.read.parquet(f"{tmp_dir}/quarantine")
    assert {r["example_id"] for r in quarantine.collect()} == set(pairs) - set(want)
    padded = spark.read.parquet(f"{tmp_dir}/batches")
    assert padded.where(F.size("padded") != F.col("width")).count() == 0
    assert padded.count() == 2 * sum(r["split"] == "train" for r in found.values())
