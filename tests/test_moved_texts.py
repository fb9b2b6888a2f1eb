"""Texts are shuffled and stored no more often than a job needs."""

from __future__ import annotations

import datetime as dt

from pairforge.operators.batches import batch_pad
from pairforge.plans.call_log import changes_pairs, merge_pairs, teacher_updates

PAIRS = "doc_id STRING, document STRING, summary STRING, call_id BIGINT, attempt INT, started_at TIMESTAMP"
CALLS = "call_id BIGINT, path STRING, model STRING, template_id BIGINT, attempt INT, started_at TIMESTAMP, generated STRING"
DAY = dt.datetime(2024, 1, 1)


def test_replayed_updates_change_no_pairs(spark):
    first = spark.createDataFrame([("a", "x", "1", 1, 1, DAY), ("b", "y", "2", 2, 2, DAY)], PAIRS)
    table = merge_pairs(None, first)
    assert not changes_pairs(table, first)
    assert not changes_pairs(table, spark.createDataFrame([("b", "y", "0", 9, 1, DAY)], PAIRS))
    assert changes_pairs(table, spark.createDataFrame([("b", "y", "3", 3, 2, DAY)], PAIRS))
    assert changes_pairs(table, spark.createDataFrame([("c", "z", "4", 0, 1, DAY)], PAIRS))


def test_replayed_calls_are_removed_without_a_shuffle_of_their_own(spark, monkeypatch):
    # Made-up calls: the second row is a replay of the first.
    calls = spark.createDataFrame([(1, "a", "teacher-27b-it", 1, 1, DAY, "p" * 99 + "answer")] * 2, CALLS)
    docs = spark.createDataFrame([("a", "x", "ok")], "doc_id STRING, document STRING, status STRING")
    templates = spark.createDataFrame([(1, "{document}", True)], "template_id BIGINT, template STRING, is_default BOOLEAN")
    updates = teacher_updates(calls, docs.hint("merge"), templates)
    assert updates.count() == 1
    plan = updates._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(path") == 2 and "Exchange hashpartitioning(call_id" not in plan


def test_padded_tokens_cross_the_shuffle_as_text(spark):
    rows = [("a", ["x", "é<eos>", "z"], 3), ("b", [], 0), ("c", ["w"], 1)]
    tokenized = spark.createDataFrame(rows, "pair_id STRING, tokens ARRAY<STRING>, n_tokens INT")
    plan = spark.createDataFrame([(e, x, 0) for e in (0, 1) for x in "abc"], "epoch INT, pair_id STRING, batch INT")
    padded = batch_pad(plan, tokenized, pad_token="-")
    assert "array_join(tokens" in padded._jdf.queryExecution().optimizedPlan().toString()
    found = {(r["epoch"], r["pair_id"]): r["padded"] for r in padded.collect()}
    assert found == {(e, x): t + ["-"] * (3 - n) for e in (0, 1) for x, t, n in rows}
