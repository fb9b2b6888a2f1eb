"""Trainer logs, the model call log and corpus profiles."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pandas as pd
import pytest

from pairforge.operators.checkpoints import best_checkpoint, best_checkpoint_events, best_model_per_run, train_log_dedupe
from pairforge.plans import catalog
from pairforge.streaming.live import best_per_run_live
from tests import brute

NAN = float("nan")
T0 = dt.datetime(2026, 3, 1)


def _log(spark, rows):
    return spark.createDataFrame(
        rows, "run_id bigint, step bigint, epoch double, loss double, eval_loss double, learning_rate double, logged_at timestamp"
    )


def test_running_best_rule(spark):
    losses = [NAN, 2.0, 2.0, 1.5, None, 1.7]
    rows = [(1, (i + 1) * 10, 0.1, None, x, None, T0 + dt.timedelta(minutes=i)) for i, x in enumerate(losses)]
    rows.append((1, 5, 0.0, 3.0, None, 1e-4, T0))  # a training entry, ignored
    got = sorted(best_checkpoint(_log(spark, rows)).collect(), key=lambda r: r["logged_at"])
    assert [r["improved"] for r in got] == [False, True, False, True, False, False]
    assert [r["is_best"] for r in got] == [False, False, False, True, False, False]
    live = best_per_run_live(_log(spark, rows)).first()
    assert (live["best_step"], live["best_loss"]) == (40, 1.5)


def test_events_rule_and_duplicates(spark):
    rows = [(7, i, T0, x) for i, x in enumerate([NAN, 2.0, 2.0, 1.5, None, 1.7])] + [(7, 1, T0, 2.0)]
    events = spark.createDataFrame(rows, "user_id bigint, event_id bigint, ts timestamp, value double")
    got = sorted(best_checkpoint_events(events).collect(), key=lambda r: r["step"])
    assert len(got) == 6
    assert [r["improved"] for r in got] == [False, True, False, True, False, False]
    assert [r["is_best"] for r in got] == [False, False, False, True, False, False]


def test_restart_and_dedupe(spark):
    rows = [
        (1, 100, 0.5, None, 2.0, None, T0),
        (1, 100, 0.5, None, 2.0, None, T0),  # exact replay
        (1, 200, 1.0, None, 1.0, None, T0 + dt.timedelta(hours=1)),
        (1, 100, 0.5, None, 0.5, None, T0 + dt.timedelta(hours=2)),  # restart re-logs step 100
        (1, 100, 0.5, 3.0, None, 1e-4, T0),
        (1, 300, 1.5, None, NAN, None, T0 + dt.timedelta(hours=3)),
        (1, 300, 1.5, None, 0.9, None, T0 + dt.timedelta(hours=3)),
    ]
    log = _log(spark, rows)
    marked = sorted(best_checkpoint(log).collect(), key=lambda r: (r["logged_at"], r["step"]))
    assert [(r["step"], r["eval_loss"], r["improved"]) for r in marked] == [
        (100, 2.0, True),
        (200, 1.0, True),
        (100, 0.5, True),
        (300, 0.9, False),
    ]
    runs = spark.createDataFrame([(1, "student-1"), (2, "student-2")], "run_id bigint, model string")
    best = {r["run_id"]: tuple(r)[1:] for r in best_model_per_run(log, runs).collect()}
    assert best[1][:3] == ("student-1", 100, 0.5) and best[1][4] == 4
    assert best[2] == ("student-2", None, None, None, 0)
    kept = {(r["kind"], r["step"]): r for r in train_log_dedupe(log).collect()}
    assert kept[("eval", 100)]["eval_loss"] == 0.5
    assert kept[("eval", 300)]["eval_loss"] == 0.9
    assert kept[("train", 100)]["loss"] == 3.0 and len(kept) == 4


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_call_log_queries(spark, request, folder):
    base = request.getfixturevalue(folder)
    mc = pd.read_parquet(f"{base}/model_calls.parquet").drop_duplicates("call_id")
    teacher = mc[mc.model == "teacher-27b-it"]
    latest = {}
    for r in teacher.itertuples():
        key = (r.attempt, r.started_at, r.call_id)
        if r.path not in latest or key > latest[r.path][0]:
            latest[r.path] = (key, r)
    got = {r["path"]: (r["call_id"], r["status"]) for r in catalog.latest_reply_per_file(spark, base).collect()}
    assert got == {p: (v[1].call_id, "error" if v[1].generated is None else "ok") for p, v in latest.items()}

    report = {(r["model"], r["outcome"]): r for r in catalog.call_outcome_report(spark, base).collect()}
    for (model, outcome), g in mc.assign(outcome=mc.generated.isna().map({True: "error", False: "answered"})).groupby(
        ["model", "outcome"]
    ):
        r = report[(model, outcome)]
        done = g[g.finished_at.notna()]
        secs = ((done.finished_at - done.started_at).dt.total_seconds()).sum()
        assert (r["n_calls"], r["n_paths"], r["n_unfinished"]) == (len(g), g.path.nunique(), int(g.finished_at.isna().sum()))
        assert math.isclose(r["total_seconds"], secs, rel_tol=1e-9, abs_tol=1e-6)

    for r in catalog.call_latency_quantiles(spark, base).collect():
        done = mc[(mc.model == r["model"]) & mc.finished_at.notna()]
        durs = sorted((done.finished_at - done.started_at).dt.total_seconds())
        n = len(durs)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(durs) if math.isclose(x, v, abs_tol=1e-9)]
            assert ranks and min(abs(k - exact) for k in ranks) <= math.ceil(0.01 * n)

    retries = {r["path"]: r for r in catalog.retry_report(spark, base).collect()}
    counts = teacher.groupby("path").call_id.nunique()
    assert set(retries) == set(counts[counts >= 2].index)
    for p, r in retries.items():
        assert r["final_status"] == ("error" if latest[p][1].generated is None else "ok")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_profiles(spark, request, folder):
    base = request.getfixturevalue(folder)
    rf = pd.read_parquet(f"{base}/report_files.parquet")
    docs = {}
    for p, b in zip(rf.path, rf.body, strict=True):
        d, s = brute.scan(b, "paragraph")
        if s == "ok":
            docs[p] = d
    ntok = {p: brute.n_tokens(d) for p, d in docs.items()}
    hist = {r["bin_start"]: (r["n_docs"], r["share"]) for r in catalog.token_length_histogram(spark, base).collect()}
    bins = Counter((n // 250) * 250 for n in ntok.values())
    assert {b: v[0] for b, v in hist.items()} == dict(bins)
    assert math.isclose(sum(v[1] for v in hist.values()), 1.0)
    sweep = {r["max_input_length"]: tuple(r)[1:] for r in catalog.gate_sweep(spark, base).collect()}
    for lim in (500, 1000, 2000, 4000, 8000):
        kept = [n for n in ntok.values() if n <= lim]
        assert sweep[lim] == (len(kept), len(ntok) - len(kept), sum(kept))
    groups = defaultdict(list)
    for p, d in docs.items():
        groups[d].append(p)
    dups = {r["first_path"]: r["n_files"] for r in catalog.duplicate_documents(spark, base).collect()}
    assert dups == {min(ps): len(ps) for ps in groups.values() if len(ps) >= 2}
    approx = catalog.distinct_documents_approx(spark, base).first()
    assert approx["n_docs"] == len(docs)
    assert abs(approx["approx_distinct"] - len(groups)) <= 0.02 * len(groups)
    assert approx["approx_distinct"] <= len(docs)
    delays = {r["folder"]: r for r in catalog.landing_delay_report(spark, base).collect()}
    assert sum(r["n_files"] for r in delays.values()) == len(rf)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_committee_reports(spark, request, folder):
    base = request.getfixturevalue(folder)
    rf = pd.read_parquet(f"{base}/report_files.parquet")
    import json

    per = defaultdict(list)
    for b in rf.body:
        d, s = brute.scan(b, "paragraph")
        if s != "ok":
            continue
        obj = json.loads(b)
        committee = obj.get("committee") if isinstance(obj.get("committee"), str) else None
        per[committee].append(brute.n_tokens(d))
    profile = {r["committee"]: tuple(r)[1:] for r in catalog.committee_token_profile(spark, base).collect()}
    assert profile == {c: (len(v), sum(v), max(v), sum(n > 2000 for n in v)) for c, v in per.items()}
    drops = defaultdict(int)
    for r in catalog.committee_drop_report(spark, base).collect():
        drops[r["committee"]] += r["n_docs"]
    assert dict(drops) == {c: len(v) for c, v in per.items()}
    for r in catalog.token_length_quantiles(spark, base).collect():
        values = sorted(per[r["committee"]])
        n = len(values)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= math.ceil(0.01 * n)
