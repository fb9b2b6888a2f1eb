"""Remaining jobs against the plain-Python rules on stored tables."""

from __future__ import annotations

import math
from collections import defaultdict

import pandas as pd
import pytest

from pairforge.plans import catalog
from tests import brute


def _docs(base):
    rf = pd.read_parquet(f"{base}/report_files.parquet")
    out = {}
    for p, b in zip(rf.path, rf.body, strict=True):
        d, s = brute.scan(b, "paragraph")
        if s == "ok":
            out[p] = d
    return out


def _template(base, tid=1):
    return pd.read_parquet(f"{base}/prompt_templates.parquet").set_index("template_id").template[tid]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_gate_and_prompt_jobs(spark, request, folder):
    base = request.getfixturevalue(folder)
    docs, t1 = _docs(base), _template(base)
    assert {r["doc_id"]: r["n_tokens"] for r in catalog.token_count(spark, base).collect()} == {
        p: brute.n_tokens(d) for p, d in docs.items()
    }
    kept = {p: d for p, d in docs.items() if brute.n_tokens(d) <= 2000}
    assert {r["doc_id"]: (r["document"], r["n_tokens"]) for r in catalog.token_budget_filter(spark, base).collect()} == {
        p: (d, brute.n_tokens(d)) for p, d in kept.items()
    }
    assert {r["doc_id"]: r["prompt"] for r in catalog.prompt_render(spark, base).collect()} == {
        p: brute.render(t1, d) for p, d in docs.items()
    }
    expected = {}
    for p, d in kept.items():
        pt = len(brute.tokens(brute.chat_prompt(brute.render(t1, d))))
        expected[p] = (pt, 2000 - pt, "no_room" if 2000 - pt <= 0 else "ok")
    got = {r["doc_id"]: (r["prompt_tokens"], r["max_new_tokens"], r["status"]) for r in catalog.generation_budget(spark, base).collect()}
    assert got == expected
    teacher = {r["doc_id"]: r for r in catalog.teacher_generate(spark, base).collect()}
    assert set(teacher) == {p for p, v in expected.items() if v[2] == "ok"}
    for p, r in teacher.items():
        prompt = brute.chat_prompt(brute.render(t1, kept[p]))
        assert r["generated"] == prompt + brute.lead3(kept[p]) and r["status"] == "ok" and r["error"] is None
        assert r["max_new_tokens"] == expected[p][1]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_pair_messages_and_split_reports(spark, request, folder):
    base = request.getfixturevalue(folder)
    sp = pd.read_parquet(f"{base}/summary_pairs.parquet")
    rows = [tuple(None if pd.isna(v) else v for v in r) for r in sp.itertuples(index=False)]
    ids = brute.pair_ids(rows)
    t1 = _template(base)
    got = {r["pair_id"]: [tuple(m) for m in r["messages"]] for r in catalog.chat_messages(spark, base).collect()}
    assert got == {i: [("user", brute.render(t1, d)), ("model", s)] for i, d, s, _ in ids}
    texts = {i: brute.training_text(brute.render(t1, d), s) for i, d, s, _ in ids if d is not None and s is not None}
    split = brute.split(sorted(texts))
    toks = {i: brute.tokens(t) for i, t in texts.items()}
    summary = {r["split"]: tuple(r)[1:] for r in catalog.split_summary(spark, base).collect()}
    for name in ("train", "valid"):
        ns = [min(len(toks[i]), 2048) for i in texts if split[i] == name]
        if ns:
            trunc = sum(len(toks[i]) > 2048 for i in texts if split[i] == name)
            assert summary[name] == (len(ns), sum(ns), trunc, max(ns))
    waste = {r["epoch"]: r for r in catalog.padding_waste_report(spark, base).collect()}
    train = [i for i in texts if split[i] == "train"]
    n_batches = math.ceil(len(train) / 4)
    for epoch, r in waste.items():
        assert r["n_batches"] == n_batches
        assert r["real_tokens"] == sum(min(len(toks[i]), 2048) for i in train)
        assert math.isclose(r["pad_share"], 1 - r["real_tokens"] / r["padded_slots"])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_audit_reports(spark, request, folder):
    base = request.getfixturevalue(folder)
    conv = pd.read_parquet(f"{base}/conversations.parquet")
    replies = conv[(conv.role == "assistant") & conv.text.notna()].drop_duplicates(["conv_id", "turn", "text"])
    expected = {
        (r.conv_id, None if pd.isna(r.turn) else int(r.turn), r.text): brute.audit(brute.strip(r.text))
        for r in replies.itertuples()
    }
    got = {(r["conv_id"], r["turn"], r["text"]): {k: r[k] for k in brute.audit("")} for r in catalog.conversation_reply_audit(spark, base).collect()}
    assert got == expected
    per_model = defaultdict(lambda: defaultdict(int))
    flags = {r["call_id"]: r.asDict() for r in catalog.summary_format_audit(spark, base).collect()}
    calls = pd.read_parquet(f"{base}/model_calls.parquet").drop_duplicates("call_id").set_index("call_id")
    for cid, f in flags.items():
        m = per_model[calls.model[cid]]
        m["n"] += 1
        for k in ("three_lines", "dash_led", "short_lines", "no_markdown", "passes"):
            m[f"n_{k}"] += int(f[k])
    report = {r["model"]: {k: v for k, v in r.asDict().items() if k != "model"} for r in catalog.format_audit_report(spark, base).collect()}
    assert report == {m: dict(v) for m, v in per_model.items()}


def test_benchmark_and_student_infer(spark, sf001):
    bench = pd.read_parquet(f"{sf001}/benchmark.parquet")
    bench = bench[bench.text.notna()].drop_duplicates(["item_id", "text"])
    got = {(r["item_id"], r["input"]): r["output"] for r in catalog.benchmark_infer(spark, sf001).collect()}
    assert got == {(r.item_id, r.text): brute.strip(brute.lead3(r.text)) for r in bench.itertuples()}
    runs = pd.read_parquet(f"{sf001}/train_runs.parquet").sort_values(["started_at", "run_id"])
    run = runs.iloc[-1]
    tid = int(run.template_id) if not pd.isna(run.template_id) else 1
    template = _template(sf001, tid)
    inf = pd.read_parquet(f"{sf001}/infer_files.parquet")
    expected = {}
    for p, b in zip(inf.path, inf.body, strict=True):
        d, s = brute.scan(b, "document")
        if s == "ok":
            prompt = brute.chat_prompt(brute.render(template, d))
            expected[p] = (run.model, d, brute.completion(prompt + brute.lead3(d), prompt))
    got = {r["doc_id"]: (r["model"], r["input"], r["output"]) for r in catalog.student_infer(spark, sf001).collect()}
    assert got == expected
