"""Run history, agreement, truncation and kept echoes against plain Python on stored tables."""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
import pytest

from pairforge.plans import catalog

TEACHER = "teacher-27b-it"


@pytest.fixture(params=["sf001", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def _versions(base):
    """run_id to version, and call_id to version for calls of recorded runs."""
    runs = pd.read_parquet(f"{base}/summarize_runs.parquet").sort_values(["started_at", "run_id"])
    version = {run: i + 1 for i, run in enumerate(runs.run_id)}
    tied = pd.read_parquet(f"{base}/call_runs.parquet")
    return version, {c: version[r] for c, r in zip(tied.call_id, tied.run_id, strict=True) if r in version}


def test_run_report(spark, base):
    version, of_call = _versions(base)
    calls = pd.read_parquet(f"{base}/model_calls.parquet").drop_duplicates("call_id")
    calls = calls[calls.model == TEACHER]
    rows = [(of_call.get(c.call_id, 0), c) for c in calls.itertuples()]
    answered = defaultdict(set)
    for v, c in rows:
        if c.generated is not None:
            answered[c.path].add(v)
    want = {}
    for run, v in version.items():
        mine = [c for at, c in rows if at == v]
        seconds = sum((c.finished_at - c.started_at).total_seconds() for c in mine if not pd.isna(c.finished_at))
        want[run] = (
            len(mine),
            len({c.path for c in mine}),
            sum(c.generated is None for c in mine),
            sum(any(x < v for x in answered[c.path]) for c in mine),
            pytest.approx(seconds),
        )
    got = catalog.summarize_run_report(spark, base).collect()
    assert len(got) == len(want)
    names = ("n_calls", "n_files", "n_errors", "n_repeated", "total_seconds")
    assert {r["run_id"]: tuple(r[n] for n in names) for r in got} == want


def test_pair_table_history(spark, base):
    _, of_call = _versions(base)
    calls = pd.read_parquet(f"{base}/model_calls.parquet").drop_duplicates("call_id").set_index("call_id")
    replies = {r["call_id"]: (r["path"], r["summary"]) for r in catalog.pair_nonempty(spark, base).collect()}
    by_version = defaultdict(list)
    for call, (path, summary) in replies.items():
        row = calls.loc[call]
        by_version[of_call.get(call, 0)].append((path, (row.attempt, row.started_at, call), summary))
    current, want = {}, {}
    for v in sorted(by_version):
        before = dict(current)
        for path, order, summary in by_version[v]:
            if path not in current or order > current[path][0]:
                current[path] = order, summary, v
        for path in current.keys() - before.keys() | {p for p in before if before[p] != current[p]}:
            old = before.get(path)
            if old:
                want[path, old[2]][1] = v - 1
            want[path, v] = [v, None, current[path][0][2], old and old[0][2], current[path][1]]
    got = catalog.pair_table_history(spark, base).collect()
    names = ("from_version", "to_version", "call_id", "prev_call_id", "summary")
    assert len(got) == len(want)
    assert {(r["doc_id"], r["from_version"]): [r[n] for n in names] for r in got} == want
    now = {r["doc_id"]: (r["call_id"], r["summary"]) for r in got if r["to_version"] is None}
    assert now == {r["doc_id"]: (r["call_id"], r["summary"]) for r in catalog.pairs_upsert(spark, base).collect()}


def test_answer_truncation(spark, base):
    texts = {r["pair_id"]: r["text"] for r in catalog.sft_text(spark, base).collect()}
    fixed = {r["pair_id"]: r["summary_fixed"] for r in catalog.legacy_pair_echo_strip(spark, base).collect()}
    split = str.maketrans(dict.fromkeys("\t\n\r\f\v", " "))
    want = {}
    for pair, text in texts.items():
        tokens = [x for x in text.translate(split).split(" ") if x]
        answer = [x for x in fixed[pair].strip().translate(split).split(" ") if x]
        first = len(tokens) - len(answer)
        kept = sum(first + i < 2048 for i in range(len(answer)))
        lost = "none" if kept == len(answer) else "part" if kept else "all"
        want[pair] = len(tokens), len(answer), kept, lost
    got = catalog.answer_truncation_audit(spark, base).collect()
    assert {r["pair_id"]: tuple(r)[1:] for r in got} == want


def test_kept_echo(spark, base):
    prompts = {r["doc_id"]: r["generated"] for r in catalog.teacher_generate(spark, base).collect()}
    plain = {r["doc_id"]: r for r in catalog.summarize_job_result(spark, base).collect()}
    got = {r["doc_id"]: r for r in catalog.summarize_keep_echo(spark, base).collect()}
    assert got.keys() == plain.keys()
    for doc, row in got.items():
        assert row["status"] == ("ok" if plain[doc]["status"] == "empty" else plain[doc]["status"])
        assert row["summary"] == (prompts[doc] if row["status"] == "ok" else None)
        assert row["status"] != "ok" or row["summary"].strip().endswith(plain[doc]["summary"] or "")


def test_agreement(spark, base):
    answers = {r["doc_id"]: r for r in catalog.infer_log_results(spark, base).collect()}
    requests = {r["doc_id"] for r in catalog.inference_doc_scan(spark, base).collect() if r["status"] == "ok"}
    got = {r["doc_id"]: r for r in catalog.teacher_student_agreement(spark, base).collect()}
    assert got.keys() == requests
    for doc, row in got.items():
        student = answers.get(doc)
        assert row["model"] == (student and student["model"])
        assert (row["status"] == "no_student") == (student is None or student["output"] is None)
        if row["status"] != "compared":
            assert set(tuple(row)[3:]) == {None}
            continue
        lines = {x.strip() for x in student["output"].split("\n")} - {"", "<요약 결과>", "</요약 결과>"}
        assert row["common_lines"] <= len(lines)
        assert row["line_overlap"] is None or 0 <= row["line_overlap"] <= 1
        assert row["student_dash_led"] == all(x.startswith("- ") for x in lines)
    assert any(r["common_lines"] for r in got.values())
