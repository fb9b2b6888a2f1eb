"""Summarize, infer, resume and upsert jobs on hand-made and stored tables."""

from __future__ import annotations

import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pairforge.operators.generate import Lead3
from pairforge.plans import catalog
from pairforge.plans.call_log import merge_pairs
from pairforge.plans.infer import infer_job
from pairforge.plans.resume import summarize_resume
from pairforge.plans.summarize import GenerationFailed, summarize_job
from pairforge.sources.pairs_csv import read_pairs_csv
from tests import brute
from tests.backends import AlwaysFails, CannotLoad, Scripted

TEMPLATE = "Summarize the document in three lines of at most 50 characters, each starting with \"- \".\nDocument: {document}"
PREFIX_TOKENS = len(brute.tokens(brute.chat_prompt(TEMPLATE.format(document="x")))) - 1


def templates(spark):
    return spark.createDataFrame(
        [(1, "default", TEMPLATE, True)], "template_id bigint, name string, template string, is_default boolean"
    )


def body(paragraph):
    return json.dumps({"title": "made up", "paragraph": paragraph}, ensure_ascii=False)


def words(n):
    return " ".join(f"w{i}." for i in range(n))


def files_df(spark, items):
    return spark.createDataFrame([(p, b) for p, b in items], "path string, body string")


def test_summarize_statuses(spark, tmp_dir):
    room_edge = 2000 - PREFIX_TOKENS  # prompt of exactly 2000 tokens: no room
    items = [
        ("ok.json", body("First point. Second point! Third? Fourth.")),
        ("n1999.json", body(words(1998))),
        ("n2000.json", body(words(1999))),
        ("n2001.json", body(words(2000))),
        ("room1.json", body(words(room_edge - 1))),
        ("noroom.json", body(words(room_edge))),
        ("raise.json", body("RAISE please. Two.")),
        ("echo.json", body("ECHO_ONLY text.")),
        ("spaces.json", body("SPACES_ONLY text.")),
        ("bad.json", "{not json"),
        ("dup_a.json", body("Same text. Again.")),
        ("dup_b.json", body("Same text. Again.")),
    ]
    out = summarize_job(files_df(spark, items), templates(spark), Scripted(), tmp_dir)
    got = {r["doc_id"]: (r["n_tokens"], r["status"], r["summary"]) for r in out.result.collect()}
    assert got["ok.json"][1:] == ("ok", "- First point\n- Second point\n- Third")
    # 1999 and 2000 tokens pass the input gate, but with the template around
    # them their prompts leave no room for an answer.
    assert got["n1999.json"][:2] == (1999, "no_room")
    assert got["n2000.json"][:2] == (2000, "no_room")
    assert got["n2001.json"][:2] == (2001, "too_long")
    assert got["room1.json"][1] == "ok"
    assert got["noroom.json"][1] == "no_room"
    assert got["raise.json"][1:] == ("error", None)
    assert got["echo.json"][1:] == ("empty", None)
    assert got["spaces.json"][1:] == ("empty", None)
    assert got["dup_a.json"] == got["dup_b.json"]
    assert "bad.json" not in got
    quarantine = {r["doc_id"]: r["status"] for r in spark.read.parquet(out.quarantine_path).collect()}
    assert quarantine == {"bad.json": "parse_error"}
    report = {r["status"]: r["n_docs"] for r in spark.read.parquet(out.drop_report_path).collect()}
    assert sum(report.values()) == len(items) - 1
    pairs = read_pairs_csv(spark, out.pairs_path).collect()
    assert len(pairs) == sum(1 for v in got.values() if v[1] == "ok")


def test_summarize_fails_when_every_call_fails(spark, tmp_dir):
    items = [("a.json", body("One. Two.")), ("b.json", body("Three."))]
    with pytest.raises(GenerationFailed):
        summarize_job(files_df(spark, items), templates(spark), AlwaysFails(), tmp_dir)
    with pytest.raises(Exception, match="made-up missing weights"):
        summarize_job(files_df(spark, items), templates(spark), CannotLoad(), os.path.join(tmp_dir, "second"))


def test_summarize_matches_rules_on_tables(spark, sf001):
    rf = pd.read_parquet(f"{sf001}/report_files.parquet")
    tp = pd.read_parquet(f"{sf001}/prompt_templates.parquet")
    t1 = tp[tp.template_id == 1].template.iloc[0]
    expected = {}
    for path, b in zip(rf.path, rf.body, strict=True):
        doc, status = brute.scan(b, "paragraph")
        if status != "ok":
            continue
        n = brute.n_tokens(doc)
        prompt = brute.chat_prompt(brute.render(t1, doc))
        if n > 2000:
            expected[path] = (n, "too_long", None)
        elif 2000 - len(brute.tokens(prompt)) <= 0:
            expected[path] = (n, "no_room", None)
        else:
            c = brute.completion(prompt + brute.lead3(doc), prompt)
            expected[path] = (n, "ok", c) if c else (n, "empty", None)
    got = {r["doc_id"]: (r["n_tokens"], r["status"], r["summary"]) for r in catalog.summarize_job_result(spark, sf001).collect()}
    assert got == expected
    ok = [p for p, v in expected.items() if v[1] == "ok"]
    split = brute.split(ok)
    examples = {r["doc_id"]: (r["text"], r["split"]) for r in catalog.corpus_examples(spark, sf001).collect()}
    docs = {p: brute.scan(b, "paragraph")[0] for p, b in zip(rf.path, rf.body, strict=True)}
    assert examples == {p: (brute.training_text(brute.render(t1, docs[p]), expected[p][2]), split[p]) for p in ok}


def test_documents_examples_fixture_counts(spark, sf0001, sf001):
    for base, counts in ((sf0001, {"train": 156, "valid": 40}), (sf001, {"train": 784, "valid": 196})):
        got = {r["split"]: r["count"] for r in catalog.documents_examples(spark, base).groupBy("split").count().collect()}
        assert got == counts


def test_infer_job_results_and_failure(spark, tmp_dir):
    requests = spark.createDataFrame(
        [("r1.json", json.dumps({"document": "  Keep edges. Two!\n"})), ("r2.json", '{"paragraph": "x"}'), ("r3.json", "{")],
        "path string, body string",
    )
    out = infer_job(requests, templates(spark), Lead3(), tmp_dir, result_format="json")
    rows = out.results.collect()
    assert [(r["doc_id"], r["input"], r["output"]) for r in rows] == [("r1.json", "  Keep edges. Two!\n", "- Keep edges\n- Two")]
    rejected = {r["doc_id"]: r["status"] for r in spark.read.parquet(out.rejected_path).collect()}
    assert rejected == {"r2.json": "missing_key", "r3.json": "parse_error"}
    failing = spark.createDataFrame(
        [("a.json", json.dumps({"document": "fine."})), ("b.json", json.dumps({"document": "RAISE now."}))],
        "path string, body string",
    )
    with pytest.raises(Exception, match="made-up model failure"):
        infer_job(failing, templates(spark), Scripted(), os.path.join(tmp_dir, "fail"))


def _updates(spark, rows):
    return spark.createDataFrame(
        rows, "doc_id string, document string, summary string, call_id bigint, attempt int, started_at timestamp"
    )


def test_merge_pairs_order_and_replay_free(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 1, 1)
    a = _updates(spark, [("f", "d", "old", 1, 1, t0), ("g", "e", "g1", 2, 1, t0)])
    b = _updates(spark, [("f", "d", "new", 3, 2, t0), ("g", "e", "g0", 0, 1, t0)])
    one = merge_pairs(merge_pairs(None, a), b)
    two = merge_pairs(merge_pairs(merge_pairs(None, b), a), b)
    def key(df):
        return sorted(tuple(r) for r in df.collect())

    assert key(one) == key(two)
    assert {r["doc_id"]: r["summary"] for r in one.collect()} == {"f": "new", "g": "g1"}


def test_resume_calls_only_pending_and_is_idempotent(spark, tmp_dir):
    import datetime as dt

    items = [("a.json", body("Alpha one. Alpha two.")), ("b.json", body("Beta.")), ("c.json", body("Gamma."))]
    files = files_df(spark, items)
    prompt_a = brute.chat_prompt(TEMPLATE.format(document="Alpha one. Alpha two."))
    t0 = dt.datetime(2026, 1, 1)
    calls = spark.createDataFrame(
        [
            (1, "a.json", "teacher-27b-it", 1, 1, None, t0, t0, prompt_a + "- logged", None),
            (2, "b.json", "teacher-27b-it", 1, 1, None, t0, None, None, "boom"),
        ],
        "call_id bigint, path string, model string, template_id bigint, attempt int, seed bigint, "
        "started_at timestamp, finished_at timestamp, generated string, error string",
    )
    state = os.path.join(tmp_dir, "state")
    first = {r["doc_id"]: tuple(r)[1:] for r in summarize_resume(files, calls, templates(spark), Lead3(), state).collect()}
    assert first == {"a.json": ("log", "ok", "- logged"), "b.json": ("new", "ok", "- Beta"), "c.json": ("new", "ok", "- Gamma")}
    appended = spark.read.parquet(os.path.join(state, "calls"))
    assert appended.count() == 2
    # The second restart finds nothing pending; a backend that cannot load proves no call is made.
    second = {r["doc_id"]: tuple(r)[1:] for r in summarize_resume(files, calls, templates(spark), CannotLoad(), state).collect()}
    assert second == first
    assert spark.read.parquet(os.path.join(state, "calls")).count() == 2
    assert appended.where(F.col("attempt") == 2).count() == 1


def test_template_room_report(spark, sf001):
    rf = pd.read_parquet(f"{sf001}/report_files.parquet")
    tp = pd.read_parquet(f"{sf001}/prompt_templates.parquet")
    docs = []
    for b in rf.body:
        d, s = brute.scan(b, "paragraph")
        if s == "ok" and brute.n_tokens(d) <= 2000:
            docs.append(d)
    expected = {}
    for tid, t in zip(tp.template_id, tp.template, strict=True):
        if brute.parse_template(t)[0] not in ("ok", "no_slot"):
            continue
        pts = [len(brute.tokens(brute.chat_prompt(brute.render(t, d)))) for d in docs]
        expected[tid] = (len(pts), sum(pts) / len(pts), sum(2000 - p <= 0 for p in pts), max(pts))
    got = {r["template_id"]: tuple(r)[1:] for r in catalog.template_room_report(spark, sf001).collect()}
    assert set(got) == set(expected)
    for tid, (n, mean, no_room, mx) in expected.items():
        assert got[tid][0] == n and got[tid][2:] == (no_room, mx)
        assert abs(got[tid][1] - mean) < 1e-9


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_echo_mismatch_audit(spark, request, folder):
    base = request.getfixturevalue(folder)
    rf = pd.read_parquet(f"{base}/report_files.parquet")
    inf = pd.read_parquet(f"{base}/infer_files.parquet")
    tp = pd.read_parquet(f"{base}/prompt_templates.parquet").set_index("template_id").template
    docs = {p: brute.scan(b, "paragraph") for p, b in zip(rf.path, rf.body, strict=True)}
    docs.update({p: brute.scan(b, "document") for p, b in zip(inf.path, inf.body, strict=True)})
    calls = pd.read_parquet(f"{base}/model_calls.parquet").drop_duplicates("call_id")
    expected = {}
    for r in calls.itertuples():
        if r.generated is None or docs.get(r.path, (None, ""))[1] != "ok":
            continue
        prompt = brute.chat_prompt(brute.render(tp[r.template_id], docs[r.path][0]))
        if r.generated.startswith(prompt):
            continue
        pos = next((i + 1 for i, (a, b) in enumerate(zip(r.generated, prompt)) if a != b), len(r.generated) + 1)
        expected[r.call_id] = (r.path, len(prompt), pos)
    got = {r["call_id"]: (r["path"], r["prompt_chars"], r["mismatch_at"]) for r in catalog.echo_mismatch_audit(spark, base).collect()}
    assert got == expected


def _latest(calls, paths=None, model=None):
    best = {}
    for r in calls.itertuples():
        if model is not None and r.model != model:
            continue
        if paths is not None and r.path not in paths:
            continue
        key = (r.attempt, r.started_at, r.call_id)
        if r.path not in best or key > best[r.path][0]:
            best[r.path] = (key, r)
    return {p: v[1] for p, v in best.items()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_call_log_outcomes(spark, request, folder):
    base = request.getfixturevalue(folder)
    rf = pd.read_parquet(f"{base}/report_files.parquet")
    inf = pd.read_parquet(f"{base}/infer_files.parquet")
    tp = pd.read_parquet(f"{base}/prompt_templates.parquet").set_index("template_id").template
    calls = pd.read_parquet(f"{base}/model_calls.parquet").drop_duplicates("call_id")
    docs = {p: d for p, (d, s) in ((p, brute.scan(b, "paragraph")) for p, b in zip(rf.path, rf.body, strict=True)) if s == "ok"}
    latest = _latest(calls, model="teacher-27b-it")
    expected, pending = {}, {}
    for p, d in docs.items():
        n = brute.n_tokens(d)
        room = 2000 - len(brute.tokens(brute.chat_prompt(brute.render(tp[1], d))))
        if n > 2000:
            expected[p] = (n, "too_long", None, None)
            continue
        if room <= 0:
            expected[p] = (n, "no_room", None, None)
            continue
        c = latest.get(p)
        if c is None:
            expected[p] = (n, "pending", None, None)
            pending[p] = (n, "no_call")
        elif c.generated is None:
            expected[p] = (n, "error", c.call_id, None)
            pending[p] = (n, "error")
        else:
            comp = brute.completion(c.generated, brute.chat_prompt(brute.render(tp[c.template_id], d)))
            expected[p] = (n, "ok", c.call_id, comp) if comp else (n, "empty", c.call_id, None)
    got = {r["doc_id"]: (r["n_tokens"], r["status"], r["call_id"], r["summary"]) for r in catalog.call_log_pairs(spark, base).collect()}
    assert got == expected
    report = {r["status"]: (r["n_docs"], r["sum_tokens"], r["max_tokens"]) for r in catalog.drop_report(spark, base).collect()}
    for status in {v[1] for v in expected.values()}:
        ns = [v[0] for v in expected.values() if v[1] == status]
        assert report[status] == (len(ns), sum(ns), max(ns))
    assert {r["doc_id"]: (r["n_tokens"], r["reason"]) for r in catalog.pending_files(spark, base).collect()} == pending

    requests = {p: d for p, (d, s) in ((p, brute.scan(b, "document")) for p, b in zip(inf.path, inf.body, strict=True)) if s == "ok"}
    want = {}
    for p, c in _latest(calls, paths=set(requests)).items():
        if c.generated is None:
            want[p] = (c.model, requests[p], None, "error")
        else:
            out = brute.completion(c.generated, brute.chat_prompt(brute.render(tp[c.template_id], requests[p])))
            want[p] = (c.model, requests[p], out, "empty" if out == "" else "ok")
    got = {r["doc_id"]: (r["model"], r["input"], r["output"], r["status"]) for r in catalog.infer_log_results(spark, base).collect()}
    assert got == want

    nonempty = {}
    for r in calls.itertuples():
        if r.model == "teacher-27b-it" and r.generated is not None and r.path in docs:
            comp = brute.completion(r.generated, brute.chat_prompt(brute.render(tp[r.template_id], docs[r.path])))
            if comp:
                nonempty[r.call_id] = (r.path, docs[r.path], comp)
    got = {r["call_id"]: (r["path"], r["document"], r["summary"]) for r in catalog.pair_nonempty(spark, base).collect()}
    assert got == nonempty
