"""Streaming jobs on small landing folders: replays across batches, restarts."""

from __future__ import annotations

import datetime as dt
import os

from pairforge.streaming.live import best_per_run_live, call_outcome_counts, current_table, start_complete_table

CALLS = "call_id bigint, path string, model string, started_at timestamp, generated string"
T0 = dt.datetime(2026, 5, 1, 10, 15)


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _run(spark, schema, landing, build, table, checkpoint):
    struct = spark.createDataFrame([], schema).schema
    stream = spark.readStream.schema(struct).option("maxFilesPerTrigger", 1).parquet(landing)
    start_complete_table(build(stream), table, checkpoint).awaitTermination()


def test_call_counts_drop_replays_across_batches_and_restarts(spark, tmp_dir):
    landing, table, ck = (os.path.join(tmp_dir, x) for x in ("landing", "counts", "ck"))
    # Made-up call log rows; call 1 is replayed in a later file.
    _land(spark, [(1, "a", "m", T0, "x"), (2, "b", "m", T0, None)], CALLS, landing)
    _land(spark, [(1, "a", "m", T0, "x"), (3, "c", "m", T0 + dt.timedelta(hours=1), "y")], CALLS, landing)
    _run(spark, CALLS, landing, call_outcome_counts, table, ck)
    # A late row for the first hour and another replay land after a restart.
    _land(spark, [(4, "d", "m", T0, "z"), (3, "c", "m", T0 + dt.timedelta(hours=1), "y")], CALLS, landing)
    _run(spark, CALLS, landing, call_outcome_counts, table, ck)
    got = {(r["hour"].hour, r["outcome"]): r["n_calls"] for r in current_table(spark, table).collect()}
    assert got == {(10, "answered"): 2, (10, "error"): 1, (11, "answered"): 1}


LOG = "run_id bigint, step bigint, epoch double, loss double, eval_loss double, learning_rate double, logged_at timestamp"


def test_live_best_absorbs_late_lines(spark, tmp_dir):
    landing, table, ck = (os.path.join(tmp_dir, x) for x in ("landing", "best", "ck"))
    at = [T0 + dt.timedelta(minutes=i) for i in range(4)]
    _land(spark, [(1, 10, 0.1, None, 2.0, None, at[0]), (1, 30, 0.3, None, 1.5, None, at[2])], LOG, landing)
    _run(spark, LOG, landing, best_per_run_live, table, ck)
    # A line logged earlier but arriving late ties the best and so wins it.
    _land(spark, [(1, 20, 0.2, None, 1.5, None, at[1]), (2, 5, 0.0, None, float("nan"), None, at[3])], LOG, landing)
    _run(spark, LOG, landing, best_per_run_live, table, ck)
    got = {r["run_id"]: (r["best_step"], r["best_loss"]) for r in current_table(spark, table).collect()}
    assert got == {1: (20, 1.5), 2: (None, None)}


FILES = "path string, body string, landed_at timestamp"


def test_corpus_ingest_records_each_file_once(spark, tmp_dir):
    from pairforge.streaming.ingest import ingested, start_corpus_ingest

    landing, out, ck = (os.path.join(tmp_dir, x) for x in ("landing", "out", "ck"))
    struct = spark.createDataFrame([], FILES).schema

    def run():
        stream = spark.readStream.schema(struct).option("maxFilesPerTrigger", 1).parquet(landing)
        start_corpus_ingest(stream, out, ck).awaitTermination()

    # Made-up corpus files, one of them broken.
    _land(spark, [("a.json", '{"paragraph": "x"}', T0), ("b.json", "{oops", T0)], FILES, landing)
    run()
    _land(spark, [("c.json", '{"paragraph": " y "}', T0 + dt.timedelta(days=20))], FILES, landing)
    run()
    run()  # nothing new: no repeated rows
    got = sorted((r["doc_id"], r["document"], r["status"]) for r in ingested(spark, out).collect())
    assert got == [("a.json", "x", "ok"), ("b.json", None, "parse_error"), ("c.json", " y ", "ok")]
    quarantined = spark.read.option("basePath", f"{out}/quarantine").parquet(f"{out}/quarantine/batch=*").collect()
    assert [(r["doc_id"], r["status"]) for r in quarantined] == [("b.json", "parse_error")]


def test_summarize_and_infer_streams_equal_batch(spark, tmp_dir):
    import json

    from pairforge.operators.generate import Lead3
    from pairforge.plans.infer import infer_job
    from pairforge.plans.summarize import summarize_job
    from pairforge.streaming.summarize import inferred, start_infer_stream, start_summarize_stream, summarized

    templates = spark.createDataFrame(
        [(1, "default", "Summarize:\n{document}", True)],
        "template_id bigint, name string, template string, is_default boolean",
    )
    # Made-up corpus and request files landing in two slices.
    first = [("a.json", json.dumps({"paragraph": "One. Two. Three. Four."}), T0), ("bad.json", "[", T0)]
    second = [("c.json", json.dumps({"paragraph": "Late file."}), T0 + dt.timedelta(days=3))]
    struct = spark.createDataFrame([], FILES).schema
    for kind, body_key in (("summarize", "paragraph"), ("infer", "document")):
        rows1 = [(p, b.replace('"paragraph"', f'"{body_key}"'), t) for p, b, t in first]
        rows2 = [(p, b.replace('"paragraph"', f'"{body_key}"'), t) for p, b, t in second]
        landing, out, ck = (os.path.join(tmp_dir, kind, x) for x in ("landing", "out", "ck"))
        for rows in (rows1, rows2):
            _land(spark, rows, FILES, landing)
            stream = spark.readStream.schema(struct).option("maxFilesPerTrigger", 1).parquet(landing)
            start = start_summarize_stream if kind == "summarize" else start_infer_stream
            start(stream, templates, Lead3(), out, ck).awaitTermination()
        everything = spark.createDataFrame(rows1 + rows2, FILES)
        if kind == "summarize":
            batch = summarize_job(everything, templates, Lead3(), os.path.join(tmp_dir, "batch_s")).result
            cols = ("doc_id", "n_tokens", "status", "summary")
            streamed = summarized(spark, out)
        else:
            batch = infer_job(everything, templates, Lead3(), os.path.join(tmp_dir, "batch_i")).results
            cols = ("doc_id", "input", "output")
            streamed = inferred(spark, out)
        assert sorted(tuple(r[c] for c in cols) for r in streamed.collect()) == sorted(
            tuple(r[c] for c in cols) for r in batch.collect()
        )
