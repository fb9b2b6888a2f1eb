"""The retraining set and the comparison of training runs."""

from __future__ import annotations

import math

import pytest

from pairforge.operators.spread import join_totals
from pairforge.plans import catalog
from pairforge.plans.retrain import retrain_job
from pairforge.plans.scorecard import run_scorecard


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_retraining_set_covers_both_sources(spark, tables, request):
    base = request.getfixturevalue(tables)
    legacy = catalog.legacy_pair_echo_strip(spark, base).join(
        catalog.pair_row_ids(spark, base).select("pair_id", "document"), "pair_id"
    )
    want = {
        (r["pair_id"], "legacy", r["summary_fixed"])
        for r in legacy.collect()
        if r["echo"] != "mismatch" and r["document"] is not None and (r["summary_fixed"] or "").strip()
    }
    want |= {(r["doc_id"], "log", r["summary"]) for r in catalog.pairs_upsert(spark, base).collect()}
    rows = catalog.retrain_job(spark, base).collect()
    assert len(rows) == len(want) > 0
    assert {(r["example_id"], r["source"], r["summary"]) for r in rows} == want
    assert sum(r["split"] == "valid" for r in rows) == math.ceil(0.2 * len(rows))
    assert max(r["n_tokens"] for r in rows) <= 2048


def test_retraining_side_outputs(spark, sf0001, tmp_dir):
    # Made-up pairs: a foreign prompt echo, a blank summary, a missing document.
    rows = [("a", "one", "none", "x y"), ("b", "two", "mismatch", "z"), ("c", "three", "none", " \n"), ("d", None, "none", "q")]
    legacy = spark.createDataFrame(rows, "pair_id STRING, document STRING, echo STRING, summary_fixed STRING")
    merged = spark.createDataFrame([("f1", "one", "NA"), ("f2", "six", "s")], "doc_id STRING, document STRING, summary STRING")
    templates = spark.read.parquet(f"{sf0001}/prompt_templates.parquet")
    got = retrain_job(legacy, merged, templates, tmp_dir)
    assert {r["example_id"] for r in got.collect()} == {"a", "f1", "f2"}
    read = spark.read.parquet
    assert [r["pair_id"] for r in read(f"{tmp_dir}/quarantine").collect()] == ["b"]
    assert {"step", "is_eval", "is_log"} < set(read(f"{tmp_dir}/batch_plan").columns)
    assert read(f"{tmp_dir}/heldout_loss").first()["n_pairs"] > 0
    assert spark.read.text(f"{tmp_dir}/pairs_csv").count() >= 4


def test_run_scorecard(spark):
    best = spark.createDataFrame(
        [("r1", "m", 5, 0.5), ("r2", "m", None, None), ("r3", None, 1, 1.0)],
        "run_id STRING, model STRING, best_step BIGINT, best_loss DOUBLE",
    )
    flags = "three_lines", "dash_led", "short_lines", "no_markdown"
    schema = "model STRING, status STRING, line_overlap DOUBLE, " + ", ".join(f"student_{x} BOOLEAN" for x in flags)
    answers = [
        ("m", "compared", 0.5, True, True, True, True),
        ("m", "compared", None, True, True, False, True),
        ("m", "no_teacher", None, None, None, None, None),
        (None, "no_student", None, None, None, None, None),
    ]
    got = {r["run_id"]: tuple(r)[4:] for r in run_scorecard(best, spark.createDataFrame(answers, schema)).collect()}
    assert got == {"r1": (0, 2, 0.5, 1), "r2": (0, 2, 0.5, 1), "r3": (0, 0, None, 0)}


def test_totals_reach_every_row_of_a_common_key(spark):
    rows = spark.range(1000).selectExpr("id", "if(id < 900, 'hot', string(id)) AS key")
    totals = rows.groupBy("key").count().where("key <> '950'")
    found = join_totals(rows, totals, "key", spread_by="id").collect()
    assert len(found) == 1000 and sum(r["count"] == 900 for r in found) == 900
    assert [r["id"] for r in found if r["count"] is None] == [950]
