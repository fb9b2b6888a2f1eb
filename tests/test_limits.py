"""Large inputs, unusable templates, stream errors and replays, against plain Python."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from pairforge.functions import subword
from pairforge.operators.conversations import chat_render
from pairforge.operators.generate import generate
from pairforge.operators.pairs import pair_row_ids, strip_prompt_echo
from pairforge.operators.prompts import Prompt
from pairforge.operators.templates import template_parts, template_room_report
from pairforge.plans.summarize import summarize_job
from pairforge.plans.train import train_job
from pairforge.sources.corpus import scan_corpus
from pairforge.sources.pairs_csv import write_pairs_csv
from pairforge.sources.tables import read_table
from pairforge.streaming.live import best_per_run_live
from tests.backends import AlwaysFails, CountsHeldRows, Scripted

TEMPLATE_COLUMNS = "template_id BIGINT, template STRING, is_default BOOLEAN"


def test_large_json_values_are_valid(spark):
    bodies = {"text": json.dumps({"paragraph": "a" * 21_000_000}), "number": '{"paragraph": "b", "n": ' + "7" * 1001 + "}"}
    files = spark.createDataFrame([(f"raw/x/{k}.json", v) for k, v in bodies.items()], "path STRING, body STRING")
    rows = scan_corpus(files).select("status", F.length("document").alias("n")).collect()
    assert sorted((r["status"], r["n"]) for r in rows) == [("ok", 1), ("ok", 21_000_000)]


def test_room_report_of_many_templates(spark):
    texts = ["a b", " a b ", "　a  b　", "", " ", "c" * 5, None and "" or "x\ny z"]
    shapes = ["{document}", "p {document}", "p{document}q {document}", "none", " {document} "]
    docs = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "doc_id STRING, document STRING")
    rows = [(i, shapes[i % 5], False) for i in range(1005)]
    report = template_room_report(docs, spark.createDataFrame(rows, TEMPLATE_COLUMNS), max_length=5).collect()
    assert len(report) == 1005
    for r in report:
        prompts = [shapes[r["template_id"] % 5].replace("{document}", t).strip() for t in texts]
        cut = str.maketrans("\t\n\r\f\v", "     ")
        counts = [
            len([x for x in f"<bos><start_of_turn>user\n{p}<end_of_turn>\n".translate(cut).split(" ") if x]) for p in prompts
        ]
        want = (len(texts), sum(counts) / len(texts), sum(c >= 5 for c in counts), max(counts))
        assert (r["n_docs"], r["mean_prompt_tokens"], r["n_no_room"], r["max_prompt_tokens"]) == want


@pytest.mark.parametrize("template", ["{title} {document}", "{document"])
def test_unusable_template_fails(spark, template):
    templates = spark.createDataFrame([(1, template, True)], TEMPLATE_COLUMNS)
    with pytest.raises(Exception, match="unusable prompt template"):
        spark.range(1).select(template_parts(templates)).collect()


def test_null_turns_are_values(spark):
    rows = [(1, None, "user", "a"), (1, 1, "assistant", "b"), (2, None, "user", "a"), (2, None, "assistant", "b")]
    made = spark.createDataFrame(rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING")
    assert {r["conv_id"]: r["status"] for r in chat_render(made).collect()} == {1: "ok", 2: "rejected"}


def test_echo_strip(spark):
    templates = spark.createDataFrame([(1, "Sum up: {document}", True)], TEMPLATE_COLUMNS)
    echo = "<bos><start_of_turn>user\nSum up: {}<end_of_turn>\n"
    pairs = [("d", echo.format("d") + " - s \n"), ("d", echo.format("e") + "- s"), ("d", "- s"), (None, "- s"), ("d", None)]
    rows = pair_row_ids(spark.createDataFrame(pairs, "document STRING, summary STRING"))
    found = strip_prompt_echo(rows, template_parts(templates))
    got = {(r["document"], r["summary"]): (r["echo"], r["summary_fixed"]) for r in found.collect()}
    kinds = ["stripped", "mismatch", "none", "none", "none"]
    assert got == {p: (k, "- s" if k == "stripped" else p[1]) for p, k in zip(pairs, kinds, strict=True)}


def test_failed_batch_is_recorded_and_complete_one_is_reused(spark, sf0001, tmp_dir):
    files, templates = read_table(spark, sf0001, "report_files"), read_table(spark, sf0001, "prompt_templates")
    failed = summarize_job(files, templates, AlwaysFails(), f"{tmp_dir}/a", fail_if_all_fail=False)
    assert failed.result.where("status = 'ok'").count() == 0 < failed.result.where("status = 'error'").count()
    first = summarize_job(files, templates, Scripted(), f"{tmp_dir}/b")
    again = summarize_job(files, templates, AlwaysFails(), f"{tmp_dir}/b", reuse_generations=True)
    assert again.result.where("status = 'ok'").count() == first.result.where("status = 'ok'").count() > 0


def test_infinite_loss_is_no_best(spark):
    schema = "run_id BIGINT, step BIGINT, loss DOUBLE, eval_loss DOUBLE, logged_at TIMESTAMP"
    log = spark.createDataFrame([(1, 5, None, float("inf"), None), (1, 6, None, float("nan"), None)], schema)
    assert best_per_run_live(log).first()["best_step"] is None


def test_train_job_writes_its_plan(spark, sf0001, tmp_dir):
    write_pairs_csv(read_table(spark, sf0001, "summary_pairs"), f"{tmp_dir}/csv")
    out = train_job(spark, f"{tmp_dir}/csv", read_table(spark, sf0001, "prompt_templates"), tmp_dir)
    plan = spark.read.parquet(out.plan_path)
    train = out.examples.where("split = 'train'").count()
    assert plan.count() == 2 * train
    assert {"step", "is_eval", "is_log"} < set(plan.columns)
    assert plan.agg(F.max("step")).first()[0] == 2 * -(-train // 4)


MOST_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
MOST_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_generation_holds_few_documents_at_once(spark):
    spark.conf.unset(MOST_ROWS)
    docs = spark.range(2500).repartition(1).selectExpr("id", "'a' AS document", "9 AS max_new_tokens", "id AS seed")
    places = [int(r["reply"]) for r in generate(docs, CountsHeldRows(), Prompt(("say ", ""))).collect()]
    assert len(places) == 2500 and max(places) < 1000


def test_generation_holds_few_long_documents_at_once(spark):
    spark.conf.unset(MOST_BYTES)
    long = "repeat('a', IF(id = 7, 20000000, 1000000)) AS document"
    docs = spark.range(30).repartition(1).selectExpr("id", long, "9 AS max_new_tokens", "id AS seed")
    found = generate(docs, CountsHeldRows(), Prompt(("say ", ""))).select("reply", F.length("document").alias("n")).collect()
    assert sum(r["n"] for r in found) == 49_000_000
    assert max(int(r["reply"]) for r in found) < 10


def test_subword_ids_of_few_texts_are_held_at_once(monkeypatch):
    sizes = []

    class Letters:
        """A made-up vocabulary: one id for each character."""

        def encode(self, texts, add_bos):
            sizes.append(len(texts))
            return [[ord(x) for x in t] for t in texts]

    monkeypatch.setitem(subword._LOADED, "letters", Letters())
    texts = [None if i % 7 == 0 else chr(65 + i % 26) * (i % 3) for i in range(1000)]
    found = list(subword.SentencePiece("letters").encode(texts))
    assert found == [None if t is None else [ord(x) for x in t] for t in texts]
    assert max(sizes) <= 64
