"""Plan shape: native expressions, one parse per file, pruned scans, no global sorts."""

from __future__ import annotations

import os

import re

from pyspark.sql import functions as F

from pairforge.operators.generate import Lead3, generate
from pairforge.operators.prompts import Prompt
from pairforge.operators.split import train_valid_split
from pairforge.plans import catalog
from pairforge.plans.summarize import gated_prompts
from pairforge.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF", "FlatMapGroupsInPandas")


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_text_jobs_stay_in_the_jvm(spark, sf0001):
    for job in (catalog.prompt_render, catalog.token_count, catalog.summary_format_audit, catalog.chat_render, catalog.sft_text):
        plan = _physical(job(spark, sf0001))
        assert not any(node in plan for node in PYTHON_NODES), job.__name__


def test_one_parse_per_file(spark, sf0001):
    df = catalog.token_budget_filter(spark, sf0001)
    assert _optimized(df).count("from_json(VariantType") == 1


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _physical(catalog.token_count(spark, sf0001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all(s == "path:string,body:string" for s in schemas if "body" in s)
    plan = _physical(catalog.call_latency_quantiles(spark, sf0001))
    schema = re.findall(r"ReadSchema: struct<([^>]*)>", plan)[0]
    assert "generated" not in schema and "path" not in schema


def test_split_rank_is_bucketed(spark, sf0001):
    df = read_table(spark, sf0001, "documents").select(F.col("doc_id").cast("string").alias("id"))
    plan = _physical(train_valid_split(df, "id"))
    # The row-level row_number runs per hash bucket; only the small bucket
    # count table is ordered as a whole.
    assert re.search(r"Window \[row_number\(\).*\[_bucket#\d+\]", plan)


def test_generation_runs_once_per_plan(spark, sf0001):
    docs = catalog.json_corpus_scan(spark, sf0001).where("status = 'ok'").select("doc_id", "document")
    prompt = Prompt.load(read_table(spark, sf0001, "prompt_templates"))
    answered = generate(gated_prompts(docs, prompt), Lead3(), prompt, skip_col="pre_status")
    assert _physical(answered).count("MapInPandas") == 1
    # One copy of each text: the document, and the reply without its prompt.
    texts = [x.name for x in answered.schema if x.dataType.simpleString() == "string"]
    assert texts == ["doc_id", "document", "pre_status", "reply", "gen_error"]


def test_subword_gate_tokenizes_once(spark, sf0001):
    import sentencepiece as spm

    from pairforge.functions.subword import SentencePiece
    from pairforge.session import ship_package

    ship_package(spark)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = catalog.json_corpus_scan(spark, sf0001).where("status = 'ok'").select("doc_id", "document")
    prompt = Prompt.load(read_table(spark, sf0001, "prompt_templates"))
    rows = gated_prompts(docs, prompt, tokenizer=SentencePiece(path))
    kept = rows.where("pre_status IS NULL")
    plan = _physical(kept)
    # One Python evaluation for document counts and one for prompt counts.
    assert plan.count("ArrowEvalPython") == 2
    proc = spm.SentencePieceProcessor(model_file=path)
    for r in rows.select("document", "n_tokens", "max_new_tokens").limit(20).collect():
        assert r["n_tokens"] == len(proc.encode(r["document"], add_bos=True))
        if r["n_tokens"] <= 2000:
            assert r["max_new_tokens"] == 2000 - len(proc.encode(prompt.text(r["document"])))


def test_split_moves_no_text(spark):
    rows = spark.range(1000).selectExpr("cast(id as string) pair_id", "repeat('x', 50) text")
    out = train_valid_split(rows, "pair_id")
    assert out.groupBy("split").count().orderBy("split").collect() == [("train", 800), ("valid", 200)]
    plan = out._jdf.queryExecution().executedPlan().toString()
    # Only the subquery that finds the border may exchange rows, and it has ids alone.
    assert not any("text" in line for line in plan.splitlines() if "Exchange" in line or "Sort " in line)
