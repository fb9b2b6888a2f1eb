"""Invented numbers and ageing training sets against plain Python on stored tables."""

from __future__ import annotations

import re

import pandas as pd
import pytest

from pairforge.functions.audit import numbers
from pairforge.plans import catalog


@pytest.fixture(params=["sf001", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def _numbers(text):
    return {x.replace(",", "") for x in re.findall(r"[0-9]+(?:[.,][0-9]+)*", text)}


def test_numbers_of_texts(spark):
    # Texts made up for this test.
    texts = ["제12조, 3.5% 1,200억", "1,,2 .5 6. 7..8 9,.1", "1.2,3.4", "٣ 007 7 7", "", "1," * 20_000 + "1"]
    rows = spark.createDataFrame([(x,) for x in [*texts, None]], "text string").select("text", numbers("text").alias("n"))
    for row in rows.collect():
        assert len(row["n"]) == len(set(row["n"]))
        assert set(row["n"]) == _numbers(row["text"] or "")


def test_number_audit(spark, base):
    documents = {}
    for job in (catalog.json_corpus_scan, catalog.inference_doc_scan):
        documents |= {r["doc_id"]: r["document"] for r in job(spark, base).collect()}
    want = {}
    for row in catalog.completion_extract(spark, base).collect():
        said = _numbers(row["completion"])
        want[row["call_id"]] = len(said), sorted(said - _numbers(documents[row["path"]]))
    got = catalog.summary_number_audit(spark, base).collect()
    assert len(got) == len(want)
    assert {r["call_id"]: (r["n_numbers"], r["unsupported"]) for r in got} == want


def test_training_set_drift(spark, base):
    said = {r["call_id"]: r["completion"] for r in catalog.completion_extract(spark, base).collect()}
    current = {r["doc_id"]: r["summary"] for r in catalog.pairs_upsert(spark, base).collect()}
    listed = pd.read_parquet(f"{base}/run_pairs.parquet")
    want = {}
    for run in pd.read_parquet(f"{base}/train_runs.parquet").itertuples():
        rows = listed[listed.pairs_path == run.pairs_path]
        files = set(rows.path)
        same = {p for p, c in zip(rows.path, rows.call_id, strict=True) if p in current and said.get(c) == current[p]}
        kept = files & current.keys()
        want[run.run_id] = len(files), len(same), len(kept - same), len(files - kept), len(current.keys() - files)
    got = catalog.training_set_drift(spark, base).collect()
    assert len(got) == len(want)
    assert {r["run_id"]: tuple(r)[1:] for r in got} == want
