"""Pair ids, split, batches, padding and the bigram baseline."""

from __future__ import annotations

import os

import hashlib
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pairforge.operators.batches import batch_pad, batch_plan, eval_batches
from pairforge.operators.bigram import fit_bigram, heldout_loss, heldout_loss_per_example
from pairforge.operators.pairs import pair_row_ids
from pairforge.operators.split import train_valid_split
from pairforge.plans import catalog
from tests import brute


def _pairs(base):
    df = pd.read_parquet(f"{base}/summary_pairs.parquet")
    return [tuple(None if pd.isna(v) else v for v in r) for r in df.itertuples(index=False)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_pair_ids_and_text(spark, request, folder):
    base = request.getfixturevalue(folder)
    rows = _pairs(base)
    expected = brute.pair_ids(rows)
    got = [tuple(r) for r in catalog.pair_row_ids(spark, base).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    t1 = pd.read_parquet(f"{base}/prompt_templates.parquet").set_index("template_id").template[1]
    texts = {i: brute.training_text(brute.render(t1, d), s) for i, d, s, _ in expected if d is not None and s is not None}
    assert {r["pair_id"]: r["text"] for r in catalog.sft_text(spark, base).collect()} == texts
    split = brute.split(sorted(texts))
    assert {r["pair_id"]: r["split"] for r in catalog.train_valid_split(spark, base).collect()} == split


def test_pair_ids_hot_group_is_chunked(spark):
    # One made-up pair copied many times, plus a distinct one.
    df = spark.createDataFrame([("d", "s")] * 25 + [("x", None)], "document string, summary string")
    got = pair_row_ids(df, chunk=4).collect()
    occ = sorted(r["occurrence"] for r in got if r["document"] == "d")
    assert occ == list(range(1, 26))
    assert len({r["pair_id"] for r in got}) == 26


@pytest.mark.parametrize("n,held", [(0, 0), (1, 1), (5, 1), (11, 3)])
def test_split_sizes_and_partitioning(spark, n, held):
    ids = [f"id{i}" for i in range(n)]
    df = spark.createDataFrame([(i,) for i in ids], "pair_id string")
    one = {r["pair_id"]: r["split"] for r in train_valid_split(df.coalesce(1), "pair_id").collect()}
    seven = {r["pair_id"]: r["split"] for r in train_valid_split(df.repartition(7), "pair_id").collect()}
    assert one == seven == brute.split(ids)
    assert sum(v == "valid" for v in one.values()) == held


def test_batch_plan_and_pad(spark):
    ids = [f"p{i}" for i in range(10)]
    train = spark.createDataFrame([(i, [f"t{i}"] * (i + 1), i + 1) for i, _ in enumerate(ids)], "k int, tokens array<string>, n_tokens int")
    train = train.withColumn("pair_id", F.concat(F.lit("p"), F.col("k").cast("string"))).repartition(3)
    plan = batch_plan(train, batch_size=4, epochs=2, eval_steps=5, logging_steps=2)
    rows = plan.collect()
    for epoch in (0, 1):
        sizes = sorted(sum(1 for r in rows if r["epoch"] == epoch and r["batch"] == b) for b in range(3))
        assert sizes == [2, 4, 4]
        order = sorted(ids, key=lambda i: (hashlib.md5(f"42:{epoch}:{i}".encode()).hexdigest(), i))
        for rank, pid in enumerate(order):
            r = next(x for x in rows if x["epoch"] == epoch and x["pair_id"] == pid)
            assert (r["batch"], r["step"]) == (rank // 4, epoch * 3 + rank // 4 + 1)
    assert sorted({r["step"] for r in rows}) == [1, 2, 3, 4, 5, 6]
    assert {r["step"] for r in rows if r["is_eval"]} == {5} and {r["step"] for r in rows if r["is_log"]} == {2, 4, 6}
    padded = batch_pad(plan, train).collect()
    for r in padded:
        mates = [x for x in padded if x["epoch"] == r["epoch"] and x["batch"] == r["batch"]]
        assert r["width"] == max(m["n_tokens"] for m in mates)
        assert len(r["padded"]) == len(r["mask"]) == r["width"]
        assert list(r["mask"]) == [1] * r["n_tokens"] + [0] * (r["width"] - r["n_tokens"])
        assert list(r["padded"][r["n_tokens"]:]) == ["<eos>"] * (r["width"] - r["n_tokens"])


def test_pad_mask_keeps_real_end_token(spark):
    train = spark.createDataFrame([("a", ["x", "<eos>"], 2), ("b", ["y"], 1)], "pair_id string, tokens array<string>, n_tokens int")
    plan = batch_plan(train, batch_size=4, epochs=1)
    got = {r["pair_id"]: (list(r["padded"]), list(r["mask"])) for r in batch_pad(plan, train).collect()}
    assert got == {"a": (["x", "<eos>"], [1, 1]), "b": (["y", "<eos>"], [1, 0])}


def test_eval_batches_in_id_order(spark):
    ids = [hashlib.sha256(str(i).encode()).hexdigest() + "-1" for i in range(9)]
    valid = spark.createDataFrame([(i, k + 1) for k, i in enumerate(ids)], "pair_id string, n_tokens int").repartition(4)
    got = {r["pair_id"]: (r["batch"], r["width"]) for r in eval_batches(valid, valid).collect()}
    order = sorted(ids)
    n_tok = {i: k + 1 for k, i in enumerate(ids)}
    for pos, i in enumerate(order):
        batch = pos // 4
        assert got[i] == (batch, max(n_tok[j] for j in order[batch * 4 : batch * 4 + 4]))


def test_bigram_loss_hand_made(spark):
    train = spark.createDataFrame([(["a", "b", "a", "b"],), (["b", "c"],), (["z"],)], "tokens array<string>")
    valid = spark.createDataFrame([("v1", ["a", "b", "q"]), ("v2", ["q"]), ("v3", [])], "pair_id string, tokens array<string>")
    model = fit_bigram(train)
    rows = {(r["prev"], r["next"]): (r["count"], r["prev_count"], r["p"]) for r in model.collect()}
    # V = distinct next tokens {a, b, c} + 1 = 4
    assert rows[("a", "b")] == (2, 2, 3 / 6)
    assert rows[("b", "a")] == (1, 2, 2 / 6)
    n, loss = brute.bigram_loss([["a", "b", "a", "b"], ["b", "c"], ["z"]], [["a", "b", "q"], ["q"], []])
    got = heldout_loss(model, valid).first()
    assert (got["n_pairs"], got["loss"]) == (n, loss)
    per = {r["pair_id"]: (r["n_pairs"], r["loss"]) for r in heldout_loss_per_example(model, valid).collect()}
    assert set(per) == {"v1"} and per["v1"][0] == 2
    assert math.isclose(per["v1"][1], (-math.log(3 / 6) - math.log(1 / 6)) / 2)
    empty = heldout_loss(model, valid.where("false")).first()
    assert (empty["n_pairs"], empty["loss"]) == (0, None)


def test_documents_baseline_loss_fixture(spark, sf0001, sf001):
    got = catalog.documents_baseline_loss(spark, sf0001).first()
    assert (got["n_train"], got["n_valid"], got["n_pairs"], got["loss"]) == (156, 40, 16213, 9.388777)
    got = catalog.documents_baseline_loss(spark, sf001).first()
    assert (got["n_pairs"], got["loss"]) == (66624, 10.337467)


def test_heldout_loss_matches_brute(spark, sf001):
    rows = {r["pair_id"]: r for r in catalog.sft_text(spark, sf001).collect()}
    split = brute.split(sorted(rows))
    toks = {i: brute.tokens(r["text"])[:2048] for i, r in rows.items()}
    n, loss = brute.bigram_loss([t for i, t in toks.items() if split[i] == "train"], [t for i, t in toks.items() if split[i] == "valid"])
    got = catalog.heldout_loss(spark, sf001).first()
    assert (got["n_pairs"], got["loss"]) == (n, loss)


def test_conflicting_pairs(spark):
    from pairforge.operators.pairs import conflicting_pairs

    # Made-up legacy pairs: one document with two answers, one repeated pair.
    df = spark.createDataFrame(
        [("d1", "a"), ("d1", "b"), ("d1", "a"), ("d2", "x"), ("d2", "x"), ("d3", None), ("d3", "y"), (None, "z")],
        "document string, summary string",
    )
    got = [(r["n_rows"], r["n_summaries"]) for r in conflicting_pairs(df).collect()]
    assert got == [(3, 2)]


def test_subword_counts_match_library_and_fixture(spark, sf0001, sf001):
    import sentencepiece as spm

    from pairforge.functions.subword import SentencePiece, subword_ids

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    for base, over in ((sf0001, 19), (sf001, 110)):
        got = catalog.subword_token_count(spark, base)
        assert got.where("too_long").count() == over
    proc = spm.SentencePieceProcessor(model_file=path)
    texts = ["한글 문서입니다.", "", "Tabs\tand  spaces", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(subword_ids(F.col("t"), SentencePiece(path), max_tokens=3).alias("ids")).collect()
    for t, r in zip(texts, rows, strict=True):
        assert (list(r["ids"]) if r["ids"] is not None else None) == (None if t is None else proc.encode(t, add_bos=True)[:3])


def test_train_job_with_subword_ids(spark, sf001, tmp_dir):
    import sentencepiece as spm

    from pairforge.functions.subword import SentencePiece
    from pairforge.plans.train import TrainSettings, train_job
    from pairforge.sources.pairs_csv import write_pairs_csv
    from pairforge.sources.tables import read_table

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    proc = spm.SentencePieceProcessor(model_file=path)
    write_pairs_csv(read_table(spark, sf001, "summary_pairs"), f"{tmp_dir}/csv")
    settings = TrainSettings(tokenizer=SentencePiece(path), max_seq_length=300)
    out = train_job(spark, f"{tmp_dir}/csv", read_table(spark, sf001, "prompt_templates"), tmp_dir, settings)
    rows = out.examples.select("text", "tokens", "n_tokens", "truncated").collect()
    for r in rows:
        ids = proc.encode(r["text"])
        assert list(r["tokens"]) == ids[:300] and r["truncated"] == (len(ids) > 300)
    padded = spark.read.parquet(out.batches_path).collect()
    for r in padded:
        assert list(r["padded"][r["n_tokens"]:]) == [proc.eos_id()] * (r["width"] - r["n_tokens"])
    assert out.loss.first()["loss"] > 0
