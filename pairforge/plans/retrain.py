"""The next fine-tuning set: repaired legacy pairs and the merged replies of the call log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairforge.functions.text import strip_ws
from pairforge.operators.bigram import count_pairs, heldout_loss
from pairforge.operators.calls import TEACHER, latest_per_path
from pairforge.operators.pairs import sft_text, tokenize_truncate
from pairforge.operators.split import train_valid_split
from pairforge.operators.templates import template_parts
from pairforge.plans.train import TrainSettings, write_batch_plan
from pairforge.sources.pairs_csv import write_pairs_csv


def training_pairs(legacy: DataFrame, merged: DataFrame) -> DataFrame:
    """``(example_id, source, document, summary)`` of all pairs worth training on.

    Pairs that echo another prompt than their own, lack a document or have a
    blank summary are left out.
    """
    repaired = legacy.where("echo <> 'mismatch'").select(
        F.col("pair_id").alias("example_id"), F.lit("legacy").alias("source"), "document", F.col("summary_fixed").alias("summary")
    )
    logged = merged.select(F.col("doc_id").alias("example_id"), F.lit("log").alias("source"), "document", "summary")
    return repaired.unionByName(logged).where(F.col("document").isNotNull() & (strip_ws(F.col("summary")) != ""))


def retrain_job(
    legacy: DataFrame,
    merged: DataFrame,
    templates: DataFrame,
    out_dir: str,
    settings: TrainSettings = TrainSettings(),
) -> DataFrame:
    """Write the training set under ``out_dir`` and return its examples.

    ``legacy`` has pair_id, document, echo and summary_fixed; ``merged`` has
    doc_id, document and summary. Legacy pairs that echo another prompt than
    their own go to ``quarantine``. Pairs without a document or with a blank
    summary are dropped. Also written: ``pairs_csv``, ``examples`` by split,
    ``batch_plan``, the baseline's ``bigram_counts`` and ``heldout_loss``.
    """
    spark = legacy.sparkSession
    legacy.where("echo = 'mismatch'").write.mode("overwrite").option("compression", "zstd").parquet(f"{out_dir}/quarantine")
    texts = sft_text(training_pairs(legacy, merged), template_parts(templates))
    split = train_valid_split(texts, "example_id", settings.test_size, settings.seed)
    tokenized = tokenize_truncate(split, "text", settings.max_seq_length, settings.tokenizer)
    tokenized.write.mode("overwrite").option("compression", "zstd").partitionBy("split").parquet(f"{out_dir}/examples")
    examples = spark.read.parquet(f"{out_dir}/examples")
    write_pairs_csv(examples.select("document", "summary"), f"{out_dir}/pairs_csv")

    train, valid = (examples.where(F.col("split") == x) for x in ("train", "valid"))
    write_batch_plan(train, f"{out_dir}/batch_plan", settings, id_col="example_id")
    count_pairs(train).write.mode("overwrite").option("compression", "zstd").parquet(f"{out_dir}/bigram_counts")
    loss = heldout_loss(spark.read.parquet(f"{out_dir}/bigram_counts"), valid)
    loss.write.mode("overwrite").option("compression", "zstd").parquet(f"{out_dir}/heldout_loss")
    return examples.select("example_id", "source", "summary", "split", "n_tokens", "truncated")


def training_set_drift(runs: DataFrame, run_pairs: DataFrame, said: DataFrame, calls: DataFrame, model: str = TEACHER) -> DataFrame:
    """Per run: its files, and how their summaries compare with the current ones.

    ``run_pairs`` lists (pairs_path, path, call_id) of the files a run was trained
    on; ``said`` has (call_id, said), a digest of each non-empty reply; ``calls``
    are the logged calls for corpus files. A file's current summary is the latest
    non-empty reply of ``model``. n_same files were trained with that summary,
    n_changed with another or an unknown one, n_gone have none any more; n_new
    counts current summaries of files that the run never saw.
    """
    answered = calls.where(F.col("model") == model).select("call_id", "path", "attempt", "started_at").join(said, "call_id")
    current = latest_per_path(answered, ("call_id", "path", "attempt", "started_at", "said"))
    current = current.select("path", F.col("said").alias("now"))
    # Pairs without a known call take no part in the join by call.
    trained = run_pairs.join(said, "call_id").select("pairs_path", "path", "said")
    listed = run_pairs.select("pairs_path", "path").distinct().withColumn("said", F.lit(None).cast("string"))
    files = listed.union(trained).join(current, "path", "left").groupBy("pairs_path", "path")
    files = files.agg(F.max(F.col("now").isNotNull()).alias("kept"), F.coalesce(F.max(F.expr("said = now")), F.lit(False)).alias("same"))
    counts = files.groupBy("pairs_path").agg(
        F.count("*").alias("n_files"),
        F.count_if("same").alias("n_same"),
        F.count_if(F.col("kept") & ~F.col("same")).alias("n_changed"),
        F.count_if(~F.col("kept")).alias("n_gone"),
    )
    names = ("n_files", "n_same", "n_changed", "n_gone")
    per_run = runs.select("run_id", "pairs_path").join(counts, "pairs_path", "left").fillna(0, list(names))
    n_current = current.select(F.count("*")).scalar()
    return per_run.select("run_id", *names, (n_current - F.col("n_same") - F.col("n_changed")).alias("n_new"))
