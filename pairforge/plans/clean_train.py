"""A fine-tuning set in which no answer is cut and no document is on both sides of the split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairforge.functions.text import tokens
from pairforge.operators.batches import batch_pad, length_batch_plan
from pairforge.operators.pairs import fit_documents
from pairforge.operators.prompts import Prompt
from pairforge.operators.split import grouped_split, seeded_key
from pairforge.plans.train import TrainSettings


def with_long_pairs(pairs: DataFrame, long_pairs: DataFrame) -> DataFrame:
    """``(example_id, document, summary)``: all pairs, and those of long files that have none yet."""
    new = long_pairs.select(F.col("doc_id").alias("example_id"), "document", "summary")
    return pairs.select(new.columns).unionByName(new.join(pairs.select("example_id"), "example_id", "left_anti"))


def clean_train_job(
    pairs: DataFrame, templates: DataFrame, out_dir: str, settings: TrainSettings = TrainSettings()
) -> DataFrame:
    """Write the training set of ``(example_id, document, summary)`` pairs under ``out_dir``.

    Documents lose tokens from their end until the text fits, so that every
    answer is whole; pairs whose answer cannot fit go to ``quarantine``. Equal
    documents stay on one side of the split. Also written: ``examples`` by
    split with their tokens, the ``batch_plan`` of batches of similar length,
    and the padded ``batches``. Returns (example_id, split, n_tokens, tokens_cut).
    """
    spark, prompt = pairs.sparkSession, Prompt.load(templates)
    keyed = pairs.withColumn("document_key", seeded_key(settings.seed, F.col("document")))
    fitted = fit_documents(keyed, F.array(*map(F.lit, prompt.parts)), settings.max_seq_length)
    fitted.drop("document").write.mode("overwrite").option("compression", "zstd").parquet(f"{out_dir}/fitted")
    fitted = spark.read.parquet(f"{out_dir}/fitted")
    too_long = F.col("n_tokens") > settings.max_seq_length
    fitted.where(too_long).write.mode("overwrite").option("compression", "zstd").parquet(f"{out_dir}/quarantine")
    split = grouped_split(
        fitted.where(~too_long), "document_key", "example_id", f"{out_dir}/group_sizes", settings.test_size
    )
    tokenized = split.withColumn("tokens", tokens(F.col("text")))
    tokenized.write.mode("overwrite").option("compression", "zstd").partitionBy("split").parquet(f"{out_dir}/examples")
    examples = spark.read.parquet(f"{out_dir}/examples")

    train = examples.where("split = 'train'")
    plan = length_batch_plan(train, "example_id", settings.batch_size, epochs=settings.epochs, seed=settings.seed)
    plan.write.mode("overwrite").option("compression", "zstd").parquet(f"{out_dir}/batch_plan")
    plan = spark.read.parquet(f"{out_dir}/batch_plan")
    batch_pad(plan, train, "example_id").write.mode("overwrite").option("compression", "zstd").partitionBy("epoch").parquet(f"{out_dir}/batches")
    return examples.select("example_id", "split", "n_tokens", "tokens_cut")
