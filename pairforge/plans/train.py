"""Train job: pair CSV to training data, batches and the count baseline.

Steps: read the pair CSV, give rows stable ids, drop pairs missing a side,
render the chat training text, split 80/20 by seeded hash order, tokenize and
truncate to 2048 tokens, then write the examples (partitioned by split), the
batch plan with its optimizer steps and evaluation and logging marks, padded
training batches and evaluation batches for an outside trainer, the bigram
counts of the baseline model and its held-out loss. Neural training itself
happens outside Spark on these tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairforge.functions.chat import GEMMA
from pairforge.operators.batches import batch_pad, batch_plan, eval_batches
from pairforge.operators.bigram import fit_bigram, heldout_loss
from pairforge.operators.pairs import MAX_SEQ_LENGTH, pair_row_ids, sft_text, tokenize_truncate
from pairforge.operators.split import SEED, TEST_SIZE, train_valid_split
from pairforge.operators.templates import template_parts
from pairforge.sources.pairs_csv import read_pairs_csv


@dataclass(frozen=True)
class TrainSettings:
    """Fine-tuning data settings (defaults of the distillation recipe)."""

    test_size: float = TEST_SIZE
    seed: int = SEED
    max_seq_length: int = MAX_SEQ_LENGTH
    batch_size: int = 4
    eval_batch_size: int = 4
    grad_accum: int = 1
    epochs: int = 2
    eval_steps: int = 500
    logging_steps: int = 100
    tokenizer: object | None = None


def training_examples(
    pairs: DataFrame, templates: DataFrame, settings: TrainSettings = TrainSettings(), template_id: int | None = None
) -> DataFrame:
    """``(pair_id, document, summary, text, split, tokens, n_tokens, truncated)`` from key-less pairs."""
    with_ids = pair_row_ids(pairs)
    texts = sft_text(with_ids, template_parts(templates, template_id))
    split = train_valid_split(texts, "pair_id", settings.test_size, settings.seed)
    return tokenize_truncate(split, "text", settings.max_seq_length, settings.tokenizer)


@dataclass
class TrainOutputs:
    examples: DataFrame
    examples_path: str
    plan_path: str
    batches_path: str
    eval_batches_path: str
    bigram_path: str
    loss: DataFrame


def write_batch_plan(train: DataFrame, path: str, settings: TrainSettings, id_col: str = "pair_id") -> DataFrame:
    """Store the optimizer steps and batches of the training rows; returns the stored plan."""
    plan = batch_plan(
        train,
        id_col,
        batch_size=settings.batch_size,
        grad_accum=settings.grad_accum,
        epochs=settings.epochs,
        eval_steps=settings.eval_steps,
        logging_steps=settings.logging_steps,
        seed=settings.seed,
    )
    plan.write.mode("overwrite").parquet(path)
    return train.sparkSession.read.parquet(path)


def train_job(
    spark: SparkSession,
    pairs_csv: str,
    templates: DataFrame,
    out_dir: str,
    settings: TrainSettings = TrainSettings(),
    template_id: int | None = None,
) -> TrainOutputs:
    """Run the train job on the pair CSV at ``pairs_csv``; write everything under ``out_dir``."""
    if settings.tokenizer is not None:
        from pairforge.session import bound_batches, ship_package

        ship_package(spark)
        bound_batches(spark)
    pairs = read_pairs_csv(spark, pairs_csv)
    examples_path = f"{out_dir}/examples"
    training_examples(pairs, templates, settings, template_id).write.mode("overwrite").partitionBy("split").parquet(
        examples_path
    )
    examples = spark.read.parquet(examples_path)
    train = examples.where(F.col("split") == "train")
    valid = examples.where(F.col("split") == "valid")

    plan_path = f"{out_dir}/batch_plan"
    plan = write_batch_plan(train, plan_path, settings)
    batches_path = f"{out_dir}/batches"
    pad = settings.tokenizer.eos_id() if settings.tokenizer is not None else GEMMA.eos
    batch_pad(plan, train, pad_token=pad).write.mode("overwrite").partitionBy("epoch").parquet(batches_path)
    eval_path = f"{out_dir}/eval_batches"
    eval_batches(valid, valid, batch_size=settings.eval_batch_size).write.mode("overwrite").parquet(eval_path)
    bigram_path = f"{out_dir}/bigram"
    fit_bigram(train).write.mode("overwrite").parquet(bigram_path)
    loss = heldout_loss(spark.read.parquet(bigram_path), valid)
    loss.write.mode("overwrite").parquet(f"{out_dir}/heldout_loss")
    return TrainOutputs(
        examples,
        examples_path,
        plan_path,
        batches_path,
        eval_path,
        bigram_path,
        spark.read.parquet(f"{out_dir}/heldout_loss"),
    )
