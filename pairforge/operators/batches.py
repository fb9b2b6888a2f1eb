"""Training batches: reshuffled per epoch, padded to the longest member.

Settings follow the fine-tuning defaults: batch size 4, gradient
accumulation 1, 2 epochs, evaluation every 500 and logging every 100 steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pairforge.functions.chat import GEMMA
from pairforge.operators.ranges import with_rank
from pairforge.operators.split import SEED, hex_rank, seeded_key


def batch_plan(
    train: DataFrame,
    id_col: str = "pair_id",
    batch_size: int = 4,
    grad_accum: int = 1,
    epochs: int = 2,
    eval_steps: int = 500,
    logging_steps: int = 100,
    seed: int = SEED,
) -> DataFrame:
    """``(epoch, id, batch, step, is_eval, is_log)``: each row once per epoch.

    In epoch e rows are ranked by the MD5 hex of ``'<seed>:<e>:<id>'`` (ties
    by id); batch = (rank - 1) div batch_size, the last short batch kept;
    step = e * ceil(n_batches / grad_accum) + batch div grad_accum + 1.
    """
    rows = train.select(id_col).withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
    rows = rows.withColumn("_key", seeded_key(seed, F.col(id_col), F.col("epoch").cast("string")))
    ranked = hex_rank(rows, "_key", id_col, group_cols=("epoch",), rank_col="_rank", total_col="_n")
    batch = F.floor((F.col("_rank") - 1) / F.lit(batch_size))
    n_batches = F.ceil(F.col("_n") / F.lit(batch_size))
    steps_per_epoch = F.ceil(n_batches / F.lit(grad_accum))
    step = F.col("epoch") * steps_per_epoch + F.floor(batch / F.lit(grad_accum)) + 1
    return ranked.select(
        F.col("epoch").cast("int").alias("epoch"),
        id_col,
        batch.cast("int").alias("batch"),
        step.cast("bigint").alias("step"),
        (step % F.lit(eval_steps) == 0).alias("is_eval"),
        (step % F.lit(logging_steps) == 0).alias("is_log"),
    )


def length_batch_plan(
    train: DataFrame,
    id_col: str = "pair_id",
    batch_size: int = 4,
    window_batches: int = 50,
    epochs: int = 2,
    seed: int = SEED,
) -> DataFrame:
    """``(epoch, id, batch, step, width)``: batches of similar length, still shuffled.

    Rows are ranked per epoch as in :func:`batch_plan` and cut into windows of
    ``window_batches`` batches. Within a window they are batched by n_tokens,
    largest first (ties by rank), and its batches follow each other by the
    lowest rank in each. Little padding is needed, yet any lengths can follow
    each other. ``width`` is a batch's largest n_tokens.
    """
    rows = train.select(id_col, "n_tokens").withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
    rows = rows.withColumn("_key", seeded_key(seed, F.col(id_col), F.col("epoch").cast("string")))
    ranked = hex_rank(rows, "_key", id_col, group_cols=("epoch",), rank_col="_rank", total_col="_n")
    ranked = ranked.withColumn("_window", F.floor((F.col("_rank") - 1) / (batch_size * window_batches)))
    window = Window.partitionBy("epoch", "_window")
    place = F.row_number().over(window.orderBy(F.desc("n_tokens"), "_rank")) - 1
    mine = Window.partitionBy("epoch", "_window", "_mine")
    ranked = ranked.withColumn("_mine", F.floor(place / batch_size)).withColumns(
        {"_lowest": F.min("_rank").over(mine), "width": F.max("n_tokens").over(mine).cast("int")}
    )
    batch = F.col("_window") * window_batches + F.dense_rank().over(window.orderBy("_lowest")) - 1
    step = F.col("epoch") * F.ceil(F.col("_n") / batch_size) + batch + 1
    return ranked.select(
        F.col("epoch").cast("int").alias("epoch"), id_col, batch.cast("int").alias("batch"), step.cast("bigint").alias("step"), "width"
    )


def batch_pad(
    plan: DataFrame, tokenized: DataFrame, id_col: str = "pair_id", pad_token: str | int = GEMMA.eos
) -> DataFrame:
    """Pad each batch on the right to its longest member, with a length-based mask.

    The pad token is the end token (a string for white-space tokens, the
    end-of-sequence id for subword ids), so the mask comes from the length
    alone: a real end token inside the text keeps mask 1. Widths come from the
    lengths, so the tokens themselves are shuffled only once. White-space tokens
    are shuffled as one string, which takes far less room than an array.
    """
    sized = plan.select("epoch", id_col, "batch").join(tokenized.select(id_col, "n_tokens"), id_col)
    width = F.max("n_tokens").over(Window.partitionBy("epoch", "batch"))
    tokens = packed = F.col("tokens")
    if tokenized.schema["tokens"].dataType.elementType == StringType():
        packed = F.array_join("tokens", " ")
        tokens = F.when(F.col("n_tokens") > 0, F.split("tokens", " ")).otherwise(F.array().cast("array<string>"))
    rows = sized.withColumn("width", width.cast("int")).join(tokenized.select(id_col, packed.alias("tokens")), id_col)
    pad = F.col("width") - F.col("n_tokens")
    return rows.select(
        "epoch",
        id_col,
        "batch",
        "width",
        F.concat(tokens, F.array_repeat(F.lit(pad_token), pad)).alias("padded"),
        F.concat(F.array_repeat(F.lit(1), F.col("n_tokens")), F.array_repeat(F.lit(0), pad)).alias("mask"),
        "n_tokens",
    )


def eval_batches(valid: DataFrame, tokenized: DataFrame, id_col: str = "pair_id", batch_size: int = 4) -> DataFrame:
    """Held-out rows in id order, one pass, cut into batches with their padded width.

    Rows are ranked by ranges of ids, so ids that start alike, as those of equal
    pairs do, are spread over tasks like any others.
    """
    rows = valid.select(id_col).join(tokenized.select(id_col, "n_tokens"), id_col)
    ranked = with_rank(rows, id_col).withColumn("batch", F.floor((F.col("rank") - 1) / F.lit(batch_size)).cast("int"))
    width = F.max("n_tokens").over(Window.partitionBy("batch"))
    return ranked.select(id_col, "batch", width.cast("int").alias("width"))


def padding_waste_report(padded: DataFrame) -> DataFrame:
    """Per epoch: batches, real tokens, padded slots and the share spent on padding."""
    agg = padded.groupBy("epoch").agg(
        F.countDistinct("batch").alias("n_batches"),
        F.sum("n_tokens").cast("bigint").alias("real_tokens"),
        F.sum("width").cast("bigint").alias("padded_slots"),
    )
    share = F.when(F.col("padded_slots") != 0, 1 - F.col("real_tokens") / F.col("padded_slots"))
    return agg.withColumn("pad_share", share)
