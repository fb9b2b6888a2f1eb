"""A count-based bigram baseline and its held-out loss.

The baseline counts adjacent token pairs within each (truncated) training
example and smooths with add-one over the train vocabulary:
``p = (c(prev, next) + 1) / (c(prev) + V)``, where V is the number of
distinct next tokens in train plus one. It is a yardstick for comparing data
sets, not a summarizer. Counting is a map-side combined aggregate, so hot
pairs cost no more than rare ones (see Brants et al., EMNLP 2007).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairforge.operators.spread import join_totals
from pairforge.session import checkpoint_root


def adjacent_pairs(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(*keep, prev, next)``: k - 1 pairs per example of k tokens, none across examples."""
    n = F.size("tokens")
    zipped = F.when(
        n >= 2,
        F.arrays_zip(F.slice("tokens", 1, n - 1).alias("prev"), F.slice("tokens", 2, n - 1).alias("next")),
    )
    return rows.select(*keep, F.explode(zipped).alias("_p")).select(*keep, "_p.prev", "_p.next")


def count_pairs(train: DataFrame) -> DataFrame:
    """``(prev, next, count)``: all that the loss needs of the training rows."""
    return adjacent_pairs(train).groupBy("prev", "next").agg(F.count(F.lit(1)).alias("count"))


def _vocabulary(counts: DataFrame) -> Column:
    return counts.select(F.countDistinct("next") + 1).scalar()


def _prev_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("prev").agg(F.sum("count").alias("prev_count"))


def fit_bigram(train: DataFrame) -> DataFrame:
    """``(prev, next, count, prev_count, p)`` from tokenized training rows.

    The pair counts feed three consumers (the model rows, the per-prev
    totals and the vocabulary size), so they are checkpointed once to the
    session's checkpoint folder instead of being counted three times.
    """
    checkpoint_root(train.sparkSession)
    counts = count_pairs(train).checkpoint()
    model = join_totals(counts, _prev_counts(counts), "prev", spread_by="next")
    p = (F.col("count") + 1) / (F.col("prev_count") + _vocabulary(counts))
    return model.select("prev", "next", "count", F.col("prev_count").cast("bigint"), p.alias("p"))


def heldout_loss(counts: DataFrame, held_out: DataFrame) -> DataFrame:
    """``(n_pairs, loss)``: token-weighted mean -ln p, rounded to six places.

    ``counts`` holds prev, next and count of the training pairs; store it
    first, since it is read twice. -ln p is ln(c(prev) + V) - ln(c(prev, next) + 1),
    so training and held-out pairs are added up together by pair, then by
    prev, without a join.
    """
    seen = counts.select("prev", "next", F.col("count").alias("c"), F.lit(0).cast("long").alias("w"))
    asked = adjacent_pairs(held_out).select("prev", "next", F.lit(0).cast("long").alias("c"), F.lit(1).cast("long").alias("w"))
    pairs = seen.unionAll(asked).groupBy("prev", "next").agg(F.sum("c").alias("c"), F.sum("w").alias("w"))
    by_prev = pairs.groupBy("prev").agg(
        F.sum("c").alias("c"), F.sum("w").alias("w"), F.sum(F.col("w") * F.ln(F.col("c") + 1)).alias("known")
    )
    nll = F.col("w") * F.ln(F.col("c") + _vocabulary(counts)) - F.col("known")
    total = by_prev.where("w > 0").agg(F.sum("w").alias("n"), F.sum(nll).alias("nll"))
    return total.select(
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n_pairs"), F.round(F.col("nll") / F.col("n"), 6).alias("loss")
    )


def heldout_loss_per_example(counts: DataFrame, held_out: DataFrame, id_col: str = "pair_id") -> DataFrame:
    """``(id, n_pairs, loss)`` per held-out example with at least one pair, unrounded."""
    pairs = adjacent_pairs(held_out, (id_col,)).groupBy(id_col, "prev", "next").agg(F.count(F.lit(1)).alias("_w"))
    known = pairs.join(counts.select("prev", "next", F.col("count").alias("_c")), ["prev", "next"], "left")
    scored = join_totals(known, _prev_counts(counts), "prev", spread_by=id_col)
    p = (F.coalesce("_c", F.lit(0)) + 1) / (F.coalesce("prev_count", F.lit(0)) + _vocabulary(counts))
    return scored.groupBy(id_col).agg(
        F.sum("_w").cast("bigint").alias("n_pairs"), (F.sum(F.col("_w") * -F.ln(p)) / F.sum("_w")).alias("loss")
    )
