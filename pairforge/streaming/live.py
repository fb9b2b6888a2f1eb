"""Live aggregates: call outcomes per hour and the best checkpoint per run.

Both are streaming aggregations whose whole result is small (hours x models
x outcomes; one row per run), so every micro-batch replaces the result table
through a commit. Replayed calls are dropped with streaming deduplication on
call_id; no watermark is used because late rows must still count, so that
state keeps every call_id seen (use the RocksDB state store at scale).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pairforge.sources.versioned import commit, read_current


def call_outcome_counts(calls: DataFrame) -> DataFrame:
    """``(model, hour, outcome, n_calls)`` with replays (same call_id) counted once."""
    rows = calls.dropDuplicates(["call_id"])
    outcome = F.when(F.col("generated").isNull(), F.lit("error")).otherwise(F.lit("answered"))
    hour = F.date_trunc("hour", F.col("started_at"))
    return rows.groupBy("model", hour.alias("hour"), outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("n_calls"))


def best_per_run_live(log: DataFrame) -> DataFrame:
    """``(run_id, best_step, best_loss, best_logged_at)`` as an aggregation.

    The last improving evaluation of a run is the first one, in logging
    order, that reaches the run's smallest numeric loss; so the best is the
    minimum of (loss, logged_at, step) over numeric losses, which can be
    updated batch by batch and absorbs late lines anywhere in the order.
    """
    evals = log.where(F.col("loss").isNull())
    numeric = F.col("eval_loss") < float("inf")  # false for NaN, which Spark orders last
    best = F.min(F.when(numeric, F.struct("eval_loss", "logged_at", "step")))
    return evals.groupBy("run_id").agg(best.alias("_b")).select(
        "run_id",
        F.col("_b.step").alias("best_step"),
        F.col("_b.eval_loss").alias("best_loss"),
        F.col("_b.logged_at").alias("best_logged_at"),
    )


def start_complete_table(result: DataFrame, table_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Run a streaming aggregation in complete mode, committing each result as a table version."""

    def write(batch: DataFrame, batch_id: int) -> None:
        commit(batch, table_root)

    writer = result.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def current_table(spark, table_root: str) -> DataFrame | None:
    return read_current(spark, table_root)
