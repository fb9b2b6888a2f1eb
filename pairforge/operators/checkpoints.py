"""Trainer logs: cleaning, the running-best checkpoint rule and best model per run.

An evaluation improves when its loss is a number strictly below every
earlier loss of the run; NaN, null and ties never improve. The best
checkpoint is the last improving one. The running best is a minimum over earlier
rows, worked out in chunks, so a run that holds most rows is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairforge.operators.ranges import with_earlier_minimum


def _is_number(col: Column) -> Column:
    return col.isNotNull() & ~F.isnan(col)


def mark_improvements(rows: DataFrame, run: str, loss: str, order: list[Column]) -> DataFrame:
    """Add ``improved`` and ``is_best`` to evaluation rows ordered within each run."""
    number = F.when(_is_number(F.col(loss)), F.col(loss))
    rows = with_earlier_minimum(rows, run, number, *order)
    improved = F.coalesce(number < F.coalesce("earlier", F.lit(float("inf"))), F.lit(False))
    # Improvements strictly fall, so the last one is the one with the run's least loss.
    is_best = improved & (F.col(loss) == F.col("least"))
    return rows.withColumns({"improved": improved, "is_best": is_best}).drop("earlier", "least")


def evaluation_entries(log: DataFrame) -> DataFrame:
    """Evaluation rows (loss null), one per (run_id, step, logged_at), smallest eval_loss kept."""
    evals = log.where(F.col("loss").isNull())
    return evals.groupBy("run_id", "step", "logged_at").agg(F.min("eval_loss").alias("eval_loss"))


def best_checkpoint(log: DataFrame) -> DataFrame:
    """``(run_id, step, logged_at, eval_loss, improved, is_best)`` in logging order per run."""
    evals = evaluation_entries(log)
    return mark_improvements(evals, "run_id", "eval_loss", [F.col("logged_at"), F.col("step")]).select(
        "run_id", "step", "logged_at", "eval_loss", "improved", "is_best"
    )


def best_checkpoint_events(events: DataFrame) -> DataFrame:
    """The same rule on an event stream: run = user_id, step = event_id, loss = value."""
    rows = events.select(
        F.col("user_id").alias("run"), F.col("event_id").alias("step"), "ts", F.col("value").alias("loss")
    ).dropDuplicates(["run", "step", "ts", "loss"])
    order = [F.col("step"), F.col("ts"), F.col("loss").asc_nulls_last()]
    return mark_improvements(rows, "run", "loss", order).select("run", "step", "ts", "loss", "improved", "is_best")


def best_per_run(marked: DataFrame) -> DataFrame:
    """``(run_id, best_step, best_loss, best_logged_at, n_evals)`` from marked evaluations."""
    best = F.max(F.when(F.col("is_best"), F.struct("step", "eval_loss", "logged_at")))
    return marked.groupBy("run_id").agg(best.alias("_b"), F.count(F.lit(1)).alias("n_evals")).select(
        "run_id",
        F.col("_b.step").alias("best_step"),
        F.col("_b.eval_loss").alias("best_loss"),
        F.col("_b.logged_at").alias("best_logged_at"),
        "n_evals",
    )


def best_model_per_run(log: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per training run with its best evaluation, nulls when none improved."""
    best = best_per_run(best_checkpoint(log))
    return runs.select("run_id", "model").join(best, "run_id", "left").select(
        "run_id",
        "model",
        "best_step",
        "best_loss",
        "best_logged_at",
        F.coalesce(F.col("n_evals"), F.lit(0)).cast("bigint").alias("n_evals"),
    )


def _micros(ts: Column) -> Column:
    """Microseconds since 1970 of a timestamp of either type, time-zone free."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, ts.cast("timestamp_ntz"))


def train_log_dedupe(log: DataFrame) -> DataFrame:
    """One row per (run_id, kind, step): the latest logged entry after restarts.

    Ties on logged_at keep the smallest eval_loss, then loss, learning_rate
    and epoch, nulls first and NaN above every number, which is the order of
    a min over a struct.
    """
    kind = F.when(F.col("loss").isNotNull(), F.lit("train")).otherwise(F.lit("eval"))
    rows = log.withColumn("kind", kind)
    pick = F.min(
        F.struct(
            (-_micros(F.col("logged_at"))).alias("_t"),
            "eval_loss",
            "loss",
            "learning_rate",
            "epoch",
            "logged_at",
        )
    )
    return rows.groupBy("run_id", "kind", "step").agg(pick.alias("_b")).select(
        "run_id",
        "kind",
        "step",
        "_b.epoch",
        "_b.loss",
        "_b.eval_loss",
        "_b.learning_rate",
        "_b.logged_at",
    )


# SQL statement of best_checkpoint, for checking against DuckDB over the raw
# train_log table.
RUNNING_BEST_CHECKPOINT_SQL = """
WITH evals AS (
    SELECT run_id, step, logged_at, min(eval_loss) AS eval_loss
    FROM train_log WHERE loss IS NULL GROUP BY ALL
), ordered AS (
    SELECT *,
           min(CASE WHEN NOT isnan(eval_loss) THEN eval_loss END) OVER (
               PARTITION BY run_id ORDER BY logged_at, step
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_before,
           row_number() OVER (PARTITION BY run_id ORDER BY logged_at, step) AS pos
    FROM evals
), marked AS (
    SELECT *, coalesce(eval_loss IS NOT NULL AND NOT isnan(eval_loss)
                       AND eval_loss < coalesce(best_before, 'inf'::DOUBLE), false) AS improved
    FROM ordered
)
SELECT run_id, step, logged_at, eval_loss, improved,
       coalesce(pos = max(CASE WHEN improved THEN pos END) OVER (PARTITION BY run_id), false) AS is_best
FROM marked
"""


# SQL statement of best_checkpoint_events over the raw events table (DuckDB).
EVENTS_RUNNING_BEST_SQL = """
WITH rows AS (
    SELECT DISTINCT user_id AS run, event_id AS step, ts, value AS loss FROM events
), ordered AS (
    SELECT *,
           min(CASE WHEN NOT isnan(loss) THEN loss END) OVER w_before AS best_before,
           row_number() OVER w AS pos
    FROM rows
    WINDOW w AS (PARTITION BY run ORDER BY step, ts, loss ASC NULLS LAST),
           w_before AS (PARTITION BY run ORDER BY step, ts, loss ASC NULLS LAST
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), marked AS (
    SELECT *, coalesce(loss IS NOT NULL AND NOT isnan(loss)
                       AND loss < coalesce(best_before, 'inf'::DOUBLE), false) AS improved
    FROM ordered
)
SELECT run, step, ts, loss, improved,
       coalesce(pos = max(CASE WHEN improved THEN pos END) OVER (PARTITION BY run), false) AS is_best
FROM marked
"""

# SQL statement of train_log_dedupe over the raw train_log table (DuckDB).
TRAIN_LOG_LATEST_SQL = """
WITH rows AS (
    SELECT *, CASE WHEN loss IS NOT NULL THEN 'train' ELSE 'eval' END AS kind FROM train_log
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY run_id, kind, step
        ORDER BY logged_at DESC, eval_loss ASC NULLS FIRST, loss ASC NULLS FIRST,
                 learning_rate ASC NULLS FIRST, epoch ASC NULLS FIRST) AS rn
    FROM rows
)
SELECT run_id, kind, step, epoch, loss, eval_loss, learning_rate, logged_at FROM ranked WHERE rn = 1
"""

# SQL statement of best_model_per_run over the raw train_log and train_runs
# tables (DuckDB), built on the running-best statement above.
BEST_MODEL_PER_RUN_SQL = f"""
WITH marked AS ({RUNNING_BEST_CHECKPOINT_SQL}),
per_run AS (
    SELECT run_id,
           max(step) FILTER (WHERE is_best) AS best_step,
           max(eval_loss) FILTER (WHERE is_best) AS best_loss,
           max(logged_at) FILTER (WHERE is_best) AS best_logged_at,
           count(*) AS n_evals
    FROM marked GROUP BY run_id
)
SELECT r.run_id, r.model, p.best_step, p.best_loss, p.best_logged_at, coalesce(p.n_evals, 0) AS n_evals
FROM train_runs r LEFT JOIN per_run p ON r.run_id = p.run_id
"""
