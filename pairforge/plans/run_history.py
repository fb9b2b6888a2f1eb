"""Summarize runs over time: what each run called, and what it changed in the pair table.

Every run commits one version of the pair table. Runs in order of their start
are versions 1, 2, ...; calls that belong to no recorded run are version 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairforge.operators.calls import TEACHER, distinct_calls


def run_versions(runs: DataFrame) -> DataFrame:
    """``(run_id, version)``. The table has one row per run, so one task numbers it."""
    order = Window.orderBy("started_at", "run_id")
    return runs.select("run_id", F.row_number().over(order).cast("long").alias("version"))


def with_version(calls: DataFrame, call_runs: DataFrame, runs: DataFrame) -> DataFrame:
    """Add the ``version`` that each call belongs to; replayed rows of ``call_runs`` count once."""
    tied = call_runs.dropDuplicates(["call_id"]).join(run_versions(runs), "run_id").select("call_id", "version")
    return calls.join(tied, "call_id", "left").withColumn("version", F.coalesce("version", F.lit(0).cast("long")))


def summarize_run_report(runs: DataFrame, call_runs: DataFrame, calls: DataFrame, model: str = TEACHER) -> DataFrame:
    """Per run: calls, files, errors, model time and calls for files answered in an earlier version."""
    narrow = calls.where(F.col("model") == model).select(
        "call_id",
        "path",
        F.col("generated").isNotNull().alias("answered"),
        F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("finished_at")).alias("micros"),
    )
    rows = with_version(distinct_calls(narrow), call_runs, runs)
    # One row per file and version, so a file with very many calls is small before it is joined.
    files = rows.groupBy("path", "version").agg(
        F.count("*").alias("n"), F.count_if(~F.col("answered")).alias("errors"), F.sum("micros").alias("micros")
    )
    first = rows.where("answered").groupBy("path").agg(F.min("version").alias("first_answer"))
    repeated = F.when(F.col("first_answer") < F.col("version"), F.col("n")).otherwise(0)
    per_run = files.join(first, "path", "left").groupBy("version").agg(
        F.sum("n").alias("n_calls"),
        F.count("*").alias("n_files"),
        F.sum("errors").alias("n_errors"),
        F.sum(repeated).alias("n_repeated"),
        (F.sum("micros").cast("double") / 1e6).alias("total_seconds"),
    )
    names = ("n_calls", "n_files", "n_errors", "n_repeated", "total_seconds")
    return run_versions(runs).join(per_run, "version", "left").select("run_id", *names).fillna(0, list(names))


def pair_table_history(updates: DataFrame, call_runs: DataFrame, runs: DataFrame) -> DataFrame:
    """Every row that a file ever had in the pair table, with the versions in which it held.

    ``updates`` are teacher replies as the pair table merges them. A version
    changes a file only if it brings a later reply than all versions before.
    Version v is the rows with from_version <= v and to_version null or >= v.
    """
    rows = with_version(updates, call_runs, runs)
    best = F.max(F.struct("attempt", "started_at", "call_id", "summary")).alias("best")
    merged = rows.groupBy("doc_id", "version").agg(best)
    by_version = Window.partitionBy("doc_id").orderBy("version")
    earlier = F.max("best").over(by_version.rowsBetween(Window.unboundedPreceding, -1))
    changed = merged.withColumn("earlier", earlier).where("earlier is null or best > earlier")
    return changed.select(
        "doc_id",
        F.col("version").alias("from_version"),
        (F.lead("version").over(by_version) - 1).alias("to_version"),
        F.col("best.call_id").alias("call_id"),
        F.col("earlier.call_id").alias("prev_call_id"),
        F.col("best.summary").alias("summary"),
    )
