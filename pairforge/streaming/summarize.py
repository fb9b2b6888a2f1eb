"""Summarize and infer jobs run continuously as files land."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pairforge.plans.infer import infer_job
from pairforge.plans.summarize import outcome, summarize_job
from pairforge.sources.versioned import is_finished
from pairforge.streaming.batches import batch_folder


def start_summarize_stream(
    files: DataFrame, templates: DataFrame, backend, out_dir: str, checkpoint: str, trigger: dict | None = None, **job
) -> StreamingQuery:
    """Run the summarize job on every micro-batch of landing corpus files.

    Each batch writes its generations, pair CSV, quarantine and per-status
    counts under ``<out_dir>/batches/batch=<id>``. A batch replayed after a
    stop reuses generations that were complete, and rewrites the rest. Failed
    calls are recorded per file and never stop the stream.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = batch_folder(f"{out_dir}/batches", batch_id)
        summarize_job(batch, templates, backend, folder, fail_if_all_fail=False, reuse_generations=True, **job)

    writer = files.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def summarized(spark, out_dir: str) -> DataFrame:
    """``(doc_id, n_tokens, status, summary)`` over all processed batches."""
    stored = spark.read.option("basePath", f"{out_dir}/batches").parquet(f"{out_dir}/batches/batch=*/generations")
    stored = stored.where(F.col("status") == "ok").drop("status")
    status, summary = outcome()
    return stored.select("doc_id", "n_tokens", status.alias("status"), summary.alias("summary"))


def stream_drop_report(spark, out_dir: str) -> DataFrame:
    """The drop report over all batches: per-batch counts summed."""
    per_batch = spark.read.option("basePath", f"{out_dir}/batches").parquet(f"{out_dir}/batches/batch=*/drop_report")
    return per_batch.groupBy("status").agg(
        F.sum("n_docs").alias("n_docs"), F.sum("sum_tokens").alias("sum_tokens"), F.max("max_tokens").alias("max_tokens")
    )


def start_infer_stream(
    requests: DataFrame, templates: DataFrame, backend, out_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Answer request files as they land; results and rejects are appended per batch.

    A batch replayed after a stop is not answered again if its results are complete.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = batch_folder(f"{out_dir}/batches", batch_id)
        if not is_finished(batch.sparkSession, f"{folder}/results"):
            infer_job(batch, templates, backend, folder)

    writer = requests.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def inferred(spark, out_dir: str) -> DataFrame:
    """``(doc_id, input, output)`` over all processed batches."""
    return spark.read.option("basePath", f"{out_dir}/batches").parquet(f"{out_dir}/batches/batch=*/results").select(
        "doc_id", "input", "output"
    )


def rejected_requests(spark, out_dir: str) -> DataFrame:
    """Request files that were not answered, with their status."""
    return spark.read.option("basePath", f"{out_dir}/batches").parquet(f"{out_dir}/batches/batch=*/rejected").select(
        "doc_id", "status"
    )
