"""Corpus ingest: record a parse status for each corpus file as it lands."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pairforge.sources.corpus import scan_corpus
from pairforge.streaming.batches import batch_folder, read_batches

STATUS_SCHEMA = "doc_id STRING, document STRING, status STRING, landed_at TIMESTAMP_NTZ, batch BIGINT"


def start_corpus_ingest(files: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start a stream over landing corpus files ``(path, body, landed_at, ...)``.

    Each micro-batch appends one row per file to ``<out_dir>/status`` and the
    files that are not 'ok' to ``<out_dir>/quarantine``. No watermark is set:
    a file is processed whenever it lands, however late.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = scan_corpus(batch.select("path", "body", "landed_at"), keep=("landed_at",))
        rows.write.mode("overwrite").parquet(batch_folder(f"{out_dir}/status", batch_id))
        rows.where(F.col("status") != "ok").select("doc_id", "status", "landed_at").write.mode("overwrite").parquet(
            batch_folder(f"{out_dir}/quarantine", batch_id)
        )

    writer = files.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def ingested(spark, out_dir: str) -> DataFrame:
    """The status table: ``(doc_id, document, status, landed_at)``."""
    return read_batches(spark, f"{out_dir}/status", STATUS_SCHEMA).select("doc_id", "document", "status", "landed_at")
