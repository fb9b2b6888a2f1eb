"""Restart a stopped summarize run from its call log.

The teacher is called only for gated files whose latest logged reply is
missing or failed. New replies are appended to the job's own call log before
any pair is written, and the pair output is replaced in one commit. A second
restart finds nothing pending, makes no call and yields the same rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pairforge.operators.calls import CALL_COLUMNS, TEACHER, latest_per_path, with_completion
from pairforge.operators.generate import generate, whole_output
from pairforge.operators.prompts import Prompt
from pairforge.operators.split import hex_rank
from pairforge.plans.summarize import gated_prompts
from pairforge.session import scratch_dir
from pairforge.sources.corpus import scan_corpus
from pairforge.sources.versioned import commit, read_current

RESUME_COLUMNS = ("doc_id", "origin", "status", "summary")


def _appended_calls(spark, path: str, schema: StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _log_schema(calls: DataFrame) -> StructType:
    fields = [calls.schema[c] for c in CALL_COLUMNS]
    return StructType(fields)


def summarize_resume(
    files: DataFrame,
    calls: DataFrame,
    templates: DataFrame,
    backend,
    state_dir: str,
    template_id: int = 1,
    model: str = TEACHER,
    **gate,
) -> DataFrame:
    """Resume the summarize job; returns ``(doc_id, origin, status, summary)``.

    ``state_dir`` holds the job's appended call log (``calls``) and its
    committed pair output (``pairs``). origin is 'log' for replies from the
    original call log and 'new' for replies made by a restart.
    """
    spark = files.sparkSession
    schema = _log_schema(calls)
    log_path = f"{state_dir}/calls"

    def current_log() -> DataFrame:
        base = calls.select(*CALL_COLUMNS).withColumn("origin", F.lit("log"))
        new = _appended_calls(spark, log_path, schema).withColumn("origin", F.lit("new"))
        return base.unionByName(new).where(F.col("model") == F.lit(model))

    scanned = scan_corpus(files.select("path", "body"))
    valid = scanned.where(F.col("status") == "ok").select("doc_id", "document")
    gated_path = scratch_dir(spark, "resume_gated")
    prompt = Prompt.load(templates, template_id)
    gated_prompts(valid, prompt, **gate).where(F.col("pre_status").isNull()).write.parquet(gated_path)
    # Written once: the pending list and the final rows both read it.
    gated = spark.read.parquet(gated_path)
    cols = (*CALL_COLUMNS, "origin")
    latest = latest_per_path(current_log(), columns=cols).select(
        F.col("path").alias("doc_id"), F.col("call_id").alias("_last_call"), F.col("attempt").alias("_last_attempt"),
        F.col("generated").alias("_last_generated"),
    )
    pending = gated.join(latest, "doc_id", "left").where(
        F.col("_last_call").isNull() | F.col("_last_generated").isNull()
    )

    # New call ids continue after the largest logged one, ranked in parallel.
    max_id = current_log().select(F.coalesce(F.max("call_id"), F.lit(0))).scalar()
    todo = pending.withColumn("_h", F.md5("doc_id"))
    todo = hex_rank(todo, "_h", "doc_id", rank_col="_r", total_col="_n")
    todo = todo.select(
        (max_id + F.col("_r")).alias("call_id"),
        F.col("doc_id").alias("path"),
        F.lit(model).alias("model"),
        F.lit(template_id).cast(schema["template_id"].dataType).alias("template_id"),
        (F.coalesce(F.col("_last_attempt"), F.lit(0)) + 1).cast(schema["attempt"].dataType).alias("attempt"),
        F.col("seed").cast(schema["seed"].dataType).alias("seed"),
        F.current_timestamp().cast(schema["started_at"].dataType).alias("started_at"),
        "document",
        "max_new_tokens",
    )
    staged = scratch_dir(spark, "resume_calls")
    answered = generate(todo, backend, prompt, on_error="record")
    answered.select(
        *[c for c in CALL_COLUMNS if c not in ("finished_at", "generated", "error")],
        F.current_timestamp().cast(schema["finished_at"].dataType).alias("finished_at"),
        whole_output(prompt.column(F.col("document"))).alias("generated"),
        F.col("gen_error").alias("error"),
    ).select(*CALL_COLUMNS).write.parquet(staged)
    spark.read.parquet(staged).write.mode("append").parquet(log_path)

    latest = latest_per_path(current_log(), columns=cols).select(
        F.col("path").alias("doc_id"), "call_id", "generated", "template_id", "origin"
    )
    rows = with_completion(
        gated.select("doc_id", "document").join(latest, "doc_id"), templates
    ).where(F.col("generated").isNotNull() | (F.col("origin") == "new"))
    status = (
        F.when(F.col("generated").isNull(), F.lit("error"))
        .when(F.col("completion") == "", F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    out = rows.select("doc_id", "origin", status.alias("status"), F.when(status == "ok", F.col("completion")).alias("summary"))
    commit(out, f"{state_dir}/pairs")
    return read_current(spark, f"{state_dir}/pairs").select(*RESUME_COLUMNS)
