"""Infer job: request files to a result table of doc_id, input and output.

Each valid request document is rendered into the prompt and sent to the
student backend; the reply loses its prompt echo and white space. There is
no length gate. Any backend error fails the job. Requests that are not valid
JSON with a string 'document' are listed with their status, not answered.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairforge.operators.gate import MAX_LENGTH, generation_budget
from pairforge.operators.generate import generate, new_text, row_seed
from pairforge.operators.prompts import Prompt
from pairforge.sources.corpus import scan_requests

RESULT_COLUMNS = ("doc_id", "input", "output")


def answer(
    docs: DataFrame,
    backend,
    prompt: Prompt,
    on_error: str = "raise",
    batch_size: int = 8,
    max_length: int = MAX_LENGTH,
    seed: int = 42,
    skip_col: str | None = None,
) -> DataFrame:
    """Answer ``(doc_id, document)`` rows and keep only the new text as ``output``."""
    _, max_new, _ = generation_budget(prompt.column(F.col("document")), max_length)
    rows = docs.withColumn("max_new_tokens", max_new).withColumn("seed", row_seed(seed, F.col("doc_id")))
    answered = generate(rows, backend, prompt, on_error=on_error, batch_size=batch_size, skip_col=skip_col)
    return answered.withColumn("output", new_text())


def write_results(results: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Store ``(doc_id, input, output)`` at ``path``, replacing earlier content."""
    results.select(*RESULT_COLUMNS).write.mode("overwrite").format(fmt).save(path)


def read_results(spark, path: str, fmt: str = "parquet") -> DataFrame:
    schema = "doc_id STRING, input STRING, output STRING"
    reader = spark.read.format(fmt)
    if fmt != "parquet":
        reader = reader.schema(schema)
    return reader.load(path).select(*RESULT_COLUMNS)


@dataclass
class InferOutputs:
    results: DataFrame
    results_path: str
    rejected_path: str


def infer_job(
    requests: DataFrame,
    templates: DataFrame,
    backend,
    out_dir: str,
    template_id: int | None = None,
    result_format: str = "parquet",
    batch_size: int = 8,
) -> InferOutputs:
    """Answer every valid request in ``requests`` (path, body); write results and rejects."""
    spark = requests.sparkSession
    prompt = Prompt.load(templates, template_id)
    scanned = scan_requests(requests.select("path", "body"))
    scanned = scanned.withColumn("rejected", F.when(F.col("status") != "ok", F.col("status")))
    # Answers and rejects are written together, so each request is parsed once.
    everything = f"{out_dir}/requests"
    answered = answer(scanned, backend, prompt, on_error="raise", batch_size=batch_size, skip_col="rejected")
    answered.select("doc_id", "document", "output", "rejected").write.mode("overwrite").parquet(everything)
    stored = spark.read.parquet(everything)
    rejected_path = f"{out_dir}/rejected"
    rejected = stored.where("rejected is not null").select("doc_id", F.col("rejected").alias("status"))
    rejected.write.mode("overwrite").parquet(rejected_path)
    results = stored.where("rejected is null").select("doc_id", F.col("document").alias("input"), "output")
    results_path = f"{out_dir}/results"
    write_results(results, results_path, result_format)
    return InferOutputs(read_results(spark, results_path, result_format), results_path, rejected_path)
