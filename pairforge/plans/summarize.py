"""Summarize job: corpus files to document-summary pairs.

Steps: scan and validate the files (bad ones are quarantined with their
status), count tokens and drop documents over the input limit, render the
chat prompt, mark documents that leave no room for an answer, call the teacher
backend on the rest, strip the prompt echo and keep non-empty answers. Every
valid file ends with exactly one status, the first that applies:
'too_long', 'no_room', 'error', 'empty', 'ok'.

The generation table is written once before anything branches from it, so
the model runs once per document even though the pair CSV, the drop report
and the returned rows all read it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairforge.functions.chat import GEMMA, ChatFormat
from pairforge.functions.once import with_computed
from pairforge.operators.gate import MAX_INPUT_LENGTH, MAX_LENGTH, generation_budget, n_tokens
from pairforge.operators.generate import generate, new_text, row_seed, whole_output
from pairforge.operators.prompts import Prompt
from pairforge.operators.reports import drop_report
from pairforge.sources.corpus import scan_corpus
from pairforge.sources.pairs_csv import write_pairs_csv
from pairforge.sources.versioned import is_finished

OUTCOMES = ("too_long", "no_room", "error", "empty", "ok")


class GenerationFailed(RuntimeError):
    """Every row sent to the backend failed."""


def gated_prompts(
    docs: DataFrame,
    prompt: Prompt,
    max_input_length: int = MAX_INPUT_LENGTH,
    max_length: int = MAX_LENGTH,
    seed: int = 42,
    apply_room: bool = True,
    tokenizer=None,
) -> DataFrame:
    """Add ``n_tokens``, ``max_new_tokens``, ``seed`` and ``pre_status``.

    ``docs`` has ``doc_id`` and ``document``. ``pre_status`` is 'too_long' or
    'no_room' for rows that must not reach the model, else null. The prompt is
    only counted for documents within the input limit. ``tokenizer`` is None
    for the native white-space tokenizer, or a
    :class:`pairforge.functions.subword.SentencePiece` vocabulary: documents
    then count with a begin-of-sequence token and prompts without one, since
    the rendered prompt already starts with its marker.
    """
    if tokenizer is None:
        doc_tokens = n_tokens(F.col("document"))
    else:
        from pairforge.functions.subword import subword_count

        doc_tokens = subword_count(F.col("document"), tokenizer.with_bos(True))
    rows = with_computed(docs, n_tokens=doc_tokens)
    within = F.col("n_tokens") <= F.lit(max_input_length)
    text = prompt.column(F.when(within, F.col("document")))
    if tokenizer is None:
        _, max_new, _ = generation_budget(text, max_length)
    else:
        from pairforge.functions.subword import subword_count

        max_new = (F.lit(max_length) - subword_count(text, tokenizer.with_bos(False))).cast("int")
    rows = with_computed(rows, max_new_tokens=max_new).withColumn("seed", row_seed(seed, F.col("doc_id")))
    pre = F.when(~within, F.lit("too_long"))
    if apply_room:
        pre = pre.when(F.col("max_new_tokens") <= 0, F.lit("no_room"))
    return rows.withColumn("pre_status", pre)


def outcome(pre_status: str = "pre_status", keep_echo_of: Prompt | None = None) -> tuple:
    """(status, summary) columns of a generation table; ``keep_echo_of`` leaves that prompt in the summary."""
    comp = whole_output(keep_echo_of.column(F.col("document"))) if keep_echo_of else new_text()
    status = (
        F.when(F.col(pre_status).isNotNull(), F.col(pre_status))
        .when(F.col("reply").isNull(), F.lit("error"))
        .when(comp == "", F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    return status, F.when(status == "ok", comp)


def generate_to(
    rows: DataFrame, backend, prompt: Prompt, path: str, batch_size: int = 8, on_error: str = "record"
) -> DataFrame:
    """Generate for rows without ``pre_status``, write the table to ``path`` and read it back.

    Writing before any branch keeps the model from running again when the
    table is read by several actions, and a lost executor only redoes its own
    tasks. The stored rows hold one copy of each text: the document of answered
    rows, and the reply without the prompt.
    """
    answered = generate(rows, backend, prompt, on_error=on_error, batch_size=batch_size, skip_col="pre_status")
    answered.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.parquet(path)


@dataclass
class SummarizeOutputs:
    """Where the summarize job wrote its outputs, and the per-file result."""

    result: DataFrame
    generations_path: str
    pairs_path: str
    drop_report_path: str
    quarantine_path: str


def summarize_job(
    files: DataFrame,
    templates: DataFrame,
    backend,
    out_dir: str,
    template_id: int | None = None,
    max_input_length: int = MAX_INPUT_LENGTH,
    max_length: int = MAX_LENGTH,
    fmt: ChatFormat = GEMMA,
    add_generation_prompt: bool = False,
    seed: int = 42,
    batch_size: int = 8,
    generation_partitions: int | None = None,
    tokenizer=None,
    fail_if_all_fail: bool = True,
    reuse_generations: bool = False,
    keep_prompt_echo: bool = False,
) -> SummarizeOutputs:
    """Run the summarize job over ``files`` (path, body); write all outputs under ``out_dir``.

    Writes ``generations`` (Parquet, one row per file, invalid ones included), ``quarantine``
    (files that are not valid JSON with a string 'paragraph', with status),
    ``pairs`` (the pair CSV of 'ok' rows) and ``drop_report``. Fails when the
    backend cannot load or when every row sent to it failed. The returned
    ``result`` has ``(doc_id, n_tokens, status, summary)`` per valid file.
    ``fail_if_all_fail=False`` records a total failure per file instead, and
    ``reuse_generations`` continues from complete generations in ``out_dir``.
    ``keep_prompt_echo`` stores the backend's whole output, prompt included, as
    the summary; a reply without an answer is then 'ok' too.
    ``generation_partitions`` deals the files to that many tasks first, for
    tables of few files: a model call costs far more than moving its row.
    ``tokenizer`` selects the gate's tokenizer (see :func:`gated_prompts`).
    """
    spark = files.sparkSession
    prompt = Prompt.load(templates, template_id, fmt=fmt, add_generation_prompt=add_generation_prompt)
    files = files.select("path", "body")
    if generation_partitions:
        files = files.repartition(generation_partitions, "path")
    rows = gated_prompts(scan_corpus(files), prompt, max_input_length, max_length, seed, tokenizer=tokenizer)
    # Invalid files ride along with their parse status as pre_status, so the
    # corpus is parsed once and the quarantine is read from the same table.
    rows = rows.withColumn(
        "pre_status", F.when(F.col("status") != "ok", F.col("status")).otherwise(F.col("pre_status"))
    )
    gen_path = f"{out_dir}/generations"
    if reuse_generations and is_finished(spark, gen_path):
        everything = spark.read.parquet(gen_path)
    else:
        everything = generate_to(rows, backend, prompt, gen_path, batch_size)

    quarantine_path = f"{out_dir}/quarantine"
    everything.where(F.col("status") != "ok").select("doc_id", "status").write.mode("overwrite").parquet(
        quarantine_path
    )
    stored = everything.where(F.col("status") == "ok").drop("status")
    check = stored.where(F.col("pre_status").isNull()).agg(
        F.count(F.lit(1)).alias("attempted"), F.count_if(F.col("reply").isNull()).alias("failed")
    ).first()
    if fail_if_all_fail and check["attempted"] and check["failed"] == check["attempted"]:
        raise GenerationFailed(f"all {check['attempted']} generation calls failed")

    status, summary = outcome(keep_echo_of=prompt if keep_prompt_echo else None)
    result = stored.select("doc_id", "n_tokens", status.alias("status"), summary.alias("summary"), "document")
    pairs_path = f"{out_dir}/pairs"
    write_pairs_csv(result.where(F.col("status") == "ok"), pairs_path)
    report_path = f"{out_dir}/drop_report"
    drop_report(result).write.mode("overwrite").parquet(report_path)
    return SummarizeOutputs(result, gen_path, pairs_path, report_path, quarantine_path)
