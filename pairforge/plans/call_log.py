"""Jobs that rebuild results from the model call log instead of calling a model.

A summarize run that stopped part way leaves a call log behind. These jobs
turn that log into per-file outcomes and pairs, list what still needs a
call, and merge newer replies into a pair table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairforge.operators.calls import TEACHER, latest_per_path, latest_reply_per_file, with_completion
from pairforge.operators.prompts import Prompt
from pairforge.plans.summarize import gated_prompts
from pairforge.sources.corpus import scan_corpus, scan_requests

LOG_OUTCOMES = ("too_long", "no_room", "pending", "error", "empty", "ok")


def gated_files(
    files: DataFrame, templates: DataFrame, string_keys: tuple[str, ...] = (), template_id: int | None = None, **gate
) -> DataFrame:
    """Valid corpus files with ``n_tokens`` and ``pre_status`` ('too_long', 'no_room' or null)."""
    scanned = scan_corpus(files.select("path", "body"), string_keys=string_keys)
    valid = scanned.where(F.col("status") == "ok").drop("status")
    return gated_prompts(valid, Prompt.load(templates, template_id), **gate).drop("max_new_tokens", "seed")


def call_log_pairs(
    files: DataFrame, calls: DataFrame, templates: DataFrame, string_keys: tuple[str, ...] = (), **gate
) -> DataFrame:
    """Per valid file: the outcome of the logged teacher run and its summary.

    Returns ``(doc_id, n_tokens, status, call_id, summary, *string_keys)``;
    status is the first of 'too_long', 'no_room', 'pending' (no teacher
    call), 'error', 'empty' and 'ok'. Calls for files that fail the gate are
    ignored.
    """
    rows = gated_files(files, templates, string_keys, **gate)
    latest = latest_reply_per_file(calls).select(
        F.col("path").alias("doc_id"), "call_id", "generated", "template_id"
    )
    joined = with_completion(rows.join(latest, "doc_id", "left"), templates)
    status = (
        F.when(F.col("pre_status").isNotNull(), F.col("pre_status"))
        .when(F.col("call_id").isNull(), F.lit("pending"))
        .when(F.col("generated").isNull(), F.lit("error"))
        .when(F.col("completion") == "", F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        "doc_id",
        "n_tokens",
        status.alias("status"),
        F.when(F.col("pre_status").isNull(), F.col("call_id")).alias("call_id"),
        F.when(status == "ok", F.col("completion")).alias("summary"),
        *string_keys,
    )


def pending_files(files: DataFrame, calls: DataFrame, templates: DataFrame, **gate) -> DataFrame:
    """Gated files whose latest teacher reply is missing ('no_call') or failed ('error')."""
    rows = gated_files(files, templates, **gate).where(F.col("pre_status").isNull())
    latest = latest_reply_per_file(calls).select(F.col("path").alias("doc_id"), "call_id", "status")
    joined = rows.join(latest, "doc_id", "left")
    reason = F.when(F.col("call_id").isNull(), F.lit("no_call")).when(F.col("status") == "error", F.lit("error"))
    return joined.select("doc_id", "n_tokens", reason.alias("reason")).where(F.col("reason").isNotNull())


def infer_log_results(requests: DataFrame, calls: DataFrame, templates: DataFrame) -> DataFrame:
    """Per valid request file with a call: the latest call's echo-stripped answer.

    Returns ``(doc_id, model, input, output, status)``; status is 'error'
    (no output), 'empty' or 'ok'. The latest call is chosen whatever its model.
    """
    scanned = scan_requests(requests.select("path", "body"))
    return latest_answers(scanned.where(F.col("status") == "ok").select("doc_id", "document"), calls, templates)


def latest_answers(documents: DataFrame, calls: DataFrame, templates: DataFrame) -> DataFrame:
    """:func:`infer_log_results` for requests that are already parsed (doc_id, document)."""
    valid = documents.select(F.col("doc_id").alias("path"), "document")
    relevant = calls.join(valid.select("path"), "path", "left_semi")
    cols = ("call_id", "path", "model", "template_id", "attempt", "started_at", "generated")
    latest = latest_per_path(relevant.select(*cols), columns=cols)
    rows = with_completion(latest.join(valid, "path"), templates)
    status = (
        F.when(F.col("generated").isNull(), F.lit("error"))
        .when(F.col("completion") == "", F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    return rows.select(
        F.col("path").alias("doc_id"),
        "model",
        F.col("document").alias("input"),
        F.col("completion").alias("output"),
        status.alias("status"),
    )


def teacher_updates(calls: DataFrame, documents: DataFrame, templates: DataFrame, model: str = TEACHER) -> DataFrame:
    """Teacher replies with a non-empty completion, as pair-table updates.

    Returns ``(doc_id, document, summary, call_id, attempt, started_at)``.
    Replays name the same file, so they are removed where the join by file has
    brought them together; the outputs then aren't shuffled once more by call.
    """
    answered = calls.where((F.col("model") == F.lit(model)) & F.col("generated").isNotNull())
    docs = documents.where(F.col("status") == "ok").select(F.col("doc_id").alias("path"), "document")
    rows = with_completion(answered.join(docs, "path"), templates).where(F.col("completion") != "")
    return rows.select(
        F.col("path").alias("doc_id"),
        "document",
        F.col("completion").alias("summary"),
        "call_id",
        "attempt",
        "started_at",
    ).dropDuplicates(["doc_id", "call_id"])


PAIR_TABLE_COLUMNS = ("doc_id", "document", "summary", "call_id", "attempt", "started_at")


def merge_pairs(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Merge updates into a pair table keyed by doc_id.

    Each doc_id keeps the row of its latest update (highest attempt, then
    latest start, then greatest call_id). The merge is a max-aggregate, so it
    is commutative, associative and idempotent: batches can arrive in any
    grouping and order, and a replayed batch changes nothing. Empty and
    failed replies never reach the updates, so they never blank a summary.
    """
    rows = updates.select(*PAIR_TABLE_COLUMNS)
    if current is not None:
        rows = current.select(*PAIR_TABLE_COLUMNS).unionByName(rows)
    best = F.max(F.struct("attempt", "started_at", "call_id", "document", "summary")).alias("_b")
    merged = rows.groupBy("doc_id").agg(best)
    return merged.select(
        "doc_id", "_b.document", "_b.summary", "_b.call_id", "_b.attempt", "_b.started_at"
    )


def changes_pairs(current: DataFrame, updates: DataFrame) -> bool:
    """Whether any update is later than its file's row in the pair table; no text is read for this."""
    place = F.struct("attempt", "started_at", "call_id")
    newest = updates.groupBy("doc_id").agg(F.max(place).alias("new"))
    known = current.select("doc_id", place.alias("now"))
    return not newest.join(known, "doc_id", "left").where("now IS NULL OR new > now").isEmpty()
