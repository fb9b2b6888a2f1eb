"""The model call log: replays, latest replies, echo stripping and call reports.

A call log row is one model call: ``call_id, path, model, template_id,
attempt, seed, started_at, finished_at, generated, error``. Rows with the same
call_id are replays of one call and count once. The latest reply of a file is
the call with the highest attempt, then the latest start, then the greatest
call_id; it is picked with a max-aggregate, which combines map-side, so a
file with a huge number of calls never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairforge.functions.chat import GEMMA, ChatFormat, user_prompt
from pairforge.functions.templates import render
from pairforge.operators.generate import completion
from pairforge.operators.templates import validate_templates

TEACHER = "teacher-27b-it"
CALL_COLUMNS = (
    "call_id",
    "path",
    "model",
    "template_id",
    "attempt",
    "seed",
    "started_at",
    "finished_at",
    "generated",
    "error",
)


def distinct_calls(calls: DataFrame) -> DataFrame:
    """One row per call_id (replays are exact copies, so any one is kept)."""
    return calls.dropDuplicates(["call_id"])


def latest_per_path(calls: DataFrame, columns: tuple[str, ...] = CALL_COLUMNS) -> DataFrame:
    """The latest call of each path: highest attempt, latest start, greatest call_id.

    Replays need no removal first: a maximum ignores copies.
    """
    rest = [c for c in columns if c not in ("path", "attempt", "started_at", "call_id")]
    best = F.max(F.struct("attempt", "started_at", "call_id", *rest)).alias("_best")
    return calls.groupBy("path").agg(best).select("path", "_best.*")


def latest_reply_per_file(calls: DataFrame, model: str = TEACHER) -> DataFrame:
    """``(path, call_id, attempt, started_at, generated, error, status)`` per path."""
    latest = latest_per_path(calls.where(F.col("model") == F.lit(model)).select(*CALL_COLUMNS))
    status = F.when(F.col("generated").isNull(), F.lit("error")).otherwise(F.lit("ok"))
    return latest.select(
        "path", "call_id", "attempt", "started_at", "generated", "error", status.alias("status"), "model", "template_id"
    )


def call_prompt(templates: DataFrame, fmt: ChatFormat = GEMMA) -> tuple[DataFrame, Column]:
    """(template parts table, prompt column) for rows carrying template_id and document."""
    parts = validate_templates(templates).select("template_id", F.col("parts").alias("_parts"))
    return parts, user_prompt(render(F.col("_parts"), F.col("document")), fmt)


def with_completion(rows: DataFrame, templates: DataFrame, fmt: ChatFormat = GEMMA) -> DataFrame:
    """Add ``prompt``, ``completion`` and ``echo_matches`` to calls with their document.

    The prompt is rebuilt from the call's own template. The completion is the
    output without its first ``length(prompt)`` code points, stripped, whether
    or not those characters equal the prompt.
    """
    parts, prompt = call_prompt(templates, fmt)
    joined = rows.join(parts, "template_id", "left").withColumn("prompt", prompt).drop("_parts")
    return joined.withColumn("completion", completion(F.col("generated"), F.col("prompt"))).withColumn(
        "echo_matches", F.startswith(F.col("generated"), F.col("prompt"))
    )


def completion_extract(calls: DataFrame, documents: DataFrame, templates: DataFrame) -> DataFrame:
    """Echo-stripped completions of calls with output whose file is valid.

    ``documents`` is ``(doc_id, document, status)`` of every file a call may
    name. Returns ``(call_id, path, model, document, prompt, generated,
    completion, echo_matches)``.
    """
    answered = distinct_calls(calls.where(F.col("generated").isNotNull()))
    docs = documents.where(F.col("status") == "ok").select(F.col("doc_id").alias("path"), "document")
    rows = answered.join(docs, "path")
    return with_completion(rows, templates).select(
        "call_id", "path", "model", "document", "prompt", "generated", "completion", "echo_matches"
    )


def _code_points(col: Column) -> Column:
    return F.regexp_extract_all(col, F.lit("(?s)."), 0)


def mismatch_position(generated: Column, prompt: Column) -> Column:
    """1-based position of the first code point where the texts differ.

    When ``generated`` is a proper prefix of ``prompt`` the answer is
    ``length(generated) + 1``. Meant for the few rows whose echo differs.
    """
    same = F.zip_with(_code_points(generated), _code_points(prompt), lambda a, b: a == b)
    first = F.array_position(same, F.lit(False))
    prefix_end = F.least(F.length(generated), F.length(prompt)) + 1
    return F.when(first > 0, first.cast("int")).otherwise(prefix_end.cast("int"))


def echo_mismatch_audit(extracted: DataFrame) -> DataFrame:
    """Calls whose output does not start with its prompt, and where they part."""
    bad = extracted.where(~F.col("echo_matches"))
    return bad.select(
        "call_id",
        "path",
        F.length("prompt").cast("int").alias("prompt_chars"),
        mismatch_position(F.col("generated"), F.col("prompt")).alias("mismatch_at"),
    )


def outcome(generated: Column) -> Column:
    return F.when(generated.isNull(), F.lit("error")).otherwise(F.lit("answered"))


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` (either timestamp type), as DOUBLE."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(1e6)


def call_outcome_report(calls: DataFrame) -> DataFrame:
    """Per (model, outcome): calls, files touched, total call time and unfinished calls."""
    # Only narrow columns cross the de-duplication shuffle, not the outputs.
    narrow = calls.select(
        "call_id", "model", "path", "started_at", "finished_at", outcome(F.col("generated")).alias("outcome")
    )
    rows = distinct_calls(narrow)
    return rows.groupBy("model", "outcome").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.countDistinct("path").alias("n_paths"),
        # Whole microseconds are summed exactly and divided once, so the
        # total does not depend on the order rows are added in.
        F.coalesce(
            F.sum(F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("finished_at"))).cast("double")
            / F.lit(1e6),
            F.lit(0.0),
        ).alias("total_seconds"),
        F.count_if(F.col("finished_at").isNull()).alias("n_unfinished"),
    )


def call_latency_quantiles(calls: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per model: finished calls and approximate p50/p90/p99 of their duration.

    ``percentile_approx`` keeps a mergeable sketch per group, so the work is
    map-side combined and no duration list is sorted; the rank error is at
    most ``n / accuracy``.
    """
    finished = calls.where(F.col("finished_at").isNotNull())
    rows = distinct_calls(finished.select("call_id", "model", "started_at", "finished_at"))
    q = F.percentile_approx(seconds_between(F.col("started_at"), F.col("finished_at")), [0.5, 0.9, 0.99], accuracy)
    return (
        rows.groupBy("model")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("model", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def retry_report(calls: DataFrame, model: str = TEACHER) -> DataFrame:
    """Files called more than once: attempts, errors, first and last start, final status."""
    narrow = calls.where(F.col("model") == F.lit(model)).select(
        "call_id", "path", "attempt", "started_at", F.col("generated").isNull().alias("_err")
    )
    rows = distinct_calls(narrow)
    last = F.max(F.struct("attempt", "started_at", "call_id", "_err"))
    return (
        rows.groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("n_calls"),
            F.count_if(F.col("_err")).alias("n_errors"),
            F.min("started_at").alias("first_started_at"),
            F.max("started_at").alias("last_started_at"),
            last.alias("_last"),
        )
        .where(F.col("n_calls") >= 2)
        .select(
            "path",
            "n_calls",
            "n_errors",
            "first_started_at",
            "last_started_at",
            F.when(F.col("_last._err"), F.lit("error")).otherwise(F.lit("ok")).alias("final_status"),
        )
    )


# SQL statements of the same results, for checking against another engine
# (DuckDB) over the raw tables registered as views under their names.

LATEST_TEACHER_REPLY_SQL = """
WITH calls AS (
    SELECT DISTINCT ON (call_id) * FROM model_calls WHERE model = 'teacher-27b-it' ORDER BY call_id
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY path ORDER BY attempt DESC, started_at DESC, call_id DESC) AS rn
    FROM calls
)
SELECT path, call_id, attempt, started_at, generated, error,
       CASE WHEN generated IS NULL THEN 'error' ELSE 'ok' END AS status
FROM ranked WHERE rn = 1
"""

CALL_OUTCOMES_BY_MODEL_SQL = """
WITH calls AS (SELECT DISTINCT ON (call_id) * FROM model_calls ORDER BY call_id)
SELECT model,
       CASE WHEN generated IS NULL THEN 'error' ELSE 'answered' END AS outcome,
       count(*) AS n_calls,
       count(DISTINCT path) AS n_paths,
       coalesce(sum(epoch_us(finished_at) - epoch_us(started_at)) / 1e6, 0.0) AS total_seconds,
       count(*) FILTER (WHERE finished_at IS NULL) AS n_unfinished
FROM calls GROUP BY ALL
"""

TEACHER_RETRIES_SQL = """
WITH calls AS (
    SELECT DISTINCT ON (call_id) * FROM model_calls WHERE model = 'teacher-27b-it' ORDER BY call_id
), last AS (
    SELECT path, CASE WHEN generated IS NULL THEN 'error' ELSE 'ok' END AS final_status,
           row_number() OVER (PARTITION BY path ORDER BY attempt DESC, started_at DESC, call_id DESC) AS rn
    FROM calls
)
SELECT c.path, count(*) AS n_calls, count(*) FILTER (WHERE c.generated IS NULL) AS n_errors,
       min(c.started_at) AS first_started_at, max(c.started_at) AS last_started_at,
       any_value(l.final_status) AS final_status
FROM calls c JOIN last l ON c.path = l.path AND l.rn = 1
GROUP BY c.path HAVING count(*) >= 2
"""
