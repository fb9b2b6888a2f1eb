"""Corpus files: one JSON object per file, one key (the document) used.

A corpus is a DataFrame of ``(path, body)``: a table of file contents, or the
files themselves read with :func:`read_json_files`. Every file yields exactly
one row with a status, so nothing is lost silently; strict validation turns
any bad file into a job failure that names it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairforge.functions.once import with_computed
from pairforge.functions.json_fields import large_body, status_sql, string_value_sql, wrapped_body
from pairforge.session import ensure_json_semantics


def read_json_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Read files matching a glob as ``(path, body, size_bytes, modified_at)``.

    Each non-empty file is one row, decoded as UTF-8. Spark's file sources
    skip zero-byte files and names starting with '_' or '.', so those get no
    row here; a table of file contents (path, body) keeps them, and an empty
    body is a 'parse_error'. A glob with no match raises.
    """
    return spark.read.format("binaryFile").load(pattern).select(
        F.col("path"),
        F.decode(F.col("content"), "UTF-8").alias("body"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )


def scan_json_field(
    files: DataFrame, key: str, keep: tuple[str, ...] = (), string_keys: tuple[str, ...] = ()
) -> DataFrame:
    """``(doc_id, document, status, *keep, *string_keys)``: one row per file, doc_id = path.

    status is 'parse_error' when the body is not exactly one JSON value,
    'missing_key' when it is not an object holding ``key``, 'bad_type' when
    the value is not a string, else 'ok'. document is the decoded string,
    untouched, and null unless 'ok'. Each of ``string_keys`` becomes a column
    holding that top-level value when it is a string, else null. The body is
    parsed once per file.
    """
    ensure_json_semantics(files.sparkSession)
    # The parse is the costly step: computed once, so that later filters
    # (such as status = 'ok') never copy it. The rest is variant navigation.
    parsed = with_computed(files, _wrapped=wrapped_body(F.col("body")))
    parsed = with_computed(parsed, _large=large_body(F.col("body"), F.col("_wrapped"), key))
    parsed = parsed.withColumn("status", F.coalesce("_large.status", F.expr(status_sql("_wrapped", key))))
    extras = [F.expr(string_value_sql("_wrapped", k)).alias(k) for k in string_keys]
    # A string key of a body that is not exactly one value is not trusted.
    extras = [F.when(F.col("status") != "parse_error", c).alias(k) for c, k in zip(extras, string_keys, strict=True)]
    return parsed.select(
        F.col("path").alias("doc_id"),
        F.expr(f"CASE WHEN status = 'ok' THEN coalesce(_large.value, {string_value_sql('_wrapped', key)}) END").alias(
            "document"
        ),
        "status",
        *keep,
        *extras,
    )


def scan_corpus(files: DataFrame, keep: tuple[str, ...] = (), string_keys: tuple[str, ...] = ()) -> DataFrame:
    """Corpus files: the document is the top-level 'paragraph' string."""
    return scan_json_field(files, "paragraph", keep, string_keys)


def scan_requests(files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Inference request files: the document is the top-level 'document' string."""
    return scan_json_field(files, "document", keep)


class CorpusError(ValueError):
    """The corpus is empty or holds a file that is not valid."""


def validate_corpus(files: DataFrame, mode: str = "strict", key: str = "paragraph") -> DataFrame:
    """Files per status with bytes and the smallest path as an example.

    Returns ``(status, n_files, n_bytes, example_path)``. An empty corpus is
    an error. In ``strict`` mode (the default) any file whose status is not
    'ok' fails the job with a message naming it; ``report`` mode only returns
    the rows. The report has at most four rows, so it is checked and returned
    from the driver, and the corpus is parsed once.
    """
    if mode not in ("strict", "report"):
        raise ValueError(f"mode must be 'strict' or 'report', not {mode!r}")
    scanned = scan_json_field(files, key, keep=("size_bytes",))
    report = scanned.groupBy("status").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("size_bytes").cast("bigint").alias("n_bytes"),
        F.min("doc_id").alias("example_path"),
    )
    rows = report.collect()
    if not rows:
        raise CorpusError("the corpus holds no file")
    if mode == "strict":
        bad = sorted((r for r in rows if r["status"] != "ok"), key=lambda r: r["example_path"])
        if bad:
            raise CorpusError(f"corpus file {bad[0]['example_path']} has status {bad[0]['status']}")
    return files.sparkSession.createDataFrame(rows, report.schema)
