"""Corpus profiles: token-length distribution, gate sweeps, duplicates and landing delays.

Every profile is one aggregation pass with map-side combining; percentiles
and distinct counts use mergeable sketches, so a committee holding a large
share of the corpus costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairforge.operators.calls import seconds_between

GATE_LIMITS = (500, 1000, 2000, 4000, 8000)
MAX_INPUT_LENGTH = 2000


def token_length_histogram(counted: DataFrame, width: int = 250) -> DataFrame:
    """``(bin_start, n_docs, share)`` over rows with ``n_tokens``; shares sum to 1."""
    bins = counted.groupBy((F.floor(F.col("n_tokens") / width) * width).cast("int").alias("bin_start")).agg(
        F.count(F.lit(1)).alias("n_docs")
    )
    # One row per bin: a small table, so a global window over it is cheap.
    total = F.sum("n_docs").over(Window.partitionBy())
    return bins.select("bin_start", "n_docs", (F.col("n_docs") / total).alias("share"))


def token_length_quantiles(counted: DataFrame, by: str = "committee", accuracy: int = 10000) -> DataFrame:
    """Per group: exact count and approximate p50/p90/p99 of ``n_tokens``."""
    q = F.percentile_approx("n_tokens", [0.5, 0.9, 0.99], accuracy)
    return counted.groupBy(by).agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        by,
        "n",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def gate_sweep(counted: DataFrame, limits: tuple[int, ...] = GATE_LIMITS) -> DataFrame:
    """Per candidate limit: documents kept and dropped, and tokens kept; one pass."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for lim in limits:
        kept = F.col("n_tokens") <= F.lit(lim)
        aggs += [F.count_if(kept).alias(f"_k{lim}"), F.sum(F.when(kept, F.col("n_tokens"))).alias(f"_t{lim}")]
    wide = counted.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(lim).alias("max_input_length"),
                F.col(f"_k{lim}").alias("n_kept"),
                (F.col("_n") - F.col(f"_k{lim}")).alias("n_dropped"),
                F.coalesce(F.col(f"_t{lim}"), F.lit(0)).cast("bigint").alias("kept_tokens"),
            )
            for lim in limits
        ]
    )
    return wide.select(F.inline(rows))


def committee_token_profile(counted: DataFrame, by: str = "committee", limit: int = MAX_INPUT_LENGTH) -> DataFrame:
    """Per group: documents, total and largest token count, and documents over the gate."""
    return counted.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.sum("n_tokens").cast("bigint").alias("total_tokens"),
        F.max("n_tokens").cast("int").alias("max_tokens"),
        F.count_if(F.col("n_tokens") > F.lit(limit)).alias("n_too_long"),
    )


def document_hash(col: str = "document"):
    """Lowercase hex SHA-256 of the UTF-8 text."""
    return F.sha2(F.col(col), 256)


def duplicate_documents(docs: DataFrame) -> DataFrame:
    """Texts held by two or more files: ``(doc_hash, n_files, first_path)``.

    Grouping by the hash instead of the text keeps the shuffle small; the
    partial aggregate collapses a much-copied text before it is shuffled.
    """
    return (
        docs.groupBy(document_hash().alias("doc_hash"))
        .agg(F.count(F.lit(1)).alias("n_files"), F.min("doc_id").alias("first_path"))
        .where(F.col("n_files") >= 2)
    )


def distinct_documents_approx(docs: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """``(n_docs, approx_distinct)`` from an HLL sketch of the text hashes, capped at n_docs.

    The DataSketches HLL sketch with ``lg_config_k = 16`` has a relative
    standard error near 0.4%, so the estimate stays well within 2%. Its
    buffer is one compact binary sketch, merged across tasks, and sketches
    can be stored and merged again later.
    """
    agg = docs.agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.hll_sketch_estimate(F.hll_sketch_agg(document_hash(), lg_config_k)).alias("_d"),
    )
    return agg.select("n_docs", F.least(F.col("_d"), F.col("n_docs")).alias("approx_distinct"))


def landing_delay_report(files: DataFrame, late_after_s: float = 86400.0) -> DataFrame:
    """Per committee folder: files, late files, the largest delay and early files."""
    folder = F.when(F.col("path").rlike("raw/[^/]*/"), F.regexp_extract("path", "raw/([^/]*)/", 1))
    delay = seconds_between(F.col("modified_at"), F.col("landed_at"))
    rows = files.select(folder.alias("folder"), delay.alias("_d"))
    return rows.groupBy("folder").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(F.col("_d") > F.lit(late_after_s)).alias("n_late"),
        F.max("_d").alias("max_delay_s"),
        F.count_if(F.col("_d") < 0).alias("n_early"),
    )


# SQL statement of landing_delay_report, for checking against DuckDB over the
# raw report_files table.
LANDING_DELAY_BY_FOLDER_SQL = """
SELECT CASE WHEN regexp_matches(path, 'raw/[^/]*/') THEN regexp_extract(path, 'raw/([^/]*)/', 1) END AS folder,
       count(*) AS n_files,
       count(*) FILTER (WHERE (epoch_us(landed_at) - epoch_us(modified_at)) / 1e6 > 86400) AS n_late,
       max((epoch_us(landed_at) - epoch_us(modified_at)) / 1e6) AS max_delay_s,
       count(*) FILTER (WHERE landed_at < modified_at) AS n_early
FROM report_files GROUP BY 1
"""
