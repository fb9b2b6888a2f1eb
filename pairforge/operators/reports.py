"""Outcome reports: rows and tokens per status, so every file is accounted for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_report(rows: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """``(*by, status, n_docs, sum_tokens, max_tokens)`` over rows with status and n_tokens."""
    return rows.groupBy(*by, "status").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.sum("n_tokens").cast("bigint").alias("sum_tokens"),
        F.max("n_tokens").cast("int").alias("max_tokens"),
    )
