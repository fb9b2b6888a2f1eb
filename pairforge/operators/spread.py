"""Look up per-key totals for rows of which very many may share one key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 16


def join_totals(rows: DataFrame, totals: DataFrame, key: str, spread_by: str, how: str = "left") -> DataFrame:
    """Join ``totals`` (one row per ``key``) to ``rows``.

    Every total is copied to 16 parts and each row asks one of them, chosen by
    a hash of ``spread_by``, so the rows of a common key don't meet in one task.
    """
    copies = totals.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    part = F.pmod(F.xxhash64(spread_by), F.lit(PARTS)).cast("int")
    return rows.withColumn("_part", part).join(copies, [key, "_part"], how).drop("_part")
