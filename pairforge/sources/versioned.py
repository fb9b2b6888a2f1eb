"""Tables replaced in one commit: numbered version folders and a commit log.

Each write goes to a new folder ``<root>/v<number>``; only after it has
finished is a row appended to ``<root>/_commits``. Readers take the highest
committed version, so they see the old table or the new one, never a half
written folder, and a failed write leaves nothing visible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def is_finished(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path`` completely."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def _commits(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{root}/_commits")
    except AnalysisException:
        return None


def current_version(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """(version, folder) of the latest commit, or None before the first."""
    commits = _commits(spark, root)
    if commits is None:
        return None
    row = commits.orderBy(F.col("version").desc()).select("version", "path").first()
    return (row["version"], row["path"]) if row else None


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The latest committed table, or None before the first commit."""
    cur = current_version(spark, root)
    return spark.read.parquet(cur[1]) if cur else None


def commit(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version under ``root`` and commit it; return its folder."""
    spark = df.sparkSession
    cur = current_version(spark, root)
    version = (cur[0] if cur else 0) + 1
    path = f"{root}/v{version:06d}"
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    spark.createDataFrame([(version, path, stamp)], "version BIGINT, path STRING, committed_at TIMESTAMP").write.mode(
        "append"
    ).parquet(f"{root}/_commits")
    return path
