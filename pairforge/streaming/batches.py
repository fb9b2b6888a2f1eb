"""Idempotent micro-batch folders and reading them back as one table."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def batch_folder(root: str, batch_id: int) -> str:
    """Folder of one micro-batch; a replayed batch writes to the same folder."""
    return f"{root}/batch={batch_id}"


def read_batches(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """All micro-batch folders under ``root`` as one table (``batch`` column included)."""
    reader = spark.read.option("basePath", root)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.parquet(f"{root}/batch=*")
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], schema)
