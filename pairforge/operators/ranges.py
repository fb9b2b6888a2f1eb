"""Running values and ranks over rows in order, when one key holds most of the rows.

A window over a key puts all its rows into one task. Here the rows are dealt by
ranges of the whole order and stored in chunks that follow each other. What a
row needs from earlier chunks is one number for each, so only those numbers
pass through a window of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairforge.session import scratch_dir


def stored_in_order(rows: DataFrame, *order: Column | str) -> DataFrame:
    """``rows`` with ``chunk``: all rows of a chunk come before all of the next in ``order``.

    The chunks are written once, since Spark draws new borders each time it
    deals rows by range.
    """
    path = scratch_dir(rows.sparkSession, "ranges")
    rows.repartitionByRange(*order).withColumn("chunk", F.spark_partition_id()).write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema.add("chunk", "integer")).parquet(path)


def with_rank(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Add ``rank``, counted from 1 over all rows in ``order``."""
    stored = stored_in_order(rows, *order)
    earlier = Window.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    counts = stored.groupBy("chunk").agg(F.count(F.lit(1)).alias("n")).select("chunk", before)
    mine = F.row_number().over(Window.partitionBy("chunk").orderBy(*order))
    return stored.withColumn("rank", mine).join(counts, "chunk").withColumn("rank", F.col("rank") + F.col("before")).drop(
        "chunk", "before"
    )


def with_earlier_minimum(rows: DataFrame, key: str, value: Column, *order: Column | str) -> DataFrame:
    """Add ``earlier``, the least value of the key's earlier rows, and ``least``, that of all its rows.

    Minima of chunks come first, then the minima of all chunks before each one,
    then each row's own within its chunk. Null values are ignored.
    """
    stored = stored_in_order(rows, key, *order)
    chunks = stored.groupBy(key, "chunk").agg(F.min(value).alias("chunk_least"))
    by_chunk = Window.partitionBy(key).orderBy("chunk")
    chunks = chunks.select(
        F.col(key).alias("chunk_key"),
        "chunk",
        F.min("chunk_least").over(by_chunk.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.min("chunk_least").over(Window.partitionBy(key)).alias("least"),
    )
    mine = Window.partitionBy(key, "chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    stored = stored.withColumn("earlier", F.min(value).over(mine)).withColumnRenamed("chunk", "own_chunk")
    same = F.col(key).eqNullSafe(F.col("chunk_key")) & (F.col("own_chunk") == F.col("chunk"))
    return stored.join(chunks, same).withColumn("earlier", F.least("earlier", "before")).drop(
        "chunk_key", "chunk", "own_chunk", "before"
    )
