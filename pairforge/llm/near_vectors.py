"""Near-duplicate embeddings by p-stable hashing.

On unit vectors a cosine is a Euclidean distance. Random Gaussian projections,
cut into intervals, put close vectors into the same bucket of at least one of
several tables; members of a bucket are then compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairforge.llm.links import components, linked_members
from pairforge.llm.workers import prepare_workers
from pairforge.session import scratch_dir

WIDTH = 2.0
RECALL = 0.999


def same_interval(distance: float, width: float = WIDTH) -> float:
    """Probability that one projection puts two points at this distance into one interval."""
    r = width / distance
    inside = math.erf(r / math.sqrt(2))
    return inside - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-(r * r) / 2))


@dataclass(frozen=True)
class Tables:
    """Hash tables for unit vectors: ``count`` tables of ``cuts`` projections."""

    count: int
    cuts: int
    seed: int = 11

    @classmethod
    def planned(cls, rows: int, cosine: float, recall: float = RECALL) -> Tables:
        """Few strangers in a bucket at this many rows, and the recall for pairs right at the threshold."""
        cuts = max(2, math.ceil(math.log(max(rows / 64, 2)) / -math.log(same_interval(math.sqrt(2)))))
        found = same_interval(math.sqrt(2 - 2 * cosine)) ** cuts
        return cls(max(1, math.ceil(math.log(1 - recall) / math.log(1 - found))), cuts)

    def codes(self, unit: np.ndarray) -> np.ndarray:
        """32-bit bucket number of each row in each table."""
        draw = np.random.default_rng([self.seed, unit.shape[1]])
        lines = draw.normal(size=(unit.shape[1], self.count * self.cuts))
        shifts = draw.uniform(0, WIDTH, self.count * self.cuts)
        mix = draw.integers(1, 2**63, size=self.cuts, dtype=np.uint64) | np.uint64(1)
        cells = np.floor((unit @ lines + shifts) / WIDTH).astype(np.int64).view(np.uint64)
        mixed = (cells.reshape(len(unit), self.count, self.cuts) * mix).sum(axis=2, dtype=np.uint64)
        return (mixed >> np.uint64(32)).astype("<u4")


def alike(cosine: float, tables: int, kind: str):
    """Whether members of a bucket have the cosine, counted in the first table where they meet."""
    start = 16 + 4 * tables

    def parts(run: np.ndarray):
        head = np.ascontiguousarray(run[:, :16]).view("<i8")
        codes = np.ascontiguousarray(run[:, 16:start]).view("<u4")
        vectors = np.ascontiguousarray(run[:, start:]).view(kind).astype(np.float64)
        return head, codes, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    def linked(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        (head_a, codes_a, x), (head_b, codes_b, y) = parts(a), parts(b)
        hit = (x @ y.T >= cosine) & (head_a[:, None] == head_b[None]).all(axis=2)
        for earlier in range(int(head_a[0, 1])):
            if not hit.any():
                break
            hit &= codes_a[:, earlier, None] != codes_b[None, :, earlier]
        return hit

    return linked


def near_duplicates(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of (vec_id, embedding, label).

    Vectors link if their labels are equal and their cosine reaches the
    threshold. A null label, and a vector that is null, zero or has null or
    non-finite components, links with nothing. Equal vectors are collapsed
    before they are compared and still count one by one. ``kept`` marks the
    smallest vec_id of each group. vec_id is unique; other columns are ignored.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    rows = vectors.select("vec_id", "embedding", "label")
    kind = "<f4" if "float" in dict(rows.dtypes)["embedding"] else "<f8"
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("label").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0)
    classes = rows.where(usable).groupBy("label", "embedding")
    classes = classes.agg(F.min("vec_id").alias("id"), F.count("*").alias("weight"))
    path = scratch_dir(spark, "vector-classes")
    classes.write.parquet(path)
    classes = spark.read.parquet(path)
    tables = Tables.planned(classes.count(), cosine)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, weight = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            labels, lists = batch.column(2).to_numpy(), batch.column(3)
            sizes = lists.value_lengths().to_numpy()
            for size in np.unique(sizes):
                for mine in np.array_split(at := np.flatnonzero(sizes == size), -(-len(at) // 512)):
                    raw = lists.take(pa.array(mine)).flatten().to_numpy().reshape(len(mine), size).astype(kind)
                    unit = raw / np.linalg.norm(raw.astype(np.float64), axis=1, keepdims=True)
                    codes = tables.codes(unit)
                    for table in range(tables.count):
                        head = np.stack([labels[mine], np.full(len(mine), table)], axis=1).astype("<i8")
                        payload = np.concatenate([x.view(np.uint8) for x in (head, codes, raw)], axis=1)
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(codes[:, table].astype(np.int64)),
                                pa.array(np.full(len(mine), table, dtype=np.int32)),
                                pa.array(labels[mine], pa.int64()),
                                pa.array(np.full(len(mine), size, dtype=np.int32)),
                                pa.array(ids[mine]),
                                pa.array(weight[mine]),
                                pa.array([x.tobytes() for x in payload], pa.binary()),
                            ],
                            names=["code", "tab", "label", "size", "id", "weight", "payload"],
                        )

    plain = classes.select("id", "weight", F.col("label").cast("long").alias("label"), "embedding")
    dealt = plain.mapInArrow(
        deal, "code long, tab int, label long, size int, id long, weight long, payload binary"
    ).select(F.xxhash64("code", "tab", "label", "size").alias("key"), "id", "weight", "payload")
    path = scratch_dir(spark, "vector-links")
    linked_members(dealt, alike(cosine, tables.count, kind)).write.parquet(path)
    found = spark.read.schema("id long, other long, links long").parquet(path)
    counts = found.where("links is not null").groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(found.where("other is not null"))
    known = classes.join(counts, "id", "left").join(groups, "id", "left").select(
        "label",
        "embedding",
        (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.join(known, ["label", "embedding"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )


def embedding_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole embeddings table."""
    return near_duplicates(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
