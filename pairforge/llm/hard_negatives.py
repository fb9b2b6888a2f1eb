"""Hard negatives: other-label vectors that score close to an anchor's own kind.

Every vector keeps its angles to a few reference directions. By the triangle
inequality they confine its angle to any other vector, and with the norms its
score, to an interval. Only where that interval meets the wanted window are
integer scores computed. Anchors and vectors meet in the cells of a grid, each
of which streams through one task with the best rows of its anchors so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairforge.llm.workers import prepare_workers
from pairforge.session import scratch_dir

REFERENCES = 16
ANCHORS_AT_ONCE = 8192  # in a cell; it bounds a task's memory
ANCHOR_BLOCK = 512
LEAST_ROWS = 4096  # in a cell; smaller ones aren't worth a task
# Scores stay exact in double precision, with room to break ties by place.
LARGEST_SCORE = 2**52
ANY = 2**62

STORED = "vec_id long, label long, vector array<long>, norm double, angles array<double>, near int"
WINDOWS = "array<struct<tag:bigint,low:bigint,high:bigint>>"
FOUND = "anchor_id long, tag long, id long, score long"


def matrix(lists: pa.ListArray, size: int) -> np.ndarray:
    """Lists as rows, shorter ones filled up with zeros."""
    lengths = lists.value_lengths().to_numpy()
    out, ends = np.zeros((len(lists), size)), np.cumsum(lengths)
    place = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - lengths, lengths)
    out[np.repeat(np.arange(len(lists)), lengths), place] = lists.flatten().to_numpy()
    return out


def score_bounds(angles: np.ndarray, norms: np.ndarray, tile_angles: np.ndarray, tile_norms: np.ndarray):
    """The least and the greatest score that each anchor can have with any vector of a tile."""
    low, high = tile_angles.min(axis=0), tile_angles.max(axis=0)
    nearest = np.maximum(np.maximum(low - angles, angles - high), 0).max(axis=1)
    farthest = np.minimum(np.minimum(angles + high, 2 * math.pi - angles - low), math.pi).min(axis=1)
    short, long = tile_norms.min() * norms, tile_norms.max() * norms
    most, least = np.cos(nearest), np.cos(farthest)
    slack = 1 + 1e-6 * long  # far above the rounding of angles, cosines and norms
    return np.minimum(least * short, least * long) - slack, np.maximum(most * short, most * long) + slack


class Search:
    """The best k vectors in each window of each anchor of one cell."""

    def __init__(self, anchors: pa.Table, size: int, same_label: bool, k: int):
        self.ids, self.labels = (anchors.column(x).to_numpy() for x in ("vec_id", "label"))
        self.vectors = matrix(anchors.column("vector").combine_chunks(), size)
        self.norms = anchors.column("norm").to_numpy()
        self.angles = matrix(anchors.column("angles").combine_chunks(), REFERENCES)
        windows = anchors.column("windows").combine_chunks()
        self.owner = np.repeat(np.arange(len(self.ids)), windows.value_lengths().to_numpy())
        self.tag, self.low, self.high = (windows.flatten().field(i).to_numpy().copy() for i in range(3))
        self.same_label = same_label
        self.scores = np.full((len(self.owner), k), -ANY)
        self.found = np.full((len(self.owner), k), ANY)

    def see(self, rows: pa.RecordBatch, size: int) -> None:
        """Compares the anchors with a tile of vectors."""
        order = np.argsort(rows.column("vec_id").to_numpy())
        ids, labels, norms = (rows.column(x).to_numpy()[order] for x in ("vec_id", "label", "norm"))
        vectors, angles = matrix(rows.column("vector"), size)[order], matrix(rows.column("angles"), REFERENCES)
        least, most = score_bounds(self.angles, self.norms, angles, norms)
        if self.same_label:
            fits = np.isin(self.labels, labels)
        else:
            fits = (labels.min() != labels.max()) | (self.labels != labels[0])
        open_windows = fits[self.owner] & (most[self.owner] >= self.low) & (least[self.owner] <= self.high)
        for start in range(0, len(self.ids), ANCHOR_BLOCK):
            a, b = np.searchsorted(self.owner, [start, start + ANCHOR_BLOCK])
            mine = a + np.flatnonzero(open_windows[a:b])
            if len(mine):
                self._score(mine, ids, labels, vectors)

    def _score(self, mine: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        anchors, row = np.unique(self.owner[mine], return_inverse=True)
        scores = (self.vectors[anchors] @ vectors.T).astype(np.int64)
        allowed = (self.labels[anchors, None] == labels) == self.same_label
        allowed &= self.ids[anchors, None] != ids
        scores[~allowed] = -ANY
        scores = scores[row]
        inside = (scores >= self.low[mine, None]) & (scores <= self.high[mine, None])
        some = np.flatnonzero(inside.any(axis=1))
        mine, k, n = mine[some], self.scores.shape[1], len(ids)
        # The place breaks ties, so the k greatest keys are one certain set.
        keys = np.where(inside[some], scores[some] * n + np.arange(n)[::-1], -ANY)
        if n > k:
            keys = np.partition(keys, n - k, axis=1)[:, n - k :]
        place = n - 1 - keys % n
        new = np.where(keys == -ANY, -ANY, keys // n), np.where(keys == -ANY, ANY, ids[place])
        scores = np.concatenate([self.scores[mine], new[0]], axis=1)
        found = np.concatenate([self.found[mine], new[1]], axis=1)
        best = np.lexsort((found, -scores), axis=1)[:, :k]
        self.scores[mine] = np.take_along_axis(scores, best, axis=1)
        self.found[mine] = np.take_along_axis(found, best, axis=1)
        self.low[mine] = np.maximum(self.low[mine], self.scores[mine, k - 1])

    def result(self) -> pa.RecordBatch:
        row, column = np.nonzero(self.scores > -ANY)
        columns = self.ids[self.owner[row]], self.tag[row], self.found[row, column], self.scores[row, column]
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["anchor_id", "tag", "id", "score"])


def best_in_windows(rows: DataFrame, anchors: DataFrame, size: int, same_label: bool, k: int) -> DataFrame:
    """(anchor_id, tag, id, score, rank): the first k rows in each window of each anchor.

    ``anchors`` has the columns of ``rows`` and windows (tag, low, high), of
    which each takes rows of the anchor's label or of all others.
    """
    n_rows, n_anchors = rows.count(), anchors.count()
    high = max(1, math.ceil(n_anchors / ANCHORS_AT_ONCE))
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    wide = max(1, min(math.ceil(2 * tasks / high), n_rows // LEAST_ROWS))

    def dealt(side: DataFrame, kind: int, own: int, other: int) -> DataFrame:
        """Each row in its own part of one side of the grid, copied along the other."""
        part, line = F.pmod(F.xxhash64("vec_id"), F.lit(own)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(other - 1)))
        side = side.select("*", F.lit(kind).alias("kind"), part.alias("part"), line.alias("line"))
        cell = F.col("part") * wide + F.col("line") if kind == 0 else F.col("line") * wide + F.col("part")
        return side.withColumn("cell", cell)

    rows = rows.withColumn("windows", F.lit(None).cast(WINDOWS))
    both = dealt(anchors, 0, high, wide).unionByName(dealt(rows, 1, wide, high))
    order = ["cell", "kind", "label", "near", F.element_at("angles", F.col("near") + 1)]
    both = both.repartition(high * wide, "cell").sortWithinPartitions(*order).drop("part", "line", "near")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, waiting, search = None, [], None
        for batch in batches:
            cells, kinds = (batch.column(x).to_numpy() for x in ("cell", "kind"))
            borders = np.flatnonzero((np.diff(cells) != 0) | (np.diff(kinds) != 0)) + 1
            for a, b in zip([0, *borders], [*borders, len(cells)], strict=True):
                if a == b:
                    continue
                if cells[a] != cell:
                    if search:
                        yield search.result()
                    cell, waiting, search = cells[a], [], None
                if kinds[a] == 0:
                    waiting.append(batch.slice(a, b - a))
                elif waiting:
                    search = search or Search(pa.Table.from_batches(waiting), size, same_label, k)
                    search.see(batch.slice(a, b - a), size)
        if search:
            yield search.result()

    found = both.mapInArrow(run, FOUND)
    order = Window.partitionBy("anchor_id", "tag").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def with_angles(vectors: DataFrame, scale: int) -> DataFrame:
    """The usable rows as stored integer vectors with norms and angles to the reference directions.

    The directions are the vectors of the few rows whose ids hash lowest.
    """
    spark = vectors.sparkSession
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where(F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~odd)
    one = F.min(F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"))).alias("one")
    rows = usable.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(one).select("vec_id", "one.*")
    plain = scratch_dir(spark, "integer-vectors")
    rows.write.parquet(plain)
    rows = spark.read.parquet(plain)
    chosen = [x["vector"] for x in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(REFERENCES).collect()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            size = max([len(x) for x in chosen] + [lists.value_lengths().to_numpy().max(initial=0)])
            mine = matrix(lists, size)
            lines = np.zeros((REFERENCES, size))
            for i, x in enumerate(chosen):
                lines[i, : len(x)] = x
            norms, lengths = np.linalg.norm(mine, axis=1), np.linalg.norm(lines, axis=1)
            if norms.max(initial=0) ** 2 >= LARGEST_SCORE:
                raise OverflowError("vectors are too long for exact integer scores")
            cosines = (mine @ lines.T) / np.maximum(norms[:, None] * lengths, 1)
            angles = np.arccos(np.clip(cosines, -1, 1))
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns,
                    pa.array(norms),
                    pa.array(list(angles), pa.list_(pa.float64())),
                    pa.array(angles.argmin(axis=1).astype(np.int32)),
                ],
                names=["vec_id", "label", "vector", "norm", "angles", "near"],
            )

    path = scratch_dir(spark, "vector-angles")
    rows.mapInArrow(run, STORED).write.parquet(path)
    return spark.read.schema(STORED).parquet(path)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
    scale: int = 256,
) -> DataFrame:
    """Hard negatives of each anchor among ``vectors`` (vec_id, embedding, label).

    A component x counts as floor(scale * x), and a row's score is its inner
    product with the anchor; smaller ids win ties. An anchor's positives are its
    best other rows of the same label. For each of them the result has the best
    rows of other labels whose score lies between ``low`` and ``high`` percent
    of the positive's: (anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score).

    Rows without a label, and vectors that are null or hold null or non-finite
    components, take no part. Shorter vectors count as filled up with zeros. Of
    rows with one vec_id the smallest (label, then vector) counts. ``is_anchor``
    is a condition on vec_id; other columns are ignored.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    rows = with_angles(vectors.select("vec_id", "embedding", "label"), scale)
    size = rows.agg(F.max(F.size("vector"))).first()[0] or 0

    everything = F.array(F.struct(F.lit(-1).alias("tag"), F.lit(1 - ANY).alias("low"), F.lit(ANY).alias("high")))
    anchors = rows.where(is_anchor)
    found = best_in_windows(rows, anchors.withColumn("windows", everything.cast(WINDOWS)), size, True, positives)
    path = scratch_dir(spark, "positives")
    found.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).write.parquet(path)
    best = spark.read.parquet(path)

    # Whole numbers from the low share rounded up to the high share rounded down.
    least = F.expr(f"-((-{low} * positive_score - pmod(-{low} * positive_score, 100L)) div 100)")
    most = F.expr(f"({high} * positive_score - pmod({high} * positive_score, 100L)) div 100")
    window = F.struct(F.col("positive_id").alias("tag"), least.alias("low"), most.alias("high"))
    windows = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(window).alias("windows"))
    found = best_in_windows(rows, anchors.join(windows, "vec_id"), size, False, negatives)
    found = found.withColumnsRenamed({"tag": "positive_id", "id": "negative_id", "score": "negative_score"})
    return found.join(best, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
