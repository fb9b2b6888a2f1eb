"""Compare the members of buckets, and join links into groups, without a hot task.

A bucket too large for one task is cut into chunks, and each pair of chunks is
compared on its own. Links leave a task as a spanning forest: at most one row
for each member, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairforge.llm.workers import prepare_workers
from pairforge.session import checkpoint_root

CHUNK = 4096
TILE = 1024

# Takes the payloads of two runs of members; returns which pairs are linked.
Linked = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _compare(ids: np.ndarray, payload: np.ndarray, weight: np.ndarray, chunk: np.ndarray, linked: Linked):
    """Forest edges (positions) and the linked weight of each member of one cell."""
    n = len(ids)
    root, found, near = np.arange(n), [], np.zeros(n, dtype=np.int64)
    crossing = chunk[0] != chunk[-1] or (chunk != chunk[0]).any()
    for a in range(0, n, TILE):
        for b in range(a, n, TILE):
            hit = linked(payload[a : a + TILE], payload[b : b + TILE])
            if crossing:
                hit &= chunk[a : a + TILE, None] != chunk[None, b : b + TILE]
            if a == b:
                hit = np.triu(hit, 1)
            near[a : a + TILE] += hit @ weight[b : b + TILE]
            near[b : b + TILE] += weight[a : a + TILE] @ hit
            for i in np.flatnonzero(hit.any(axis=1)):
                js = b + np.flatnonzero(hit[i])
                while len(js := js[root[js] != root[a + i]]):
                    found.append((a + i, js[0]))
                    root[root == root[js[0]]] = root[a + i]
    return found, near


def linked_members(rows: DataFrame, linked: Linked) -> DataFrame:
    """Compare all members of each bucket.

    ``rows`` has key (long), id (long), weight (long) and payload (binary, of
    one length within a bucket). Returns forest edges (id, other, null) and, for members with
    links, (id, null, weight of the members linked in this bucket). A member
    occurs once in a bucket.
    """
    prepare_workers(rows.sparkSession)
    sizes = rows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / CHUNK)
    cells = (
        rows.join(sizes, "key")
        .withColumn("chunk", F.pmod(F.xxhash64("id"), parts))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
        .select(
            "key",
            F.least("chunk", "other").alias("low"),
            F.greatest("chunk", "other").alias("high"),
            "chunk",
            "id",
            "weight",
            "payload",
        )
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            cell = np.stack([batch.column(i).to_numpy() for i in range(3)])
            starts = np.flatnonzero((cell[:, 1:] != cell[:, :-1]).any(axis=0)) + 1
            if held and [held[-1].column(i)[-1].as_py() for i in range(3)] != cell[:, 0].tolist():
                yield from finished(held)
                held = []
            if len(starts):
                yield from finished([*held, batch.slice(0, starts[-1])])
                held = [batch.slice(starts[-1])]
            else:
                held.append(batch)
        yield from finished(held)

    def finished(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Results of whole cells that lie one after the other."""
        if not held:
            return
        table = pa.Table.from_batches(held)
        key, low, high, chunk, ids, weight = (table.column(i).to_numpy() for i in range(6))
        payload = table.column(6).to_pylist()
        borders = np.flatnonzero((key[1:] != key[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])) + 1
        first, second, total = [], [], []
        for a, b in zip([0, *borders], [*borders, len(ids)], strict=True):
            if b - a < 2:
                continue
            members = np.frombuffer(b"".join(payload[a:b]), dtype=np.uint8).reshape(b - a, -1)
            forest, near = _compare(ids[a:b], members, weight[a:b], chunk[a:b], linked)
            if forest:
                one, two = np.array(forest).T
                at = np.flatnonzero(near)
                first += [*ids[a + one].tolist(), *ids[a + at].tolist()]
                second += [*ids[a + two].tolist(), *[None] * len(at)]
                total += [*[None] * len(one), *near[at].tolist()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(first, pa.int64()), pa.array(second, pa.int64()), pa.array(total, pa.int64())],
            names=["id", "other", "links"],
        )

    dealt = cells.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high", "id")
    return dealt.mapInArrow(compare, "id long, other long, links long")


def components(edges: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: (id, component_id).

    ``edges`` has id and other, in any direction, repeats allowed. Ids without
    edges have no row. Each round hangs neighbours on the smallest id near
    them, so the rounds grow with the logarithm of the longest chain. Minima
    are stored before they are joined, which lets Spark split the rows of a
    hub over tasks.
    """
    checkpoint_root(edges.sparkSession)
    stars = edges.where("id <> other").select(
        F.greatest("id", "other").alias("u"), F.least("id", "other").alias("v")
    )
    stars, before = stars.distinct().checkpoint(), None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.select(F.col("u").alias("id"), F.col("v").alias("component_id")).union(
                stars.select("v", "v").distinct()
            )
        before = state
        both = stars.union(stars.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m")).checkpoint()
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.distinct().checkpoint()
        least = large.groupBy("u").agg(F.min("v").alias("m")).checkpoint()
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = small.union(least).distinct().checkpoint()
