"""Pack documents into training sequences of a fixed token capacity.

Vector best-fit: a sequence has three capacities (tokens, documents, attention
cost, the sum of squared lengths). Pieces go longest first, each into the open
sequence where it fits on all three and leaves the smallest weighted norm of
what remains.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairforge.llm.vocab import library_encoder, slices, vocabulary_path
from pairforge.llm.workers import prepare_workers


@dataclass(frozen=True)
class Capacity:
    """What one sequence can hold, and how much each residual weighs."""

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048**2
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)


# Documents whose pieces one task packs together. A task leaves at most a few
# sequences unfilled, so larger groups only save a fraction of a percent.
GROUP_DOCUMENTS = 12_000


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; no piece exceeds the capacity."""
    limits = np.array([capacity.tokens, capacity.documents, capacity.attention], dtype=np.float64)
    weights = np.array(capacity.weights) / limits**2
    room = np.zeros((3, len(lengths)))
    number = np.zeros(len(lengths), dtype=np.int64)
    bins, offsets = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    order = np.argsort(-lengths, kind="stable")
    smallest = int(lengths.min()) if len(lengths) else 0
    live = made = 0
    for step, i in enumerate(order):
        size = int(lengths[i])
        need = np.array([size, 1, size * size], dtype=np.float64)
        left = room[:, :live] - need[:, None]
        norm = weights @ (left * left)
        norm[(left < 0).any(axis=0)] = np.inf
        at = int(norm.argmin()) if live else -1
        if at < 0 or norm[at] == np.inf:
            at, live, made = live, live + 1, made + 1
            room[:, at], number[at] = limits, made - 1
        bins[i], offsets[i] = number[at], capacity.tokens - int(room[0, at])
        room[:, at] -= need
        if room[0, at] < smallest:  # full: the last open sequence takes its place
            live -= 1
            room[:, at], number[at] = room[:, live], number[live]
        elif step % 4096 == 4095:
            keep = np.flatnonzero((room[:, :live] >= [[smallest], [1], [smallest**2]]).all(axis=0))
            room[:, : len(keep)], number[: len(keep)] = room[:, keep], number[keep]
            live = len(keep)
    return bins, offsets


def token_pieces(docs: DataFrame, vocabulary: str, longest: int = 2048, end_id: int = 0) -> DataFrame:
    """Documents as pieces of at most ``longest`` tokens: doc_id, piece, start, length, ids.

    Every document's ids end with ``end_id``; a null or empty text holds only
    that. Only longer documents are cut, into full pieces and a rest.
    """
    prepare_workers(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), [x or "" for x in batch.column(1).to_pylist()]
            for a, b in slices(texts):
                found = [x + end for x in library_encoder(vocabulary).encode(texts[a:b])]
                rows = [
                    (doc, at // (4 * longest), at // 4, raw[at : at + 4 * longest])
                    for doc, raw in zip(ids[a:b], found, strict=True)
                    for at in range(0, len(raw), 4 * longest)
                ]
                doc, piece, start, raw = zip(*rows, strict=True)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array(doc, pa.int64()),
                        "piece": pa.array(piece, pa.int32()),
                        "start": pa.array(start, pa.int64()),
                        "length": pa.array([len(x) // 4 for x in raw], pa.int64()),
                        "ids": pa.array(raw, pa.binary()),
                    }
                )

    return docs.select("doc_id", "text").mapInArrow(
        encode, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(pieces: DataFrame, groups: int, capacity: Capacity | None = None) -> DataFrame:
    """Add sequence_id and offset to pieces that have a ``length``.

    Pieces are dealt to ``groups`` tasks by a hash of the row, so a retried
    task packs the same rows the same way. A sequence is filled without gaps.
    """
    prepare_workers(pieces.sparkSession)
    capacity = capacity or Capacity()

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(frames), ignore_index=True) if frames else None
        if rows is None or rows.empty:
            return
        rows = rows.sort_values(["doc_id", "piece"], ignore_index=True)
        bins, offsets = best_fit(rows["length"].to_numpy(), capacity)
        rows["sequence_id"] = bins + (TaskContext.get().partitionId() << 32)
        rows["offset"] = offsets
        yield rows

    schema = ", ".join(f"`{k}` {v}" for k, v in pieces.dtypes) + ", sequence_id long, offset long"
    return pieces.repartition(groups, "doc_id", "piece").mapInPandas(place, schema)


def packed_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Every piece of ``docs`` with its place in a training sequence and a checksum of its ids."""
    pieces = token_pieces(docs, vocabulary_path("word_bpe_49k.json"))
    narrow = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    groups = -(-docs.count() // GROUP_DOCUMENTS) or 1
    return pack_pieces(narrow, groups)


def document_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack the whole documents table into sequences of 2048 tokens."""
    return packed_documents(spark, spark.read.parquet(f"{base_dir}/documents.parquet"))
