"""Token-id files: Simple-8b blocks in Parquet, in ascending document order.

A 64-bit word holds a 4-bit selector and 60 bits of payload: 60 ids of one bit,
30 of two, down to one id of 60 bits. An id above 60 bits takes an escape word
and a raw word. Ids come in blocks of 1024; a payload's header lists where each
block's words start, so blocks (and all words of one selector at once) decode
with array operations. Parquet only carries the payloads: its commit protocol
makes the write safe when executors are lost, on any store Spark can reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairforge.llm.vocab import library_encoder, slices, vocabulary_path
from pairforge.llm.workers import prepare_workers
from pairforge.session import scratch_dir

BLOCK = 1024
# Ids per word and bits per id, by selector; selector 14 is the escape.
PER_WORD = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1], dtype=np.int64)
BITS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 0], dtype=np.uint64)
ESCAPE = 14

FILE_SCHEMA = "part int, local_start long, n_ids long, doc_ids array<long>, lengths array<long>, payload binary"


def _selectors(values: np.ndarray) -> np.ndarray:
    """For each id, the fullest selector a word starting there can have."""
    wide = np.zeros((values.shape[0], values.shape[1] + 60), dtype=np.uint8)
    bits = wide[:, : values.shape[1]]
    if values.max(initial=0) < 1 << 24:  # exact as 32-bit floats
        bits[:] = np.frexp(values.astype(np.float32))[1]
    else:
        high = (values >> np.uint64(32)).astype(np.float64)
        low = (values & np.uint64(0xFFFFFFFF)).astype(np.float64)
        bits[:] = np.where(high > 0, 32 + np.frexp(high)[1], np.frexp(low)[1])
    best = np.where(bits <= 60, ESCAPE - 1, ESCAPE).astype(np.int8)
    n, top, width, most = 1, wide, values.shape[1], BITS.astype(np.uint8)
    for selector in range(ESCAPE - 2, -1, -1):
        want = int(PER_WORD[selector])
        while n < want:  # the largest of n ids in a row, grown to the wanted n
            step = min(n, want - n)
            top = np.maximum(top[:, : top.shape[1] - step], top[:, step:])
            n += step
        best -= top[:, :width] <= most[selector]  # a word that holds more ids fits only where fewer fit
    return best


def pack(ids: np.ndarray) -> bytes:
    """Non-negative integers below 2**64 to one payload."""
    count, blocks = len(ids), -(-len(ids) // BLOCK)
    values = np.zeros((blocks, BLOCK), dtype=np.uint64)
    values.reshape(-1)[:count] = ids
    best = _selectors(values)
    ends = np.minimum(BLOCK, count - BLOCK * np.arange(blocks))
    at, rows, steps = np.zeros(blocks, dtype=np.int64), np.arange(blocks), []
    while len(rows):  # every block takes its next word in the same step
        chosen = best[rows, at[rows]]
        steps.append((rows, at[rows], chosen))
        at[rows] += PER_WORD[chosen]
        rows = rows[at[rows] < ends[rows]]
    if steps:
        row, start, chosen = (np.concatenate(x) for x in zip(*steps, strict=True))
        order = np.argsort(row, kind="stable")
        row, start, chosen = row[order], start[order], chosen[order]
    else:
        row = start = chosen = np.zeros(0, dtype=np.int64)
    size = 1 + (chosen == ESCAPE)
    place = np.cumsum(size) - size
    words = np.zeros(int(size.sum()), dtype="<u8")
    padded = np.concatenate([values, np.zeros((blocks, 60), dtype=np.uint64)], axis=1)
    flat = padded.reshape(-1)
    for selector in np.unique(chosen):
        mine = chosen == selector
        if selector == ESCAPE:
            words[place[mine]] = np.uint64(ESCAPE << 60)
            words[place[mine] + 1] = values[row[mine], start[mine]]
            continue
        word = np.full(int(mine.sum()), int(selector) << 60, dtype=np.uint64)
        first = row[mine] * padded.shape[1] + start[mine]
        for k in range(int(PER_WORD[selector])):
            word |= flat[first + k] << (BITS[selector] * np.uint64(k))
        words[place[mine]] = word
    escapes = place[chosen == ESCAPE] + 1
    offsets = np.concatenate([[0], np.cumsum(np.bincount(row, weights=size, minlength=blocks))])
    header = np.concatenate([[count, len(escapes)], offsets[:blocks], escapes]).astype("<u8")
    return header.tobytes() + words.tobytes()


def unpack(payload: bytes) -> np.ndarray:
    """The integers of a payload."""
    data = np.frombuffer(payload, dtype="<u8")
    count, n_escapes = int(data[0]), int(data[1])
    blocks = -(-count // BLOCK)
    offsets = data[2 : 2 + blocks].astype(np.int64)
    escapes = data[2 + blocks : 2 + blocks + n_escapes].astype(np.int64)
    words = data[2 + blocks + n_escapes :]
    selector = (words >> np.uint64(60)).astype(np.int64)
    selector[escapes] = ESCAPE  # raw words have no selector
    held = PER_WORD[selector]
    selector[escapes], held[escapes] = -1, 0
    before = np.cumsum(held) - held
    block = np.repeat(np.arange(blocks), np.diff([*offsets, len(words)]))
    start = before - before[offsets][block] + BLOCK * block
    out = np.zeros(blocks * BLOCK + 60, dtype=np.uint64)
    stop = np.minimum(BLOCK * (block + 1), count)
    for kind in np.unique(selector[selector >= 0]):
        mine = np.flatnonzero(selector == kind)
        if kind == ESCAPE:
            out[start[mine]] = words[mine + 1]
            continue
        mask = np.uint64((1 << int(BITS[kind])) - 1)
        for k in range(int(PER_WORD[kind])):
            inside = mine[start[mine] + k < stop[mine]]
            out[start[inside] + k] = (words[inside] >> (BITS[kind] * np.uint64(k))) & mask
    return out[:count]


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int = 0) -> None:
    """Encode ``docs`` (doc_id, text) and write them under ``path``, sorted by doc_id.

    Every document's ids end with ``end_id``; a null or empty text holds only
    that. Documents with equal ids are all written. Other columns are ignored.
    """
    prepare_workers(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, done = TaskContext.get().partitionId(), 0
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), [x or "" for x in batch.column(1).to_pylist()]
            for a, b in slices(texts):
                found = [x + end for x in library_encoder(vocabulary).encode(texts[a:b])]
                lengths = [len(x) // 4 for x in found]
                yield pa.RecordBatch.from_pydict(
                    {
                        "part": pa.array([part], pa.int32()),
                        "local_start": [done],
                        "n_ids": [sum(lengths)],
                        "doc_ids": pa.array([ids[a:b]], pa.list_(pa.int64())),
                        "lengths": pa.array([lengths], pa.list_(pa.int64())),
                        "payload": pa.array([pack(np.frombuffer(b"".join(found), dtype="<u4"))], pa.binary()),
                    }
                )
                done += sum(lengths)

    rows = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    rows.mapInArrow(encode, FILE_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a folder of token files: doc_id, start, n_tokens, ids.

    ``start`` counts the ids of all earlier documents; ``ids`` are
    little-endian unsigned 32-bit integers.
    """
    prepare_workers(spark)
    rows = spark.read.schema(FILE_SCHEMA).parquet(path)
    # One row for each written part: its total decides where the next part starts.
    parts = rows.groupBy("part").agg(F.sum("n_ids").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {k: batch.column(k)[i].as_py() for k in ("first", "doc_ids", "lengths", "payload")}
                raw = unpack(row["payload"]).astype("<u4").tobytes()
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array(row["doc_ids"], pa.int64()),
                        "start": pa.array(starts + row["first"], pa.int64()),
                        "n_tokens": pa.array(row["lengths"], pa.int64()),
                        "ids": pa.array([raw[4 * a : 4 * b] for a, b in zip(starts, ends, strict=True)], pa.binary()),
                    }
                )

    # As few rows as tasks wrote, so the payloads stay where they are.
    blocks = rows.join(F.broadcast(bases), "part").select(
        (F.col("base") + F.col("local_start")).alias("first"), "doc_ids", "lengths", "payload"
    )
    return blocks.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def document_token_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the whole documents table as token files and list what they hold.

    Per document: where its ids start, how many there are, and a checksum for
    finding damaged files.
    """
    path = scratch_dir(spark, "token-files")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    write_token_files(docs, path, vocabulary_path("byte_bpe_50k.json"))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
