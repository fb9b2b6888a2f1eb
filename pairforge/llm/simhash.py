"""Near-duplicate texts by SimHash, with anchor points instead of pairs.

Fingerprints within 3 bits differ by at most one bit in their upper or their
lower half. The anchors of a half are the words of a covering code: the
Hamming code of 31 bits, whose words lie within one bit of everything, times
the free last bit. A fingerprint visits every anchor within covering radius
plus threshold, two bits, so such a pair meets at the nearest anchor of either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairforge.llm.links import components, linked_members
from pairforge.llm.workers import prepare_workers
from pairforge.session import scratch_dir

# Bits 1 to 31 whose position has a given binary digit: the code's parity checks.
CHECKS = [sum(1 << (p - 1) for p in range(1, 32) if p >> digit & 1) for digit in range(5)]


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """64-bit SimHash over the text's word shingles, repeats included.

    A-Z count as a-z; words are cut at ASCII white space. A text with fewer
    words is one shingle; one without words has fingerprint zero.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[:-1].tolist()]
    n = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:n], (ends[min(shingle_words, len(words)) - 1 :] - 1).tolist(), strict=True)
    hashes = np.array([digest(joined[a:b], 42) for a, b in spans], dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, n, 65536):
        bits = np.unpackbits(hashes[at : at + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint long) of each text of ``docs``; null counts as empty."""
    prepare_workers(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(x or "", shingle_words) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(found, dtype=np.uint64).view(np.int64))],
                names=["doc_id", "fingerprint"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint long")


def anchors(half: Column) -> Column:
    """All anchors within two bits of a 32-bit half (as long)."""
    odd = [F.bit_count(half.bitwiseAND(F.lit(mask))).bitwiseAND(F.lit(1)) * (1 << i) for i, mask in enumerate(CHECKS)]
    wrong = sum(odd[1:], odd[0]).cast("int")  # position of the bit that a code word lacks, or 0

    def flipped(x: Column, position: Column) -> Column:
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), position - 1)
        return x.bitwiseXOR(F.when(position > 0, bit).otherwise(0))

    nearest = flipped(half, wrong)
    pairs = F.filter(F.sequence(F.lit(1), F.lit(31)), lambda i: (wrong > 0) & (i < i.bitwiseXOR(wrong)))
    two_away = F.transform(pairs, lambda i: flipped(flipped(half, i), i.bitwiseXOR(wrong)))
    return F.concat(F.array(nearest, nearest.bitwiseXOR(F.lit(1 << 31))), two_away)


def within(bits: int):
    """Whether fingerprints differ in at most ``bits`` bits, for all pairs of two runs."""

    def linked(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        x, y = (np.ascontiguousarray(v).view("<u8")[:, 0] for v in (a, b))
        return np.bitwise_count(x[:, None] ^ y[None, :]) <= bits

    return linked


def near_copies(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint long, component_id): groups of texts linked at 3 or fewer bits.

    component_id is the smallest doc_id that can be reached. Equal fingerprints
    are collapsed before anything is compared. Empty texts share fingerprint
    zero and link like any other. Repeated rows each give a row; other columns
    are ignored.
    """
    spark = docs.sparkSession
    path = scratch_dir(spark, "fingerprints")
    fingerprints(docs, shingle_words).write.parquet(path)
    prints = spark.read.schema("doc_id long, fingerprint long").parquet(path)
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    distinct = distinct.select("id", "fingerprint").checkpoint()
    low = F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF))
    high = F.shiftrightunsigned("fingerprint", 32)
    # Bit 32 of a key tells the halves apart.
    keys = F.concat(anchors(low), F.transform(anchors(high), lambda x: x.bitwiseOR(F.lit(1 << 32))))
    rows = distinct.select(
        F.explode(keys).alias("key"),
        "id",
        F.lit(1).cast("long").alias("weight"),
        F.unhex(F.lpad(F.hex("fingerprint"), 16, "0")).alias("payload"),
    )
    found = linked_members(rows, within(3)).where("other is not null")
    groups = components(found)
    named = distinct.join(groups, "id", "left").select(
        "fingerprint", F.coalesce("component_id", "id").alias("component_id")
    )
    return prints.join(named.checkpoint(), "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-copy groups of the whole documents table, with readable fingerprints."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return near_copies(docs).select("doc_id", digits.alias("fingerprint"), "component_id")
