"""Quality classifier over document statistics.

Random Fourier features turn a ridge regression into one with a Gaussian
kernel. Each partition sums its part of the normal equations, so training uses
every labelled row and the driver solves one small system. Isotonic regression
on labelled rows that were left out turns the ridge scores into probabilities.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairforge.llm.calibrate import Calibration, fit_calibration
from pairforge.llm.workers import prepare_workers
from pairforge.session import scratch_dir

FEATURES = 256
RIDGE = 1e-3
KEEP_FROM = 0.3
# Kinds of bytes whose shares are statistics: upper case, lower case and
# non-ASCII letters, digits, spaces, line ends, marks of normal prose.
KINDS = [
    bytes(range(65, 91)),
    bytes([*range(97, 123), *range(128, 256)]),
    bytes(range(48, 58)),
    b" \t",
    b"\r\n",
    b".,;:?!'\"-()",
]
N_STATISTICS = 8 + len(KINDS)


def statistics(text: str) -> list[float]:
    """What the classifier knows of a text: sizes, repetition and kinds of characters."""
    raw = text.encode("utf-8", "surrogatepass")
    words, lines = text.split(), text.split("\n")
    n, n_words = max(1, len(raw)), max(1, len(words))
    counts = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256)
    return [
        np.log1p(len(raw)),
        np.log1p(len(words)),
        min(50.0, (len(raw) - counts[32]) / n_words),
        len(set(words)) / n_words,
        sum(a == b for a, b in zip(words, words[1:], strict=False)) / n_words,
        len(set(lines)) / len(lines),
        len(zlib.compress(raw, 1)) / (n + 16),
        float(counts.max()) / n,
        *(float(counts[list(kind)].sum()) / n for kind in KINDS),
    ]


def document_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, statistics) of every whole text; null counts as empty."""
    prepare_workers(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [statistics(x or "") for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.list_(pa.float64()))], names=["doc_id", "statistics"]
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, statistics array<double>")


@dataclass(frozen=True)
class QualityModel:
    """Standardisation, random directions, ridge weights and calibration."""

    mean: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    calibration: Calibration | None = None

    def features(self, rows: np.ndarray) -> np.ndarray:
        """Fourier features with a constant, for rows of statistics."""
        z = np.clip((rows - self.mean) / self.spread, -8, 8)
        waves = np.cos(z @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.concatenate([waves, np.ones((len(rows), 1))], axis=1)

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return self.features(rows) @ self.weights


def _scored(rows: DataFrame, model: QualityModel, calibrated: bool) -> DataFrame:
    """Add ``raw`` (ridge score or probability) to rows with statistics."""

    @F.pandas_udf("double")
    def score(column: pd.Series) -> pd.Series:
        found = model.raw(np.stack(column.to_list())) if len(column) else np.zeros(0)
        return pd.Series(model.calibration(found) if calibrated and model.calibration else found)

    return rows.withColumn("raw", score("statistics"))


def fit_quality(rows: DataFrame, seed: int = 7) -> QualityModel | None:
    """Fit on all rows of (statistics, label 0/1, calibrate boolean).

    Rows marked ``calibrate`` fit the calibration only. None without rows to
    fit. Labels that are null are ignored.
    """
    prepare_workers(rows.sparkSession)
    rows = rows.where("label is not null")
    fit = rows.where("not calibrate").select("statistics", F.col("label").cast("double").alias("label"))
    columns = [F.col("statistics")[i] for i in range(N_STATISTICS)]
    row = fit.agg(*map(F.avg, columns), *map(F.stddev_pop, columns)).first()
    if row[0] is None:
        return None
    draw = np.random.default_rng(seed)
    model = QualityModel(
        mean=np.array(row[:N_STATISTICS]),
        spread=np.maximum(np.array(row[N_STATISTICS:]), 1e-6),
        directions=draw.normal(size=(N_STATISTICS, FEATURES)) / np.sqrt(N_STATISTICS),
        phases=draw.uniform(0, 2 * np.pi, FEATURES),
        weights=np.zeros(FEATURES + 1),
    )

    def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for frame in frames:
            if len(frame):
                x = model.features(np.stack(frame["statistics"].to_list()))
                total += x.T @ np.concatenate([x, frame[["label"]].to_numpy()], axis=1)
        yield pd.DataFrame({"sums": [total.tobytes()]})

    parts = fit.mapInPandas(sums, "sums binary").rdd.map(lambda r: np.frombuffer(r["sums"], dtype=np.float64))
    total = parts.treeReduce(np.add, depth=3).reshape(FEATURES + 1, FEATURES + 2)
    gram = total[:, :-1] + RIDGE * total[-1, -2] * np.eye(FEATURES + 1)
    model = QualityModel(
        model.mean, model.spread, model.directions, model.phases, np.linalg.solve(gram, total[:, -1])
    )
    left_out = _scored(rows.where("calibrate"), model, calibrated=False).select("raw", "label")
    return QualityModel(
        model.mean, model.spread, model.directions, model.phases, model.weights, fit_calibration(left_out)
    )


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """Documents whose labels are kept for testing: a fifth, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def fit_from_documents(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, QualityModel | None]:
    """The stored statistics of all ``docs`` and the model that their labels give."""
    path = scratch_dir(docs.sparkSession, "document-statistics")
    document_statistics(docs).write.parquet(path)
    rows = docs.sparkSession.read.schema("doc_id long, statistics array<double>").parquet(path)
    known = labels.where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    known = known.withColumn("calibrate", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1)
    return rows, fit_quality(rows.join(known, "doc_id"))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every text of ``docs``.

    ``labels`` has doc_id and quality (0/1); those of held-out documents are
    never read, and a quarter of the others serves for calibration. Without
    any label to learn from, every score is 0.5. Repeated rows each give a
    row; other columns are ignored.
    """
    rows, model = fit_from_documents(docs, labels)
    scored = _scored(rows, model, calibrated=True) if model else rows.withColumn("raw", F.lit(0.5))
    score = F.least(F.greatest("raw", F.lit(0.0)), F.lit(1.0))
    return scored.select("doc_id", held_out().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= KEEP_FROM).cast("int")
    )


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier accepts, with all their columns.

    Scores each text where it lies, so no text is shuffled. Without labels to
    learn from, all rows stay.
    """
    _, model = fit_from_documents(docs, labels)
    if model is None:
        return docs

    @F.pandas_udf("boolean")
    def good(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series([], dtype=bool)
        raw = model.raw(np.array([statistics(x or "") for x in texts]))
        return pd.Series((model.calibration(raw) if model.calibration else raw) >= KEEP_FROM)

    return docs.where(good("text"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score the whole documents table."""
    read = spark.read.parquet
    return quality_scores(read(f"{base_dir}/documents.parquet"), read(f"{base_dir}/labels.parquet"))
