"""Isotonic calibration: raw scores to probabilities that never fall as the score rises."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 512


@dataclass(frozen=True)
class Calibration:
    """Points of a rising line; scores between two points are interpolated."""

    scores: tuple[float, ...]
    probabilities: tuple[float, ...]

    def __call__(self, raw: np.ndarray) -> np.ndarray:
        return np.interp(raw, self.scores, self.probabilities)


def pooled(centres: np.ndarray, rows: np.ndarray, positives: np.ndarray) -> Calibration:
    """Pool neighbouring bins until the share of positives rises throughout."""
    blocks: list[list[float]] = []  # weighted score, rows, positives
    for score, n, p in zip(centres, rows, positives, strict=True):
        blocks.append([score * n, n, p])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][1] >= blocks[-1][2] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    # Half a row of each kind keeps small blocks away from 0 and 1.
    return Calibration(tuple(b[0] / b[1] for b in blocks), tuple((b[2] + 0.5) / (b[1] + 1) for b in blocks))


def fit_calibration(scored: DataFrame) -> Calibration | None:
    """Fit on all rows of (raw, label); None without rows.

    Spark counts the rows in at most 512 bins of equal width, so the driver
    never sees more than that.
    """
    low, high = scored.agg(F.min("raw"), F.max("raw")).first()
    if low is None:
        return None
    width = (high - low) / BINS or 1.0
    at = F.least(F.floor((F.col("raw") - low) / width), F.lit(BINS - 1))
    bins = scored.groupBy(at.alias("bin")).agg(F.avg("raw"), F.count("*"), F.sum("label")).orderBy("bin").collect()
    centres, rows, positives = (np.array([r[i] for r in bins], dtype=np.float64) for i in (1, 2, 3))
    return pooled(centres, rows, positives)
