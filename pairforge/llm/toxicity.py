"""Toxicity by the nearest labelled examples.

Texts and examples are TF-IDF vectors over the words whose use differs most
between toxic and harmless examples; the clearer the difference, the more a
word weighs, so rare markers count and common words hardly do. Without that,
neighbours share a topic, not a tone. A block-max inverted index finds the exact
nearest examples by cosine: each block of examples has an upper bound from the
largest weight of each word in it, and blocks are opened from the highest bound
down until no bound beats what was found. The neighbours vote by similarity.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairforge.llm.calibrate import Calibration, fit_calibration
from pairforge.llm.workers import prepare_workers
from pairforge.session import scratch_dir

# Letters, digits and the marks that combine with them, as in Hindi or Thai words.
WORD = re.compile(rf"[\w{''.join(x for x in map(chr, range(0x300, 0x10000)) if unicodedata.category(x)[0] == 'M')}]+")
# Bounds of what is learnt: labelled documents that choose the vocabulary, its
# words, and labelled examples in the index. Calibration uses all labelled rows
# that are neither, and word weights count all documents.
MAX_LABELLED = 20_000
MAX_TERMS = 1024
MAX_EXAMPLES = 4096
NEIGHBOURS = 15
BLOCK = 64
FIRST_BLOCKS = 4
# Word counts whose result a task remembers; short texts often agree in them.
REMEMBERED = 50_000
REJECT_FROM = 0.3


@dataclass
class BlockMaxIndex:
    """Exact cosine search over examples, given as rows of unit vectors."""

    vectors: np.ndarray
    toxic: np.ndarray
    ids: np.ndarray

    def __post_init__(self):
        order = np.lexsort((self.ids, self.vectors.argmax(axis=1) if self.vectors.size else self.ids))
        self.vectors, self.toxic, self.ids = self.vectors[order], self.toxic[order], self.ids[order]
        n, n_terms = self.vectors.shape
        filled = np.zeros((n_terms, -(-n // BLOCK) * BLOCK))
        filled[:, :n] = self.vectors.T
        # Postings: each word's weight in every example, by block; and its largest weight in each block.
        self.postings = filled.reshape(n_terms, -1, BLOCK) if n_terms else np.zeros((0, 0, BLOCK))
        self.highest = self.postings.max(axis=2)

    def __reduce__(self):
        """Workers get the weights that aren't 0 and lay them out themselves: a small part of the whole."""
        used = np.nonzero(self.vectors)
        return _laid_out, (self.vectors.shape, used, self.vectors[used], self.toxic, self.ids)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the k nearest examples; smaller ids win ties.

        The first few blocks set a mark, and then all blocks whose bound
        reaches it are opened at once.
        """
        bounds = weights @ self.highest[terms]
        ranked = np.argsort(-bounds, kind="stable")
        ranked = ranked[bounds[ranked] > 0]
        at, found, opened = np.zeros(0, dtype=np.int64), np.zeros(0), 0
        while opened < len(ranked):
            stop = opened + FIRST_BLOCKS
            if len(found) >= k:
                stop = int(np.count_nonzero(bounds[ranked] >= found[-1] - 1e-9))
                if stop <= opened:
                    break
            blocks = ranked[opened:stop]
            # Rounded, so equal examples tie wherever they lie.
            cosines = np.round(weights @ self.postings[terms[:, None], blocks].reshape(len(terms), -1), 12)
            at = np.concatenate([at, (blocks[:, None] * BLOCK + np.arange(BLOCK)).reshape(-1)])
            found = np.concatenate([found, cosines])
            near = found > 0
            if len(found) > k:
                near &= found >= np.partition(found, -k)[-k]
            at, found, opened = at[near], found[near], stop
            best = np.lexsort((self.ids[at], -found))[:k]
            at, found = at[best], found[best]
        return at, found


def _laid_out(shape: tuple[int, int], used: tuple[np.ndarray, ...], weights: np.ndarray, toxic: np.ndarray, ids: np.ndarray) -> BlockMaxIndex:
    vectors = np.zeros(shape)
    vectors[used] = weights
    return BlockMaxIndex(vectors, toxic, ids)


@dataclass
class ToxicityModel:
    """Vocabulary with its weights, example index and calibration."""

    terms: list[str]
    term_weights: np.ndarray
    index: BlockMaxIndex
    calibration: Calibration | None = None

    def vote(self, terms: np.ndarray, counts: np.ndarray, own: int | None = None) -> tuple[float, list[int]]:
        """Similarity-weighted share of toxic neighbours, and the neighbours' ids.

        ``own`` is the text's id if it is an example itself: its label has no vote.
        The first neighbours decide; a text without telling words has none and
        votes 0, like one whose neighbours are all harmless.
        """
        if not len(terms):
            return 0.0, []
        weights = (1 + np.log(counts)) * self.term_weights[terms]
        weights /= np.linalg.norm(weights)
        at, cosines = self.index.nearest(terms, weights, NEIGHBOURS + (own is not None))
        if own is not None:
            others = np.flatnonzero(self.index.ids[at] != own)[:NEIGHBOURS]
            at, cosines = at[others], cosines[others]
        if not len(at):
            return 0.0, []
        return float(cosines @ self.index.toxic[at] / cosines.sum()), self.index.ids[at].tolist()

    def score(self, terms: np.ndarray, counts: np.ndarray, own: int | None = None) -> tuple[float, list[int]]:
        """The calibrated vote and the neighbours' ids; before calibration the plain vote."""
        raw, neighbours = self.vote(terms, counts, own)
        return (float(self.calibration(np.array(raw))) if self.calibration else raw), neighbours

    def remembering(self) -> Callable[[int | None, tuple[int, ...], tuple[int, ...]], tuple[float, list[int]]]:
        """``score`` of a document by its id and two tuples, with a bounded memory of earlier answers."""
        examples = set(self.index.ids.tolist())
        score = lru_cache(REMEMBERED)(lambda t, c, own: self.score(np.array(t, dtype=np.int64), np.array(c), own))
        return lambda doc_id, t, c: score(t, c, doc_id if doc_id in examples else None)

    @property
    def base(self) -> float:
        """Score of a text without telling words."""
        return self.score(np.zeros(0, dtype=np.int64), np.zeros(0))[0]


def telling_words(texts: DataFrame) -> dict[str, float]:
    """Words of (text, toxic) rows whose document share differs most between the classes.

    Each comes with its difference in standard deviations of chance. No least
    difference is asked for: with few labels, as in a rare language, it would
    drop every marker.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter[str], Counter[str]] = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                seen[toxic].update(set(WORD.findall((text or "").lower())))
        for toxic, words in enumerate(seen):
            yield pa.RecordBatch.from_pydict(
                {
                    "word": pa.array(list(words), pa.string()),
                    "n": pa.array(list(words.values()), pa.int64()),
                    "t": pa.array([toxic * n for n in words.values()], pa.int64()),
                }
            )

    prepare_workers(texts.sparkSession)
    total = texts.agg(F.count("*"), F.sum("toxic")).first()
    n, n_toxic = total[0], total[1] or 0
    if not 0 < n_toxic < n:
        return {}
    used = texts.select("text", "toxic").mapInArrow(count, "word string, n long, t long").groupBy("word")
    used = used.agg(F.sum("n").alias("n"), F.sum("t").alias("t")).where("n >= 3")
    rate = F.col("n") / n
    noise = F.sqrt(rate * (1 - rate) * (1 / n_toxic + 1 / (n - n_toxic)))
    apart = F.abs(F.col("t") / n_toxic - (F.col("n") - F.col("t")) / (n - n_toxic)) / noise
    best = used.where(noise > 0).withColumn("apart", apart).where(F.col("apart") > 0)
    return {r["word"]: r["apart"] for r in best.orderBy(F.desc("apart"), "word").limit(MAX_TERMS).collect()}


def counted(texts: list[str | None], place: dict[str, int]) -> list[list[tuple[int, int]]]:
    """For each text, the known words it uses and how often, by word number."""
    return [sorted(Counter([place[w] for w in WORD.findall((x or "").lower()) if w in place]).items()) for x in texts]


def term_counts(docs: DataFrame, words: list[str]) -> DataFrame:
    """(doc_id, terms, counts): how often each whole text uses the given words."""
    prepare_workers(docs.sparkSession)
    place = {w: i for i, w in enumerate(words)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = counted(batch.column(1).to_pylist(), place)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([[p[i] for p in x] for x in found], pa.list_(pa.int32())) for i in (0, 1))],
                names=["doc_id", "terms", "counts"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, terms array<int>, counts array<int>")


def document_frequencies(terms: DataFrame, n_words: int) -> np.ndarray:
    """How many rows of ``terms`` (one array of distinct word numbers) hold each word.

    Each partition adds up its own rows, so only word totals are shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_words, dtype=np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=n_words)
        yield pa.RecordBatch.from_pydict({"term": pa.array(np.arange(n_words), pa.int32()), "n": total})

    found = terms.mapInArrow(run, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(n_words)
    for row in found:
        out[row["term"]] = row["n"]
    return out


def _voted(rows: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``raw`` and ``neighbours`` to rows of doc_id, terms, counts and maybe more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = model.remembering()
        for batch in batches:
            terms, counts = (map(tuple, batch.column(i).to_pylist()) for i in (1, 2))
            found = list(map(score, batch.column(0).to_pylist(), terms, counts))
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(i) for i in range(batch.num_columns)),
                    pa.array([x[0] for x in found], pa.float64()),
                    pa.array([x[1] for x in found], pa.list_(pa.int64())),
                ],
                names=[*batch.schema.names, "raw", "neighbours"],
            )

    schema = ", ".join(f"`{k}` {v}" for k, v in rows.dtypes) + ", raw double, neighbours array<long>"
    return rows.mapInArrow(run, schema)


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """Documents whose labels are kept for testing: a quarter, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def fit_from_documents(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, ToxicityModel]:
    """The stored word counts of all ``docs`` and the model that their labels give.

    Without toxic and harmless labels to learn from, the model has no words
    and no calibration.
    """
    spark = docs.sparkSession
    mark = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    known = labels.where(~held_out() & F.col("toxic").isNotNull())
    known = known.select("doc_id", F.col("toxic").cast("int").alias("toxic"), (mark == 3).alias("calibrate"))
    examples = known.where("not calibrate")
    # A bounded set of labels goes to the texts, so no text is shuffled.
    chosen = examples.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED)
    telling = telling_words(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    words = list(telling)
    path = scratch_dir(spark, "toxicity-terms")
    term_counts(docs, words).write.parquet(path)
    rows = spark.read.schema("doc_id long, terms array<int>, counts array<int>").parquet(path)

    n = rows.count()
    idf = np.log((1 + n) / (1 + document_frequencies(rows.select("terms"), len(words)))) + 1
    term_weights = idf * np.array(list(telling.values()))
    near = rows.where(F.size("terms") > 0).join(examples, "doc_id")
    near = near.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_EXAMPLES).collect()
    vectors = np.zeros((len(near), len(words)))
    for vector, row in zip(vectors, near, strict=True):
        vector[row["terms"]] = (1 + np.log(row["counts"])) * term_weights[row["terms"]]
        vector /= np.linalg.norm(vector)
    index = BlockMaxIndex(vectors, np.array([r["toxic"] for r in near]), np.array([r["doc_id"] for r in near]))
    model = ToxicityModel(words, term_weights, index)
    if words:
        left_out = _voted(rows.join(known.where("calibrate"), "doc_id").select(*rows.columns, "toxic"), model)
        votes = scratch_dir(spark, "toxicity-votes")  # read twice
        left_out.select("raw", F.col("toxic").alias("label")).write.parquet(votes)
        model.calibration = fit_calibration(spark.read.schema("raw double, label int").parquet(votes))
    return rows, model


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted, words, neighbours) of every text of ``docs``.

    ``labels`` has doc_id and toxic (0/1); those of held-out documents are
    never read, and a third of the others serves for calibration instead of
    as examples. No example votes for itself. Without toxic and harmless labels to learn from, every score
    is 0. Null texts count as empty, repeated rows each give a row, other
    columns are ignored.
    """
    rows, model = fit_from_documents(docs, labels)
    names = F.transform("terms", lambda i: F.element_at(F.lit(model.terms or [""]), i + 1))
    return (
        _voted(rows, model)
        .select("doc_id", held_out().alias("held_out"), F.greatest("raw", F.lit(0.0)).alias("score"), names.alias("words"), "neighbours")
        .withColumn("predicted", (F.col("score") >= REJECT_FROM).cast("int"))
        .select("doc_id", "held_out", "score", "predicted", "words", "neighbours")
    )


def keep_harmless(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that aren't toxic, with all their columns.

    Scores each text where it lies, so no text is shuffled. Without labels to
    learn from, all rows stay.
    """
    _, model = fit_from_documents(docs, labels)
    if model.calibration is None:
        return docs
    place = {w: i for i, w in enumerate(model.terms)}

    @F.arrow_udf("boolean")
    def harmless(ids: pa.Array, texts: pa.Array) -> pa.Array:
        score = model.remembering()
        found = zip(ids.to_pylist(), counted(texts.to_pylist(), place), strict=True)
        scores = (score(i, *zip(*x, strict=True))[0] if x else model.base for i, x in found)
        return pa.array([x < REJECT_FROM for x in scores], pa.bool_())

    return docs.where(harmless("doc_id", "text"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score the whole documents table."""
    read = spark.read.parquet
    return toxicity_scores(read(f"{base_dir}/documents.parquet"), read(f"{base_dir}/labels.parquet"))
