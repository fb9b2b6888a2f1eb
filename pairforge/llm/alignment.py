"""Tokens of two tokenizers aligned on the same text.

The bytes of a text's tokens, joined, are the text again, so the bytes of a
token say where it ends. Where both tokenizers end a token at the same byte, the
text is cut.

Documents are handled in chunks. A chunk's distinct words are tokenized once,
and each of its distinct links leaves it as one row with a document count. So a
link that every document holds is as many rows as there are chunks, no more.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pairforge.llm.bpe import printable_bytes
from pairforge.llm.piece_rounds import SPACE, piece_bytes
from pairforge.llm.vocab import distinct_parts, slices, spread, unused_mark, vocabulary_path
from pairforge.llm.workers import prepare_workers
from pairforge.session import scratch_dir

# Both tokenizers start a token at a space between two other characters.
WORD_START = re.compile(r"(?<=[^ ])(?= \S)")
# Without such a space, every space but a text's first starts a word.
OTHER_SPACE = re.compile(r" (?:\s|\Z)")

MEMO_WORDS = 200_000
WORDS_AT_ONCE = 30_000
RUN_WORDS = 64  # words that the libraries get as one text

# Documents, then one row for each chunk with its distinct links.
CHUNK_SCHEMA = (
    "chunk long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, links binary, "
    "pairs array<long>, n_docs array<long>"
)


@dataclass
class Words:
    """Aligned words: sizes of each, and the links of all, one word after the other."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    links: np.ndarray  # A's id in the upper, B's id in the lower half
    texts: np.ndarray  # groups as text, each ending in a semicolon

    @classmethod
    def joined(cls, parts: list[Words]) -> Words:
        return cls(*(np.concatenate([getattr(x, f.name) for x in parts]) for f in fields(cls)))

    @classmethod
    def without_tokens(cls, count: int) -> Words:
        none = np.zeros(count, dtype=np.int64)
        return cls(none, none, none, none, none[:0], np.full(count, "", dtype=object))

    def take(self, chosen: np.ndarray) -> Words:
        """The words at the given positions."""
        n_links = self.n_links[chosen]
        links = self.links[spread((np.cumsum(self.n_links) - self.n_links)[chosen], n_links)]
        rest = (x[chosen] for x in (self.n_a, self.n_b, self.n_groups))
        return Words(*rest, n_links, links, self.texts[chosen])


def marked_words(text: str, mark: str) -> str | None:
    """A text with ``mark`` before each word but the first; None if it has no tokens."""
    # The piece vocabulary gives its space sign back as a space, so such texts have no tokens.
    if not text or SPACE in text:
        return None
    if OTHER_SPACE.search(" " + text):
        return WORD_START.sub(mark, " " + text)
    return " " + text.replace(" ", mark + " ")


def sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of the given sizes."""
    total = np.append(0, np.cumsum(values))
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct integers in ascending order; on long arrays a sort is faster than NumPy's hash table."""
    values = np.sort(values)
    return values[np.diff(values, prepend=values[:1] - 1) > 0]


class Aligner:
    """A byte-level vocabulary (A) and a SentencePiece model (B)."""

    def __init__(self, vocabulary: str, model: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ.setdefault("RAYON_NUM_THREADS", "1")
        self._a = Tokenizer.from_file(vocabulary)
        self._a.no_truncation()
        self._a.no_padding()
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_file=model)
        byte_of = printable_bytes()
        names = map(self._a.id_to_token, range(self._a.get_vocab_size()))
        self._bytes = [bytes(byte_of.get(c, 0) for c in x) for x in names], piece_bytes(self._b)
        self._sizes = [np.array(list(map(len, x))) for x in self._bytes]
        self._number: dict[str, int] = {}
        self.known = Words.without_tokens(0)
        # Each id as text, followed by what separates it from the next one.
        self._text = [
            np.array([[f"{i},", f"{i}{end}"] for i in range(len(x))], dtype=object)
            for x, end in zip(self._bytes, "|;", strict=True)
        ]

    def _together(self, words: list[str]) -> Words | None:
        """Aligns words that follow each other; None where a tokenizer changes or joins them."""
        runs = ["".join(words[i : i + RUN_WORDS]) for i in range(0, len(words), RUN_WORDS)]
        raw = "".join(runs).encode()
        found_a = self._a.encode_batch_fast(runs, add_special_tokens=False)
        # This library adds the first space itself.
        found_b = self._b.encode([x[1:] for x in runs], num_threads=1)
        ids = [np.fromiter(chain.from_iterable(x), np.int64) for x in ((y.ids for y in found_a), found_b)]
        for mine, table in zip(ids, self._bytes, strict=True):
            if b"".join(map(table.__getitem__, mine.tolist())) != raw:
                return None
        ends = [np.cumsum(size[x]) for size, x in zip(self._sizes, ids, strict=True)]
        cuts = np.intersect1d(*ends, assume_unique=True)
        first_bytes = np.flatnonzero(np.frombuffer(raw, np.uint8) & 0xC0 != 0x80)
        stops = np.append(first_bytes, len(raw))[np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))]
        upto = np.searchsorted(cuts, stops, side="right")
        if (cuts[upto - 1] != stops).any():
            return None
        n_groups = np.diff(upto, prepend=0)
        group = [np.searchsorted(cuts, x) for x in ends]
        held = [np.bincount(x, minlength=len(cuts)) for x in group]
        first_b = np.cumsum(held[1]) - held[1]
        partners = held[1][group[0]]
        links = np.repeat(ids[0], partners) << 32 | ids[1][spread(first_b[group[0]], partners)]
        # Texts: A's ids of a group, then B's; the last of each has its own separator.
        last = [np.append(np.diff(x) > 0, True).astype(int) for x in group]
        texts = np.concatenate([t[x, y] for t, x, y in zip(self._text, ids, last, strict=True)])
        texts = texts[np.argsort(np.concatenate([2 * group[0], 2 * group[1] + 1]), kind="stable")].tolist()
        n_a, n_b = (np.diff(np.searchsorted(x, upto), prepend=0) for x in group)
        at = np.append(0, np.cumsum(n_a + n_b)).tolist()
        whole = np.array(["".join(texts[x:y]) for x, y in zip(at[:-1], at[1:], strict=True)], dtype=object)
        return Words(n_a, n_b, n_groups, sums(held[0] * held[1], n_groups), links, whole)

    def align(self, words: list[str]) -> Words:
        """Aligns each word. Words that a tokenizer does not give back have no tokens."""
        found = self._together(words) if 0 < len(words) <= WORDS_AT_ONCE else None
        if found is None and len(words) > 1:
            half = len(words) // 2
            return Words.joined([self.align(words[:half]), self.align(words[half:])])
        return found or Words.without_tokens(len(words))

    def numbers(self, words: list[str]) -> np.ndarray:
        """The positions in ``known`` of distinct words."""
        if len(self._number) > MEMO_WORDS:  # common words are still needed and stay
            kept = [x for x in words if x in self._number]
            self.known = self.known.take(np.fromiter(map(self._number.__getitem__, kept), np.int64))
            self._number = dict(zip(kept, range(len(kept)), strict=True))
        number, new = self._number, set(words).difference(self._number)
        # A space at the end would meet the next word's, so such words stand alone.
        alone = [x for x in new if x[-1] == " "]
        plain = list(new.difference(alone))
        self.known = Words.joined([self.known, self.align(plain), *(self.align([x]) for x in alone)])
        number.update(zip(plain + alone, range(len(number), len(number) + len(new)), strict=True))
        return np.fromiter(map(number.__getitem__, words), np.int64, len(words))


@cache
def aligner(vocabulary: str, model: str) -> Aligner:
    """One aligner per worker process and pair of vocabularies."""
    return Aligner(vocabulary, model)


def aligned_chunk(coder: Aligner, chunk: int, doc_ids: pa.Array, texts: list[str]) -> Iterator[dict]:
    """The columns of a chunk's documents, then those of its words and links."""
    mark = unused_mark(texts)
    words, word, sizes = distinct_parts(pa.array([marked_words(x, mark) for x in texts], pa.large_string()), mark)
    chosen = coder.numbers(words)
    known = coder.known.take(chosen)
    of_doc = np.repeat(np.arange(len(texts)), sizes)
    broken = np.bincount(of_doc[known.n_a[word] == 0], minlength=len(texts)) > 0
    sizes[broken], word, of_doc = 0, word[~broken[of_doc]], of_doc[~broken[of_doc]]

    pairs, link = np.unique(known.links, return_inverse=True)
    of_doc, at = np.divmod(distinct(of_doc * len(words) + word), max(len(words), 1))
    first = np.cumsum(known.n_links) - known.n_links
    held = link[spread(first[at], known.n_links[at])]
    held = distinct(np.repeat(of_doc, known.n_links[at]) * len(pairs) + held) % max(len(pairs), 1)
    counts = {x: sums(getattr(known, x)[word], sizes) for x in ("n_a", "n_b", "n_groups", "n_links")}
    # Places among the chunk's links, in as few bytes as their number takes.
    places = link[spread(first[word], known.n_links[word])].astype(np.min_scalar_type(len(pairs)))
    stops = np.cumsum(sizes)
    texts = ["".join(known.texts[word[a:b]].tolist())[:-1] for a, b in zip(stops - sizes, stops, strict=True)]
    stops = np.cumsum(counts["n_links"])
    yield {
        "chunk": np.full(len(texts), chunk),
        "doc_id": doc_ids,
        **counts,
        "groups": texts,
        "links": [places[a:b].tobytes() for a, b in zip(stops - counts["n_links"], stops, strict=True)],
    }
    yield {"chunk": [chunk], "pairs": [pairs], "n_docs": [np.bincount(held, minlength=len(pairs))]}


def scored_chunk(docs: pa.Table, scores: pa.Table) -> pa.Table:
    """A chunk's documents with the sums over their links."""
    n_links = docs.column("n_links").to_numpy()
    width = np.min_scalar_type(len(scores))
    links = np.frombuffer(b"".join(docs.column("links").to_pylist()), dtype=width)
    for name, score in (("n_best", "best"), ("count_sum", "n_docs")):
        by_pair = np.zeros(len(scores), dtype=np.int64)
        by_pair[scores.column("place").to_numpy()] = scores.column(score).to_numpy()
        docs = docs.append_column(name, pa.array(sums(by_pair[links], n_links)))
    return docs.drop_columns(["chunk", "links"])


def align_documents(docs: DataFrame, vocabulary: str, model: str) -> tuple[DataFrame, DataFrame]:
    """The tokens of two vocabularies in each text of ``docs`` (doc_id, text), aligned.

    The first result has a row for each document. ``groups`` lists the smallest
    stretches at whose ends both tokenizers end a token, as ``a1,a2|b1;a3|b2,b3``
    with the ids of either. n_a, n_b and n_groups count tokens and groups. Each
    token of a group is linked with all of the other tokenizer in it: n_links.
    The second result, with ``chunk`` and ``links`` of the first, is for
    :func:`with_link_counts`.

    A text that is null, empty or not given back by both tokenizers has no
    tokens: zeros and an empty ``groups``. Repeated rows each give a row and
    count as documents of their own; other columns are ignored.
    """
    spark = docs.sparkSession
    prepare_workers(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, coder = TaskContext.get().partitionId() << 32, aligner(vocabulary, model)
        for batch in batches:
            texts = [x or "" for x in batch.column(1).to_pylist()]
            for a, b in slices(texts, 4_000_000):
                for columns in aligned_chunk(coder, chunk, batch.column(0).slice(a, b - a), texts[a:b]):
                    n = len(columns["chunk"])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema],
                        schema=schema,
                    )
                chunk += 1

    longs = dict.fromkeys(("chunk", "doc_id", "n_a", "n_b", "n_groups", "n_links"), pa.int64())
    lists = dict.fromkeys(("pairs", "n_docs"), pa.list_(pa.int64()))
    schema = pa.schema(longs | {"groups": pa.string(), "links": pa.binary()} | lists)
    path = scratch_dir(spark, "aligned")
    docs.select("doc_id", "text").mapInArrow(run, CHUNK_SCHEMA).write.option("compression", "zstd").parquet(path)
    documents, chunks = (spark.read.schema(CHUNK_SCHEMA).parquet(path) for _ in range(2))
    pairs = chunks.select("chunk", F.posexplode(F.arrays_zip("pairs", "n_docs")).alias("place", "x"))
    return (
        documents.where("pairs is null").drop("pairs", "n_docs"),
        pairs.select("chunk", "place", F.col("x.pairs").alias("pair"), F.col("x.n_docs").alias("n_docs")),
    )


def with_link_counts(documents: DataFrame, pairs: DataFrame) -> DataFrame:
    """Aligned documents with n_best and count_sum in place of ``chunk`` and ``links``.

    A link's count is the number of documents that hold it. count_sum adds up
    the counts of a document's links; n_best is how many of them have a count
    that no other link of their first id exceeds.
    """
    counts = pairs.groupBy("pair").agg(F.sum("n_docs").alias("n_docs"))
    # An id has at most as many partners as the other vocabulary has ids.
    most = F.max("n_docs").over(Window.partitionBy(F.shiftright("pair", 32)))
    counts = counts.withColumn("best", (F.col("n_docs") == most).cast("long"))
    scores = pairs.drop("n_docs").join(counts, "pair").select("chunk", "place", "n_docs", "best")
    schema = StructType([x for x in documents.schema if x.name not in ("chunk", "links")])
    schema = schema.add("n_best", "long").add("count_sum", "long")
    return documents.groupBy("chunk").cogroup(scores.groupBy("chunk")).applyInArrow(scored_chunk, schema)


def document_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """How a byte-level and a SentencePiece vocabulary line up over the whole documents table.

    Documents with few best links are those where ids of one vocabulary say
    little about the other's; the digest of the groups shows any change.
    """
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    vocabularies = (vocabulary_path(x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    found, pairs = align_documents(docs, *vocabularies)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return with_link_counts(found.withColumn("groups_sha256", digest).drop("groups"), pairs)
