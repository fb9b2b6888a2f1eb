"""SentencePiece BPE in vectorised merge rounds, and its decoder.

All new words of a batch lie one after the other in a flat array of symbols.
Each round finds the best pair of every stretch that can still grow, merges all
its places from the left, and drops what is finished, until no pair remains.
A border that no piece of the vocabulary spans splits a stretch for good, so
even a text without spaces soon falls apart into short ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairforge.llm.vocab import slices, vocabulary_path
from pairforge.llm.workers import prepare_workers

SPACE = "▁"  # stands for a space in the vocabulary
MEMO_WORDS = 600_000
# Ranks of pairs that do not merge themselves: a longer piece holds them, or none does.
WAIT, NEVER = 2**30, 2**30 + 1
CODE_POINTS = 0x110000


def word_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Cuts a text before its symbols (white space, digits, punctuation), where no piece goes on.

    A character that some piece holds right before a symbol counts as one too.
    """
    symbols = {chr(i) for i in range(128) if not chr(i).isalpha()}
    borders = {x[i : i + 2] for x in pieces for i in range(len(x) - 1)}
    while more := {x[0] for x in borders if x[1] in symbols} - symbols:
        symbols |= more
    chosen = "".join(map(re.escape, sorted(symbols - {" "})))
    return re.compile(f" *[{chosen}]*[^ {chosen}]*")


def piece_bytes(model) -> list[bytes]:
    """What each id of a ``SentencePieceProcessor`` stands for; nothing for control ids."""
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [
        bytes([int(x[3:5], 16)]) if model.is_byte(i)
        else b"" if model.is_control(i) or model.is_unknown(i)
        else x.replace(SPACE, " ").encode()
        for i, x in enumerate(names)
    ]


class PieceCoder:
    """Encoder and decoder of one model file: BPE with byte fallback that keeps white space as it is."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self._bytes_of = piece_bytes(model)
        raw = [i for i in range(len(self._bytes_of)) if model.is_byte(i)]
        plain = {model.id_to_piece(i): i for i, x in enumerate(self._bytes_of) if x and not model.is_byte(i)}
        probe = " a  Ａ\n"
        if len(raw) != 256 or model.normalize(probe) != SPACE + probe.replace(" ", SPACE):
            raise ValueError(f"{path} lacks byte fallback or changes its input")
        self._word = word_pattern(x.replace(SPACE, " ") for x in plain)
        self._byte_ids = np.array(sorted(raw, key=self._bytes_of.__getitem__), dtype=np.int64)
        # A symbol is a piece's id or, for a character that is no piece, its code point after all ids.
        self._pieces = len(self._bytes_of)
        self._first = np.arange(CODE_POINTS, dtype=np.int64) + self._pieces
        for piece, i in plain.items():
            if len(piece) == 1:
                self._first[ord(piece)] = i
        self._fill_pairs(plain, {x: -model.get_score(i) for x, i in plain.items()})
        self._memo: dict[str, bytes] = {}
        # The longest run of spaces that is one piece. Long runs are cut there if merging does so too.
        widest = max((len(x) for x in plain if set(x) == {SPACE}), default=1)
        run = np.frombuffer(self._merge([" " * 3 * widest])[0], dtype="<u4").tolist()
        cut = widest > 1 and run == [plain[SPACE * widest]] * 3
        self._long_run = re.compile(f"( {{{widest}}})(?= {{{widest}}})") if cut else None

    def _fill_pairs(self, plain: dict[str, int], cost: dict[str, float]) -> None:
        """All pairs of symbols that some piece holds side by side, with rank and result."""
        rank_of = {x: r for r, x in enumerate(sorted(set(cost.values())))}
        ranks = {i: rank_of[cost[x]] for x, i in plain.items()}
        inside = {x[a:b] for x in plain for a in range(len(x)) for b in range(a + 2, len(x) + 1)}
        symbols = {c: self._pieces + ord(c) for x in plain for c in x} | plain
        pairs = [
            (left, right, plain.get(text, -1))
            for text in inside
            for cut in range(1, len(text))
            if (left := symbols.get(text[:cut])) is not None and (right := symbols.get(text[cut:])) is not None
        ]
        left, right, whole = np.array(pairs, dtype=np.int64).T
        by_id = np.full(self._pieces + 1, WAIT)
        by_id[list(ranks)] = list(ranks.values())
        keys = left * (self._pieces + CODE_POINTS) + right
        order = np.argsort(keys)
        self._keys, self._merged = keys[order], whole[order]
        self._ranks = by_id[self._merged]
        # A part of several characters that is made no earlier than the whole merges on at once.
        made = np.zeros(self._pieces + CODE_POINTS, dtype=np.int64) - 1
        made[[i for x, i in plain.items() if len(x) > 1]] = [ranks[i] for x, i in plain.items() if len(x) > 1]
        self._hasty = np.zeros(self._pieces, dtype=bool)
        for part in (left, right):
            self._hasty[part[by_id[whole] <= made[part]]] = True

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of each pair."""
        wanted = left * (self._pieces + CODE_POINTS) + right
        at = np.minimum(np.searchsorted(self._keys, wanted), len(self._keys) - 1)
        return np.where(self._keys[at] == wanted, self._ranks[at], NEVER), self._merged[at]

    def _merge(self, words: list[str]) -> list[bytes]:
        """Ids of each word, as little-endian unsigned 32-bit integers."""
        points = np.frombuffer("".join(words).replace(" ", SPACE).encode("utf-32-le"), dtype="<u4")
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        symbol = self._first[points]
        final = np.full(len(symbol), -1)
        place = np.arange(len(symbol))
        # rank[i] and result[i] belong to the pair of symbols i and i + 1.
        rank, result = self._look_up(symbol, np.append(symbol[1:], 0))
        rank[ends[ends > 0] - 1] = NEVER
        while len(symbol):
            last = np.flatnonzero(rank == NEVER)
            sizes = np.diff(last, prepend=-1)
            best = np.minimum.reduceat(rank, last - sizes + 1)
            grows = np.repeat(best < WAIT, sizes)
            final[place[~grows]] = symbol[~grows]
            stretch = np.repeat(np.arange(len(last)), sizes)[grows]
            symbol, place, rank, result = symbol[grows], place[grows], rank[grows], result[grows]
            at = np.flatnonzero(rank == best[stretch])
            if not len(at):
                break
            # Of places that overlap, every second one counts from the left.
            fresh = np.diff(at, prepend=-2) > 1
            order = np.arange(len(at))
            at = at[(order - np.maximum.accumulate(np.where(fresh, order, 0))) % 2 == 0]
            # Where the result may merge on at once, later places have to wait.
            at = at[~self._hasty[result[at]] | (np.diff(stretch[at], prepend=-1) > 0)]
            symbol[at] = result[at]
            rank[at] = rank[at + 1]
            keep = np.ones(len(symbol), dtype=bool)
            keep[at + 1] = False
            at = np.cumsum(keep)[at] - 1
            symbol, place, rank, result = symbol[keep], place[keep], rank[keep], result[keep]
            touched = np.unique(np.concatenate([at, at[at > 0] - 1]))
            touched = touched[rank[touched] != NEVER]
            rank[touched], result[touched] = self._look_up(symbol[touched], symbol[touched + 1])
        return self._as_ids(final, ends)

    def _as_ids(self, final: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Ids of each word; a character that is no piece becomes its bytes."""
        starts = np.flatnonzero(final >= 0)
        found = final[starts]
        other = found >= self._pieces
        points = found[other] - self._pieces
        sizes = np.ones(len(found), dtype=np.int64)
        sizes[other] += (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
        ids = np.repeat(found, sizes)
        text = points.astype("<u4").tobytes().decode("utf-32-le")
        ids[np.repeat(other, sizes)] = self._byte_ids[np.frombuffer(text.encode(), dtype=np.uint8)]
        stops = (4 * np.append(0, np.cumsum(sizes))[np.searchsorted(starts, [0, *ends])]).tolist()
        flat = ids.astype("<u4").tobytes()
        return [flat[a:b] for a, b in zip(stops[:-1], stops[1:], strict=True)]

    def words(self, text: str) -> list[str]:
        """The text cut where no piece goes on; an empty text has no words."""
        if not text:
            return []
        text = " " + text.replace(SPACE, " ")
        if self._long_run and "  " in text:
            return [x for part in self._long_run.split(text) for x in self._word.findall(part)]
        return self._word.findall(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        if len(self._memo) > MEMO_WORDS:
            self._memo = {}
        cut, memo = [self.words(x) for x in texts], self._memo
        new = list(set().union(*cut).difference(memo))
        memo.update(zip(new, self._merge(new), strict=True))
        return [b"".join(map(memo.__getitem__, words)) for words in cut]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ids that :meth:`encode` gave."""
        return b"".join(map(self._bytes_of.__getitem__, ids)).decode("utf-8", "replace")[1:]


@cache
def piece_coder(path: str) -> PieceCoder:
    """One coder per worker process and model file."""
    return PieceCoder(path)


def encode_and_decode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """(doc_id, ids, decoded) of each text of ``docs`` (doc_id, text).

    The ids are those of the ``sentencepiece`` library without begin and end
    ids. A null text counts as empty: no ids, empty text. Repeated rows each
    give a row; other columns are ignored.
    """
    prepare_workers(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = piece_coder(model)
        for batch in batches:
            doc, texts = batch.column(0), [x or "" for x in batch.column(1).to_pylist()]
            for a, b in slices(texts):
                found = [np.frombuffer(x, dtype="<u4").astype(np.int32) for x in coder.encode(texts[a:b])]
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        doc.slice(a, b - a),
                        pa.ListArray.from_arrays(ends, np.concatenate(found)),
                        pa.array([coder.decode(x.tolist()) for x in found], pa.string()),
                    ],
                    names=["doc_id", "ids", "decoded"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def document_piece_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode and decode the whole documents table; digests show any change between two runs or models."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    coded = encode_and_decode_pieces(docs, vocabulary_path("piece_bpe_32k.model"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
