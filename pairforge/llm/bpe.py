"""Byte-level BPE as a streaming transducer, and its streaming decoder.

The encoding of a text is the one chain of tokens in which no neighbouring
pair would have merged differently. So the encoding of each prefix extends the
encoding of an earlier prefix by one token, at most the longest token's bytes
back. That length is the sufficient lookahead: a token that is part of the
encodings of all prefixes within it can never change and is emitted. Memory
stays constant however long the text runs on.
"""

from __future__ import annotations

import codecs
import json
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairforge.llm.vocab import ChunkEncoder, slices, vocabulary_path
from pairforge.llm.workers import prepare_workers

# Where byte-level vocabularies cut a text before merging: English
# contractions, letters, numbers, symbols, white space.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
PENDING = 4096
SHORT = 32


def printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary file.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Transducer(ChunkEncoder):
    """Encoder and decoder of one vocabulary file."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        byte_of = printable_bytes()
        vocabulary = stored["model"]["vocab"]
        raw = {token: bytes(byte_of[c] for c in token) for token in vocabulary}
        self.ids = {raw[token]: i for token, i in vocabulary.items()}
        self.special = {x["content"]: x["id"] for x in stored["added_tokens"]}
        self.specials = tuple(self.special)
        self.bytes_of = {i: x for x, i in self.ids.items()} | {i: x.encode() for x, i in self.special.items()}
        pairs = (x.split(" ") if isinstance(x, str) else x for x in stored["model"]["merges"])
        self._rank: dict[tuple[int, int], int] = {}
        self._halves: dict[int, tuple[int, int, int]] = {}
        for rank, (a, b) in enumerate(pairs):
            pair = self.ids[raw[a]], self.ids[raw[b]]
            self._rank[pair] = rank
            self._halves.setdefault(self.ids[raw[a] + raw[b]], (rank, *pair))
        self.lookahead = max(map(len, self.ids))
        self._special = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self._stable: dict[tuple[int, int], bool] = {}

    def stays_apart(self, left: int, right: int) -> bool:
        """Whether the merges of two neighbouring tokens never cross their border.

        Undoes the merges of both tokens from the latest back. At each moment
        the two parts at the border must not have a merge of their own that
        comes before the ones that used them up.
        """
        known = self._stable.get((left, right))
        if known is not None:
            return known
        pair, a, b, apart = (left, right), left, right, True
        used_a = used_b = float("inf")  # rank of the merge that took the part at the border
        while True:
            rank = self._rank.get((a, b))
            # Merges of equal rank run from left to right: the left one is first.
            if rank is not None and rank < used_a and rank <= used_b:
                apart = False
                break
            halves_a, halves_b = self._halves.get(a), self._halves.get(b)
            if halves_a is None and halves_b is None:
                break
            if halves_b is None or halves_a is not None and halves_a[0] > halves_b[0]:
                used_a, a = halves_a[0], halves_a[2]
            else:
                used_b, b = halves_b[0], halves_b[1]
        if len(self._stable) > 200_000:
            self._stable.clear()
        self._stable[pair] = apart
        return apart

    def piece_ids(self, stream: Iterable[bytes]) -> Iterator[int]:
        """Tokens of one uncut piece whose bytes arrive in parts."""
        ids, apart, longest = self.ids, self.stays_apart, self.lookahead
        text, last, length = b"", [-1], [0]  # last token of each prefix, and its bytes
        for part in stream:
            text += part
            for end in range(len(last), len(text) + 1):
                for start in range(max(0, end - longest), end):
                    token = ids.get(text[start:end])
                    if token is not None and last[start] != -2 and (last[start] == -1 or apart(last[start], token)):
                        last.append(token)
                        length.append(end - start)
                        break
                else:
                    last.append(-2)
                    length.append(0)
            if len(text) >= PENDING:
                done = self._settled(length)
                if done:
                    yield from self._chain(last, length, done)
                    # The token before the new start still decides what can follow it.
                    text, last, length = text[done:], [last[done], *last[done + 1 :]], [0, *length[done + 1 :]]
        yield from self._chain(last, length, len(text))

    def short_ids(self, text: bytes) -> list[int]:
        """Tokens of a piece that is at hand as a whole.

        Takes the longest token that stays apart from the one before it, and
        steps back where none does. A prefix has only one encoding, so a border
        that led nowhere is never tried again.
        """
        ids, stable, size = self.ids, self._stable, len(text)
        out, starts, dead = [], [], set()
        at, end, before = 0, size, -1
        while at < size:
            token = ids.get(text[at:end])
            if token is not None and end not in dead:
                apart = before < 0 or stable.get((before, token))
                if apart is None:
                    apart = self.stays_apart(before, token)
                if apart:
                    out.append(token)
                    starts.append(at)
                    at, end, before = end, size, token
                    continue
            end -= 1
            while end == at:
                if not out:
                    raise ValueError("the vocabulary lacks a byte")
                dead.add(at)
                out.pop()
                at, end, before = starts.pop(), at - 1, out[-1] if out else -1
        return out

    def _settled(self, length: list[int]) -> int:
        """The last border that the encodings of all recent prefixes share."""
        ends = set(range(len(length) - self.lookahead, len(length)))
        while len(ends) > 1:
            end = max(ends)
            ends.remove(end)
            ends.add(end - length[end])
        return ends.pop()

    def _chain(self, last: list[int], length: list[int], end: int) -> list[int]:
        out = []
        while end:
            out.append(last[end])
            end -= length[end]
        return out[::-1]

    def _tokens(self, text: str) -> Iterator[int]:
        at = 0
        for mark in [*self._special.finditer(text), None]:
            for piece in PIECES.finditer(text, at, mark.start() if mark else len(text)):
                a, b = piece.span()
                if b - a <= SHORT:
                    yield from self.short_ids(piece[0].encode())
                    continue
                yield from self.piece_ids(text[i : min(b, i + PENDING)].encode() for i in range(a, b, PENDING))
            if mark:
                yield self.special[mark[0]]
                at = mark.end()

    def encode_short(self, texts: list[str]) -> Iterator[tuple[str, bytes]]:
        """Plain words are one piece each; other strings are cut first."""
        for text in texts:
            if len(text) <= SHORT and WORD.fullmatch(text):
                yield text, array("I", self.short_ids(text.encode())).tobytes()
            else:
                yield text, self.encode_whole(text)

    def encode_whole(self, text: str) -> bytes:
        return np.fromiter(self._tokens(text), dtype="<u4").tobytes()

    def decode(self, ids: Iterable[int], at_once: int = 65536) -> Iterator[str]:
        """Text parts as soon as their bytes are complete; broken bytes become U+FFFD."""
        state, held, bytes_of = codecs.getincrementaldecoder("utf-8")("replace"), [], self.bytes_of
        for start in range(0, len(ids), at_once):
            held = [bytes_of[i] for i in ids[start : start + at_once]]
            yield state.decode(b"".join(held))
        yield state.decode(b"", final=True)


@cache
def transducer(path: str) -> Transducer:
    """One transducer per worker process and vocabulary."""
    return Transducer(path)


def encode_and_decode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token ids of each text of ``docs`` (doc_id, text), and the text they decode to.

    A null text counts as empty: no ids, empty text. Other columns are ignored;
    repeated rows each give a row.
    """
    prepare_workers(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = transducer(vocabulary)
        for batch in batches:
            doc, texts = batch.column(0), [x or "" for x in batch.column(1).to_pylist()]
            for a, b in slices(texts):
                found = [np.frombuffer(x, dtype="<u4") for x in coder.encode(texts[a:b])]
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        doc.slice(a, b - a),
                        pa.ListArray.from_arrays(ends, np.concatenate(found).astype(np.int32)),
                        pa.array(["".join(coder.decode(x.tolist())) for x in found], pa.string()),
                    ],
                    names=["doc_id", "ids", "decoded"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def document_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode and decode the whole documents table; digests show any change between two runs or vocabularies."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    coded = encode_and_decode(docs, vocabulary_path("byte_bpe_50k.json"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
