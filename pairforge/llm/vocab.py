"""Fast, exact batch encoding with the vocabularies of the ``tokenizers`` library.

Both supported vocabularies cut a text at white space before any merge, so the
ids of a text are the ids of its space-separated chunks in order. Natural text
repeats its words, so a worker asks the library once per distinct chunk and
keeps the answers in a memo of bounded size.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MEMO_CHUNKS = 600_000
MEMO_CHUNK_CHARS = 64
END_OF_TEXT = "<|endoftext|>"

# A space between two white-space characters (or before the end of the text)
# belongs to one token with its neighbour, so such a text is encoded whole.
_JOINED_SPACE = re.compile(r" (?<=\s )(?:\s|\Z)")
# Letters, then symbols other than apostrophes: always cut between the two.
_WORD_AND_SYMBOLS = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]+)")
# A line end between two other characters is always a token of its own, or dropped.
_LINE_END = re.compile(r"(?<=\S)(\n)(?=\S)")

# The same borders anywhere in a text, for byte-level vocabularies; | is where to cut.
_BORDERS = (
    (r"([A-Za-zÀ-ÖØ-öø-ÿ])([!-&(-/:-@\[-`{-~])", r"\1|\2"),
    (r"([!-~À-ÿ])\n([!-~À-ÿ])", "\\1|\n|\\2"),
)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, or in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def uncrossed(chunk: str) -> list[str]:
    """The parts of a chunk that no merge can join, as far as they are easy to see."""
    parts = []
    for part in _LINE_END.split(chunk) if "\n" in chunk else [chunk]:
        found = _WORD_AND_SYMBOLS.fullmatch(part)
        parts += found.groups() if found else [part]
    return parts


def unused_mark(texts: Iterable[str]) -> str:
    """A string that no text holds, and that can't arise where it is put between two of their parts."""
    mark = "\0"
    while any(mark in x for x in texts):
        mark += "\1"
    return mark


def distinct_parts(texts: pa.Array, mark: str) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct parts between marks, each part of all texts as its place among them, and the parts of each text.

    A null has no parts. Only the distinct parts become Python strings.
    """
    parts = pc.split_pattern(texts, mark)
    coded = parts.flatten().dictionary_encode()
    return coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy(), np.diff(parts.offsets.to_numpy())


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of each run, one run after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class ChunkEncoder:
    """Texts to token ids, as little-endian unsigned 32-bit integers.

    For vocabularies that never merge across white space. A subclass encodes
    single strings; this class cuts texts into chunks and remembers them.
    ``keeps_spaces`` says whether a space belongs to the next word's token
    (byte-level vocabularies) or is dropped. ``specials`` are strings that a
    token holds whole.
    """

    keeps_spaces = True
    specials = (END_OF_TEXT,)

    def __init__(self):
        self._memo: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def encode_whole(self, text: str) -> bytes:
        """The ids of one text, without the memo."""
        raise NotImplementedError

    def encode_short(self, texts: list[str]) -> Iterable[tuple[str, bytes]]:
        """Each of many short strings with its ids."""
        return ((x, self.encode_whole(x)) for x in texts)

    def _learn(self, wanted: set[str]) -> None:
        """Put the ids of all wanted chunks into the memo."""
        memo, older = self._memo, self._older
        known = wanted & older.keys()
        memo.update({x: older[x] for x in known})
        wanted -= known
        cuts = {x: parts for x in wanted if not x[1:].isalpha() and len(parts := uncrossed(x)) > 1}
        ask = wanted.difference(cuts).union(*cuts.values())
        memo.update({x: older[x] for x in ask & older.keys()})
        memo.update(self.encode_short(list(ask.difference(memo))))
        memo.update({x: b"".join([memo[part] for part in parts]) for x, parts in cuts.items()})

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, in order."""
        if len(self._memo) > MEMO_CHUNKS:
            self._older = {k: v for k, v in self._memo.items() if len(k) <= MEMO_CHUNK_CHARS}
            self._memo = {}
        whole = [self.keeps_spaces and _JOINED_SPACE.search(x) is not None for x in texts]
        mark = " "
        cut = [None if alone else x for x, alone in zip(texts, whole, strict=True)]
        if self.keeps_spaces:  # each chunk but the first starts with its space
            mark = unused_mark(texts)
            cut = [x and x.replace(" ", mark + " ") for x in cut]
        cut = pa.array(cut, pa.large_string())
        if self.keeps_spaces and not any(special in x for x in texts for special in self.specials):
            for border, cut_there in _BORDERS:
                cut = pc.replace_substring_regex(cut, border, cut_there.replace("|", mark))
        chunks, number, sizes = distinct_parts(cut, mark)
        memo = self._memo
        self._learn(set(chunks).difference(memo))
        known = [memo[x] for x in chunks]
        lengths = np.fromiter(map(len, known), np.int64, len(known)) // 4
        held = lengths[number]
        ids = np.frombuffer(b"".join(known), "<u4")[spread((np.cumsum(lengths) - lengths)[number], held)].tobytes()
        ends = 4 * np.append(0, np.cumsum(held))[np.append(0, np.cumsum(sizes))]
        return [
            self.encode_whole(text) if alone else ids[a:b]
            for text, alone, a, b in zip(texts, whole, ends[:-1].tolist(), ends[1:].tolist(), strict=True)
        ]


class LibraryEncoder(ChunkEncoder):
    """Equal to ``Tokenizer.encode(text, add_special_tokens=False).ids``.

    Truncation and padding are off. The vocabulary needs an end-of-text token.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self._library = Tokenizer.from_file(path)
        self._library.no_truncation()
        self._library.no_padding()
        self.keeps_spaces = self._library.normalizer is None
        self._end = self._library.token_to_id(END_OF_TEXT)
        self._merge = self._library.model.tokenize

    def encode_whole(self, text: str) -> bytes:
        found = self._library.encode_batch_fast([text], add_special_tokens=False)
        return np.asarray(found[0].ids, dtype="<u4").tobytes()

    def encode_short(self, texts: list[str]) -> Iterator[tuple[str, bytes]]:
        """Plain words go straight to the library's merges, other strings in few long texts.

        Only merging can change a word of ASCII letters, apart from lower-casing.
        The end-of-text token separates two other strings; a string that holds
        its text itself goes to the library alone.
        """
        merge, plain = self._merge, []
        for text in texts:
            if text.isascii() and text.lstrip(" ").isalpha() and (text[0] != " " or text[1] != " "):
                word = text.replace(" ", "\u0120") if self.keeps_spaces else text.lower()
                yield text, array("I", [x.id for x in merge(word)]).tobytes()
            elif END_OF_TEXT not in text:
                plain.append(text)
        for at in range(0, len(plain), 1000):
            some = plain[at : at + 1000]
            raw = self.encode_whole(END_OF_TEXT.join(some))
            ids = np.frombuffer(raw, dtype="<u4")
            start = 0
            for text, end in zip(some, [*np.flatnonzero(ids == self._end).tolist(), len(ids)], strict=True):
                yield text, raw[4 * start : 4 * end]
                start = end + 1
        for text in texts:
            if END_OF_TEXT in text:
                yield text, self.encode_whole(text)


@cache
def library_encoder(path: str) -> LibraryEncoder:
    """One encoder per worker process and vocabulary."""
    os.environ.setdefault("RAYON_NUM_THREADS", "1")
    return LibraryEncoder(path)


def slices(texts: Iterable[str], chars: int = 2_000_000) -> Iterator[tuple[int, int]]:
    """(start, stop) of runs of texts that hold at most ``chars`` characters, or one text."""
    start, held, i = 0, 0, -1
    for i, text in enumerate(texts):
        if held and held + len(text) > chars:
            yield start, i
            start, held = i, 0
        held += len(text)
    if start <= i:
        yield start, i + 1
