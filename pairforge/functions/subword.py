"""Subword tokenizers (SentencePiece) as Arrow-batched pandas UDFs.

The white-space tokenizer is native; a model's own subword vocabulary needs
the library. Each Python worker loads a vocabulary once and keeps it; rows
arrive in Arrow batches and are encoded a batch at a time. The UDFs are
marked nondeterministic so that Catalyst plans each one once even when its
result is both filtered on and projected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

# Ids take far more memory than their texts, so only those of a few texts are held at once.
TEXTS_AT_ONCE = 64

_LOADED: dict[str, object] = {}


@dataclass(frozen=True)
class SentencePiece:
    """A SentencePiece vocabulary file; ``add_bos`` counts one begin-of-sequence token."""

    model_path: str
    add_bos: bool = True

    def with_bos(self, add_bos: bool) -> SentencePiece:
        return SentencePiece(self.model_path, add_bos)

    def eos_id(self) -> int:
        return int(self.processor().eos_id())

    def processor(self):
        proc = _LOADED.get(self.model_path)
        if proc is None:
            import sentencepiece as spm

            proc = spm.SentencePieceProcessor(model_file=self.model_path)
            _LOADED[self.model_path] = proc
        return proc

    def encode(self, texts: list[str | None]) -> Iterator[list[int] | None]:
        """The ids of each text in turn; null stays null."""
        proc = self.processor()
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            some = texts[start : start + TEXTS_AT_ONCE]
            present = [t for t in some if t is not None]
            ids = iter(proc.encode(present, add_bos=self.add_bos) if present else [])
            yield from (next(ids) if t is not None else None for t in some)


def subword_count(col: Column, tokenizer: SentencePiece) -> Column:
    """Number of subword tokens per text (BOS included when the tokenizer adds it)."""

    @F.pandas_udf(IntegerType())
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            ids = tokenizer.encode(texts.tolist())
            yield pd.Series([len(x) if x is not None else None for x in ids], dtype="Int32")

    return count.asNondeterministic()(col)


def subword_ids(col: Column, tokenizer: SentencePiece, max_tokens: int | None = None) -> Column:
    """Token ids per text, cut to the first ``max_tokens`` when given."""

    @F.pandas_udf(ArrayType(IntegerType()))
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            ids = tokenizer.encode(texts.tolist())
            yield pd.Series([x[:max_tokens] if x is not None and max_tokens else x for x in ids])

    return encode.asNondeterministic()(col)
