"""SentencePiece coding in merge rounds against the sentencepiece library."""

from __future__ import annotations

import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from pairforge.llm.piece_rounds import encode_and_decode_pieces, piece_coder
from tests.llm.conftest import ODD_TEXTS


@pytest.fixture(scope="module")
def model(vocabularies):
    return f"{vocabularies}/piece_bpe_32k.model"


def texts(library: SentencePieceProcessor) -> list[str]:
    """Made-up texts: symbols, runs of spaces, words without borders, and chains of real pieces."""
    draw = random.Random(4)
    pieces = [library.id_to_piece(i) for i in range(259, library.get_piece_size())]
    found = [" ", "<s></s><0x0A>", "atile" * 300, " " * 47 + "漢", "a" + " " * 33 + "b", "▁▁a"]
    found += ["".join(draw.choices("etaoin shr\n\t'é한🙂.,-=▁  漢0123\0", k=200)) for _ in range(300)]
    found += ["".join(draw.choices("abcdefghilmnoprstu", k=2000)) for _ in range(20)]
    found += ["".join(draw.choices(pieces, k=100)) for _ in range(300)]
    return found + [draw.choice("ab. ") * draw.randint(1, 200) + " " * draw.randint(0, 70) + "x" for _ in range(200)]


def test_rounds_give_the_ids_of_the_library(model):
    library, coder = SentencePieceProcessor(model_file=model), piece_coder(model)
    for text, raw in zip(made := texts(library), coder.encode(made), strict=True):
        ids = library.encode(text)
        assert np.frombuffer(raw, "<u4").tolist() == ids
        assert coder.decode(ids) == library.decode(ids)


def test_odd_rows(odd_docs, model):
    library = SentencePieceProcessor(model_file=model)
    rows = encode_and_decode_pieces(odd_docs, model).collect()
    want = {i: library.encode(t or "") for i, t in enumerate(ODD_TEXTS)}
    assert {r["doc_id"]: r["ids"] for r in rows} == want
    assert {r["doc_id"]: r["decoded"] for r in rows} == {i: library.decode(x) for i, x in want.items()}
    assert encode_and_decode_pieces(odd_docs.limit(0), model).count() == 0
