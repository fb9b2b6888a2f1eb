"""Encoding, token files and packing against the tokenizers library."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from pairforge.llm.bpe import encode_and_decode, transducer
from pairforge.llm.packing import Capacity, best_fit, pack_pieces, token_pieces
from pairforge.llm.token_files import pack, read_token_files, unpack, write_token_files
from pairforge.llm.vocab import LibraryEncoder, library_encoder
from tests.llm.conftest import ODD_TEXTS

BYTES, WORDS = "byte_bpe_50k.json", "word_bpe_49k.json"


def library_ids(folder: str, name: str, text: str | None) -> list[int]:
    return Tokenizer.from_file(f"{folder}/{name}").encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_chunks_give_the_ids_of_whole_texts(vocabularies, name):
    draw = random.Random(3)
    texts = [x or "" for x in ODD_TEXTS] + [
        "".join(draw.choice("etaoin shr\n\t'\"é한🙂.,-=") for _ in range(300)) for _ in range(200)
    ]
    library = Tokenizer.from_file(f"{vocabularies}/{name}")
    coders = [library_encoder(f"{vocabularies}/{name}")]
    if name == BYTES:
        coders.append(transducer(f"{vocabularies}/{name}"))
    want = [x.ids for x in library.encode_batch(texts, add_special_tokens=False)]
    for coder in coders:
        assert [np.frombuffer(x, "<u4").tolist() for x in coder.encode(texts)] == want


def test_transducer_streams_long_pieces(vocabularies):
    coder = transducer(f"{vocabularies}/{BYTES}")
    text = "".join(random.Random(1).choice("abcdeilnost") for _ in range(20_000))
    ids = np.frombuffer(coder.encode_whole(text), "<u4").tolist()
    assert ids == library_ids(vocabularies, BYTES, text)
    assert "".join(coder.decode(ids, at_once=7)) == text


def test_round_trip_of_odd_rows(odd_docs, vocabularies):
    rows = encode_and_decode(odd_docs, f"{vocabularies}/{BYTES}").collect()
    assert {r["doc_id"]: r["decoded"] for r in rows} == {i: t or "" for i, t in enumerate(ODD_TEXTS)}
    assert encode_and_decode(odd_docs.limit(0), f"{vocabularies}/{BYTES}").count() == 0


@pytest.mark.parametrize("n", [0, 1, 1023, 1024, 1025, 5000])
@pytest.mark.parametrize("top", [1, 2, 50_000, 2**40, 2**64 - 1])
def test_words_unpack_to_the_same_ids(n, top):
    ids = np.random.default_rng(n).integers(0, top, n, dtype=np.uint64, endpoint=True)
    ids[::3] = 0
    assert (unpack(pack(ids)) == ids).all()


def test_token_files_of_odd_rows(spark, odd_docs, vocabularies, tmp_dir):
    write_token_files(odd_docs, f"{tmp_dir}/files", f"{vocabularies}/{BYTES}")
    start = 0
    for row in read_token_files(spark, f"{tmp_dir}/files").orderBy("doc_id").collect():
        want = [*library_ids(vocabularies, BYTES, ODD_TEXTS[row["doc_id"]]), 0]
        assert (row["start"], row["n_tokens"]) == (start, len(want))
        assert np.frombuffer(row["ids"], "<u4").tolist() == want
        start += len(want)
    write_token_files(odd_docs.limit(0), f"{tmp_dir}/none", f"{vocabularies}/{BYTES}")
    assert read_token_files(spark, f"{tmp_dir}/none").count() == 0


def test_best_fit_respects_every_capacity():
    lengths = np.random.default_rng(2).integers(1, 100, 2000)
    room = Capacity(tokens=100, documents=3, attention=6000)
    bins, offsets = best_fit(lengths, room)
    assert np.bincount(bins, weights=lengths).max() <= 100
    assert np.bincount(bins).max() <= 3
    assert np.bincount(bins, weights=lengths**2)[np.bincount(bins) > 1].max() <= 6000
    for b in range(bins.max() + 1):
        mine = np.flatnonzero(bins == b)
        mine = mine[np.argsort(offsets[mine])]
        assert offsets[mine].tolist() == [0, *np.cumsum(lengths[mine])[:-1]]


def test_packing_of_odd_rows(odd_docs, vocabularies):
    pieces = token_pieces(odd_docs, f"{vocabularies}/{WORDS}")
    rows = pack_pieces(pieces, 2).collect()
    for i, text in enumerate(ODD_TEXTS):
        mine = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        ids = np.concatenate([np.frombuffer(r["ids"], "<u4") for r in mine]).tolist()
        assert ids == [*library_ids(vocabularies, WORDS, text), 0]
        assert all(r["length"] == 2048 for r in mine[:-1])
    assert pack_pieces(pieces.limit(0), 1).count() == 0


def test_punctuation_adds_no_words_to_the_memo(vocabularies):
    path = f"{vocabularies}/byte_bpe_50k.json"
    coder, text = LibraryEncoder(path), "two one, two. two! one? two.\none,\ntwo"
    assert np.frombuffer(coder.encode([text])[0], "<u4").tolist() == library_ids(vocabularies, "byte_bpe_50k.json", text)
    assert set(coder._memo) == {"two", "one", " two", " one", ",", ".", "!", "?", "\n"}
