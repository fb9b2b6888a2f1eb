"""Aligned tokens against a plain version that works on the bytes of whole texts."""

from __future__ import annotations

import random
from bisect import bisect_left
from collections import Counter
from itertools import accumulate

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pairforge.llm import alignment
from pairforge.llm.alignment import align_documents, distinct, with_link_counts
from pairforge.llm.bpe import printable_bytes
from tests.llm.conftest import ODD_TEXTS


def plain_groups(text: str, a: Tokenizer, b: SentencePieceProcessor) -> list[tuple[list[int], list[int]]]:
    """Groups of one text, straight from its definition."""
    if not text:
        return []
    byte_of, want = printable_bytes(), (" " + text).encode()
    ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    bytes_a = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in ids_a]
    names = [b.id_to_piece(i) for i in ids_b]
    bytes_b = [
        bytes([int(x[3:5], 16)]) if b.is_byte(i) else x.replace("▁", " ").encode()
        for i, x in zip(ids_b, names, strict=True)
    ]
    if b"".join(bytes_a) != want or b"".join(bytes_b) != want:
        return []
    ends_a, ends_b = (list(accumulate(map(len, x))) for x in (bytes_a, bytes_b))
    common = sorted(set(ends_a) & set(ends_b))
    groups = [([], []) for _ in common]
    for side, ids, ends in ((0, ids_a, ends_a), (1, ids_b, ends_b)):
        for i, end in zip(ids, ends, strict=True):
            groups[bisect_left(common, end)][side].append(i)
    return groups


def plain_alignment(texts: list[str], a: Tokenizer, b: SentencePieceProcessor) -> list[tuple]:
    grouped = [plain_groups(x, a, b) for x in texts]
    links = [[(x, y) for xs, ys in groups for x in xs for y in ys] for groups in grouped]
    counts = Counter(pair for mine in links for pair in set(mine))
    most = {}
    for (x, _), n in counts.items():
        most[x] = max(n, most.get(x, 0))
    return [
        (
            sum(len(x) for x, _ in groups),
            sum(len(y) for _, y in groups),
            len(groups),
            len(mine),
            sum(counts[x] == most[x[0]] for x in mine),
            sum(counts[x] for x in mine),
            ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups),
        )
        for groups, mine in zip(grouped, links, strict=True)
    ]


def test_equals_plain_version(spark, vocabularies):
    draw = random.Random(6)
    signs = ["ta", "ron", " ", " ", "  ", "\n", "\n ", "é", "漢字", "🙂", "한글", "'s", "12", "<|endoftext|>", "́", "\x85", ".", "\t"]
    texts = [x or "" for x in ODD_TEXTS] + ["a▁b", "▁", "x ▁ y ", "<s> <0x0A>", "a\0b", " ", "\n"]
    texts += ["".join(draw.choices(signs, k=draw.randint(1, 60))) for _ in range(400)]
    a = Tokenizer.from_file(f"{vocabularies}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    want = plain_alignment(texts, a, SentencePieceProcessor(model_file=f"{vocabularies}/piece_bpe_32k.model"))
    rows = [(i, x or None, "clash", 1) for i, x in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, groups string, chunk int").repartition(5)
    files = f"{vocabularies}/byte_bpe_50k.json", f"{vocabularies}/piece_bpe_32k.model"
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    found = {r["doc_id"]: tuple(r[x] for x in names) for r in with_link_counts(*align_documents(docs, *files)).collect()}
    assert [found[i] for i in range(len(texts))] == want
    assert with_link_counts(*align_documents(docs.limit(0), *files)).count() == 0


def test_distinct_numbers():
    for values in ([], [0], [5, 0, 5, 3, 0], [7] * 4):
        assert distinct(np.array(values, dtype=np.int64)).tolist() == sorted(set(values))


def test_common_words_stay_known(vocabularies, monkeypatch):
    monkeypatch.setattr(alignment, "MEMO_WORDS", 2)
    coder = alignment.Aligner(f"{vocabularies}/byte_bpe_50k.json", f"{vocabularies}/piece_bpe_32k.model")
    at = coder.numbers([" one", " two", " three"])
    before = coder.known.take(at)
    asked, align = [], coder.align
    monkeypatch.setattr(coder, "align", lambda words: asked.extend(words) or align(words))
    at = coder.numbers([" four", " two"])
    after = coder.known.take(at)
    assert asked == [" four"]
    assert after.texts[1] == before.texts[1]
