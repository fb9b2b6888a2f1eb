"""Small rows that the tests of the language-model operators share."""

from __future__ import annotations

import os
import random

import pytest

# Made-up documents: nulls, empty, white space only, repeats, very long, symbols.
ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "One two",
    "one two three four",
    "one two three four",
    "a  b   c \n d",
    " lead　and trail  ",
    "<|endoftext|> it's 12,345!! é́ 한글 \U0001f642",
    "word " * 30_000,
    "x" * 20_000,
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i, t, "en", i) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING, score INT").repartition(3)


@pytest.fixture(scope="session")
def labelled(spark):
    """Made-up documents: good prose, symbol junk, and prose with insults."""
    draw = random.Random(5)
    words = [a + b for a in ("ta", "re", "lin", "so", "mu") for b in ("ron", "te", "la", "vis")]
    rows = []
    for i in range(1200):
        text = [draw.choice(words) for _ in range(draw.randint(20, 60))]
        good, toxic = int(i % 4 != 1), int(i % 5 == 2)
        if not good:
            text = [w + "###" for w in text]
        if toxic:
            text[3] = text[9] = "idiot"
        rows.append((i, " ".join(text), good, toxic))
    table = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, quality INT, toxic INT")
    return table.select("doc_id", "text"), table.select("doc_id", "quality", "toxic")


@pytest.fixture(scope="session")
def vocabularies() -> str:
    return os.environ["TOKENIZER_DIR"]
