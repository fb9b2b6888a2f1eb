"""Summaries in rounds against a plain-Python version, and failing calls."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from pairforge.operators.generate import Lead3
from pairforge.operators.prompts import Prompt
from pairforge.plans import catalog
from pairforge.plans.long_documents import long_summarize_job, summarize_in_rounds, text_parts
from pairforge.sources.pairs_csv import read_pairs_csv
from pairforge.sources.tables import read_table
from tests import brute
from tests.backends import Scripted


def plain_parts(text: str, template: str, limit: int) -> list[str]:
    """Parts by trying every end from the longest back."""
    parts = []
    while text:
        for ends in (
            [i for i in range(1, len(text) + 1) if text[i - 1] in ".!?\n" or i == len(text)],
            [m.end() for m in brute.TOKEN.finditer(text)],
        ):
            fits = [i for i in ends if len(brute.tokens(brute.chat_prompt(brute.render(template, text[:i])))) <= limit]
            if fits:
                break
        parts.append(text[: fits[-1]])
        text = text[fits[-1] :]
    return parts


@pytest.mark.parametrize("template", ["Sum up: {document}", "{document}\nin {document}short", "a {{b}} {document} c"])
def test_parts_are_the_longest_that_fit(template):
    draw = random.Random(9)
    prompt = Prompt(tuple(brute.parse_template(template)[2]))
    for _ in range(150):
        text = "".join(draw.choices(["ab", " ", " ", "\n", ".", "3.5", "! ", "　", "\t"], k=draw.randint(0, 120)))
        assert text_parts(text, prompt, 16) == plain_parts(text, template, 16)


def test_template_without_room():
    with pytest.raises(ValueError, match="no room"):
        text_parts("some text", Prompt(("one two three four ", "")), 4)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_long_file_gets_its_summary(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    template = read_table(spark, base, "prompt_templates").where("is_default").first()["template"]
    dropped = catalog.summarize_job_result(spark, base).where("status in ('too_long', 'no_room')").select("doc_id")
    docs = catalog.json_corpus_scan(spark, base).join(dropped, "doc_id").collect()
    out = {r["doc_id"]: r for r in catalog.long_summarize_job(spark, base).collect()}
    assert set(out) == {r["doc_id"] for r in docs} and out
    prompt = Prompt(tuple(brute.parse_template(template)[2]))
    for doc in docs:
        text, calls, rounds, first = doc["document"], 0, 0, None
        while True:
            answers = [brute.lead3(x).strip() for x in text_parts(text, prompt)]
            calls, rounds, first = calls + len(answers), rounds + 1, first or answers
            if len(answers) == 1 or not any(answers):
                break
            text = "\n".join(line.removeprefix("- ") for x in answers if x for line in x.split("\n"))
        status = "ok" if answers[0] else "empty"
        want = (doc["doc_id"], rounds, calls, first, status, answers[0] or None)
        assert tuple(out[doc["doc_id"]]) == want


def test_failed_call_loses_only_its_file(spark, tmp_dir):
    # Made-up documents; the test backend fails where it reads RAISE.
    long = "One sentence here. " * 30
    rows = [("a", long), ("b", long + "RAISE now. " + long), ("c", ". " * 200)]
    docs = spark.createDataFrame(rows, "doc_id string, document string")
    found = summarize_in_rounds(docs, Scripted(), Prompt(("Sum up: ", "")), tmp_dir, part_tokens=40)
    status = {r["doc_id"]: r["status"] for r in found.collect()}
    assert status == {"a": "ok", "b": "error", "c": "empty"}
    calls = spark.read.parquet(f"{tmp_dir}/calls")
    assert calls.where("gen_error is not null").count() == 1
    # Prompt and answer stay within the limit.
    assert calls.where(F.col("max_new_tokens") < 2000 - 40).count() == 0


def test_pair_file(spark, sf001, tmp_dir):
    files, templates = (read_table(spark, sf001, x) for x in ("report_files", "prompt_templates"))
    out = long_summarize_job(files, templates, Lead3(), tmp_dir)
    pairs = {tuple(r) for r in read_pairs_csv(spark, out.pairs_path).collect()}
    want = out.documents.join(out.result.where("status = 'ok'"), "doc_id").select("document", "summary")
    assert pairs == {tuple(r) for r in want.collect()} and pairs
