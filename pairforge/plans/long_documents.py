"""Summaries of documents that don't fit into one model call.

A document is cut at sentence ends into parts that leave room for an answer.
The parts are summarized, their summaries form the next text, and so on until
one call holds the whole text. Each round is one Spark job over all documents
that are still open, and its calls are stored before anything reads them.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairforge.functions.text import TOKEN_REGEX
from pairforge.operators.gate import MAX_LENGTH, generation_budget
from pairforge.operators.generate import generate, new_text, row_seed
from pairforge.operators.prompts import Prompt
from pairforge.plans.summarize import gated_prompts
from pairforge.session import ship_package
from pairforge.sources.corpus import scan_corpus
from pairforge.sources.pairs_csv import write_pairs_csv

PART_TOKENS = 1900
# Answers are far shorter than what they answer, so this is never reached by a
# model that keeps to its limit; documents still open then count as errors.
MAX_ROUNDS = 20

_TOKEN = re.compile(TOKEN_REGEX)
_SENTENCE_END = re.compile(r"[.!?\n]")


def text_parts(text: str, prompt: Prompt, limit: int = PART_TOKENS) -> list[str]:
    """Successive parts of a text whose chat prompts have at most ``limit`` tokens.

    Each part is the longest that ends with a sentence, a line or the text; if
    none fits, the longest that ends with a whole token.
    """
    parts, start = [], 0
    while start < len(text):
        # A prompt has at least its part's tokens, so no part reaches beyond these.
        tokens = list(islice(_TOKEN.finditer(text, start), limit + 1))
        stop = tokens[limit].start() if len(tokens) > limit else len(text)
        ends = [x.end() for x in _SENTENCE_END.finditer(text, start, stop)]
        if stop == len(text):
            ends.append(stop)
        for choice in (ends, [x.end() for x in tokens]):
            fitting = bisect_right(choice, limit, key=lambda end: prompt.n_tokens(text[start:end]))
            if fitting:
                break
        else:
            raise ValueError(f"the prompt template leaves no room for text within {limit} tokens")
        parts.append(text[start : choice[fitting - 1]])
        start = choice[fitting - 1]
    return parts


def _parts(text: Column, prompt: Prompt, limit: int) -> Column:
    @F.pandas_udf("array<string>")
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_parts(x, prompt, limit) for x in texts])

    return cut.asNondeterministic()(text)


def summarize_in_rounds(
    docs: DataFrame,
    backend,
    prompt: Prompt,
    out_dir: str,
    part_tokens: int = PART_TOKENS,
    max_length: int = MAX_LENGTH,
    seed: int = 42,
    batch_size: int = 8,
    partitions: int | None = None,
) -> DataFrame:
    """``(doc_id, n_rounds, n_calls, part_summaries, status, summary)`` of ``(doc_id, document)`` rows.

    A round with one part, or with only empty answers, is a document's last and
    its first answer is the summary. ``part_summaries`` are the first round's
    answers. A document with a failed call gets status 'error' and goes no
    further; the others go on. Calls are stored under ``out_dir/calls``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select("doc_id", F.col("document").alias("text"))
    for number in range(1, MAX_ROUNDS + 1):
        parts = texts.select("doc_id", F.posexplode(_parts(F.col("text"), prompt, part_tokens)).alias("part", "document"))
        if partitions:
            parts = parts.repartition(partitions, "doc_id", "part")
        _, room, _ = generation_budget(prompt.column(F.col("document")), max_length)
        key = F.concat_ws(":", "doc_id", F.lit(number), "part")
        calls = parts.withColumns({"max_new_tokens": room, "seed": row_seed(seed, key)})
        path = f"{out_dir}/calls/round={number}"
        generate(calls, backend, prompt, batch_size=batch_size).write.mode("overwrite").parquet(path)
        answer = F.struct("part", new_text().alias("text"))
        answers = spark.read.parquet(path).groupBy("doc_id").agg(F.sort_array(F.collect_list(answer)).alias("answers"))
        answers = answers.select("doc_id", F.col("answers.text").alias("answers")).withColumns(
            {
                "failed": F.exists("answers", lambda x: x.isNull()),
                "last": (F.size("answers") == 1) | F.forall("answers", lambda x: x == ""),
            }
        )
        path = f"{out_dir}/rounds/round={number}"
        answers.write.mode("overwrite").parquet(path)
        lines = F.flatten(F.transform(F.filter("answers", lambda x: x != ""), lambda x: F.split(x, "\n")))
        text = F.array_join(F.transform(lines, lambda x: F.regexp_replace(x, "^- ", "")), "\n")
        texts = spark.read.parquet(path).where("not failed and not last").select("doc_id", text.alias("text"))
        if texts.isEmpty():
            break
    rounds = spark.read.parquet(f"{out_dir}/rounds")
    final = F.max_by(F.struct("answers", "failed", "last"), "round")
    found = rounds.groupBy("doc_id").agg(
        F.max("round").cast("int").alias("n_rounds"),
        F.sum(F.size("answers")).cast("int").alias("n_calls"),
        F.min_by("answers", "round").alias("part_summaries"),
        final.alias("final"),
    )
    summary = F.col("final.answers")[0]
    status = F.when(F.col("final.failed") | ~F.col("final.last"), "error").when(summary == "", "empty").otherwise("ok")
    return found.select(
        "doc_id",
        "n_rounds",
        "n_calls",
        "part_summaries",
        status.alias("status"),
        F.when(status == "ok", summary).alias("summary"),
    )


@dataclass
class LongSummaries:
    """The result per long document, and where the documents and their pairs lie."""

    result: DataFrame
    documents: DataFrame
    pairs_path: str


def long_summarize_job(
    files: DataFrame,
    templates: DataFrame,
    backend,
    out_dir: str,
    template_id: int | None = None,
    partitions: int | None = None,
    **rounds,
) -> LongSummaries:
    """Summarize the valid files that the summarize job drops as 'too_long' or 'no_room'.

    Writes the documents, every call, the result and the pair CSV of 'ok' rows
    under ``out_dir``. ``partitions`` deals documents and calls to that many tasks.
    """
    spark = files.sparkSession
    prompt = Prompt.load(templates, template_id)
    valid = scan_corpus(files.select("path", "body")).where("status = 'ok'").select("doc_id", "document")
    long = gated_prompts(valid, prompt).where("pre_status is not null").select("doc_id", "document")
    if partitions:
        long = long.repartition(partitions, "doc_id")  # few files are long, so little moves
    long.write.mode("overwrite").option("compression", "zstd").parquet(f"{out_dir}/documents")
    documents = spark.read.parquet(f"{out_dir}/documents")
    result = summarize_in_rounds(documents, backend, prompt, out_dir, partitions=partitions, **rounds)
    result.write.mode("overwrite").parquet(f"{out_dir}/result")
    result = spark.read.parquet(f"{out_dir}/result")
    pairs = documents.join(result.where("status = 'ok'").select("doc_id", "summary"), "doc_id")
    write_pairs_csv(pairs, f"{out_dir}/pairs")
    return LongSummaries(result, documents, f"{out_dir}/pairs")
