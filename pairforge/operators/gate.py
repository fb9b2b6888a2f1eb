"""Token counting, the input gate and the generation budget."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairforge.functions.chat import GEMMA, ChatFormat, user_prompt
from pairforge.functions.templates import render
from pairforge.functions.text import count_tokens

MAX_INPUT_LENGTH = 2000
MAX_LENGTH = 2000


def n_tokens(document: Column) -> Column:
    """Tokens the input gate sees: white-space tokens plus one for BOS."""
    return (count_tokens(document) + F.lit(1)).cast("int")


def with_token_count(docs: DataFrame, col: str = "document") -> DataFrame:
    """Add ``n_tokens`` to each row."""
    return docs.withColumn("n_tokens", n_tokens(F.col(col)))


def within_budget(docs: DataFrame, max_input_length: int = MAX_INPUT_LENGTH) -> DataFrame:
    """Keep rows with ``n_tokens <= max_input_length``; longer ones are dropped, never cut."""
    return docs.where(F.col("n_tokens") <= F.lit(max_input_length))


def chat_prompt(
    parts: Column, document: Column, fmt: ChatFormat = GEMMA, add_generation_prompt: bool = False
) -> Column:
    """The chat prompt of a document rendered into template ``parts``."""
    return user_prompt(render(parts, document), fmt, add_generation_prompt)


def generation_budget(prompt: Column, max_length: int = MAX_LENGTH) -> tuple[Column, Column, Column]:
    """(prompt_tokens, max_new_tokens, status) for a rendered chat prompt.

    The BOS marker is already part of the first token, so none is added.
    status is 'no_room' when nothing is left for the answer, else 'ok'.
    """
    prompt_tokens = count_tokens(prompt)
    max_new = (F.lit(max_length) - prompt_tokens).cast("int")
    status = F.when(max_new <= 0, F.lit("no_room")).otherwise(F.lit("ok"))
    return prompt_tokens, max_new, status
