"""Chat format: message lists and their rendering with turn markers.

The markers follow the Gemma 2 chat layout: ``<bos>`` once, then per message
``<start_of_turn>{role}`` LF content ``<end_of_turn>`` LF, with the content
stripped, and optionally an opening ``<start_of_turn>model`` LF for
generation. Roles are 'user' and 'model'; 'assistant' is renamed 'model'.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from pairforge.functions.text import strip_ws


@dataclass(frozen=True)
class ChatFormat:
    """Turn markers of a chat model (defaults: the Gemma 2 layout)."""

    bos: str = "<bos>"
    start: str = "<start_of_turn>"
    end: str = "<end_of_turn>"
    eos: str = "<eos>"
    user_role: str = "user"
    model_role: str = "model"


GEMMA = ChatFormat()


def message(role: str, content: Column) -> Column:
    return F.struct(F.lit(role).alias("role"), content.alias("content"))


def messages(user: Column, model: Column | None = None, fmt: ChatFormat = GEMMA) -> Column:
    """ARRAY<STRUCT<role, content>>: one user turn, or user then model."""
    turns = [message(fmt.user_role, user)]
    if model is not None:
        turns.append(message(fmt.model_role, model))
    return F.array(*turns)


def turn(role: str | Column, content: Column, fmt: ChatFormat = GEMMA) -> Column:
    """One rendered turn; the content is stripped of white space."""
    role_col = F.lit(role) if isinstance(role, str) else role
    return F.concat(F.lit(fmt.start), role_col, F.lit("\n"), strip_ws(content), F.lit(fmt.end + "\n"))


def user_prompt(prompt: Column, fmt: ChatFormat = GEMMA, add_generation_prompt: bool = False) -> Column:
    """Chat text of a one-turn generation request."""
    text = F.concat(F.lit(fmt.bos), turn(fmt.user_role, prompt, fmt))
    if add_generation_prompt:
        text = F.concat(text, F.lit(fmt.start + fmt.model_role + "\n"))
    return text


def training_text(prompt: Column, summary: Column, fmt: ChatFormat = GEMMA) -> Column:
    """Chat text of a training example: the user turn, then the model turn."""
    return F.concat(F.lit(fmt.bos), turn(fmt.user_role, prompt, fmt), turn(fmt.model_role, summary, fmt))


def render_messages(msgs: Column, fmt: ChatFormat = GEMMA) -> Column:
    """Render an ARRAY<STRUCT<role, content>> that already passed validation."""
    return F.concat(
        F.lit(fmt.bos),
        F.array_join(F.transform(msgs, lambda m: turn(m["role"], m["content"], fmt)), ""),
    )
