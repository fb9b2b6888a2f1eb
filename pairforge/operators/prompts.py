"""One prompt template with its chat format, for columns and for plain text.

Model stages get each document once and render its prompt themselves, so a
prompt is needed on both sides: as a native column for counting and joining,
and as a plain function inside Python workers. Both give the same text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairforge.functions.chat import GEMMA, ChatFormat, user_prompt
from pairforge.functions.templates import render
from pairforge.functions.text import TOKEN_REGEX
from pairforge.operators.templates import template_parts

_TOKEN = re.compile(TOKEN_REGEX)


@dataclass(frozen=True)
class Prompt:
    """The literal parts of a template around its document slots, and the chat markers."""

    parts: tuple[str, ...]
    fmt: ChatFormat = GEMMA
    add_generation_prompt: bool = False

    @classmethod
    def load(cls, templates: DataFrame, template_id: int | None = None, **chat) -> Prompt:
        """A template of the table, the default one without an id; one that doesn't render is an error."""
        parts = templates.sparkSession.range(1).select(template_parts(templates, template_id)).first()[0]
        if parts is None:
            raise ValueError("no such prompt template")
        return cls(tuple(parts), **chat)

    def rendered(self, document: Column) -> Column:
        """The template with the document in it."""
        return render(F.array(*map(F.lit, self.parts)), document)

    def column(self, document: Column) -> Column:
        """The chat prompt of a document column."""
        return user_prompt(self.rendered(document), self.fmt, self.add_generation_prompt)

    def text(self, document: str) -> str:
        """The chat prompt of one document."""
        fmt = self.fmt
        prompt = f"{fmt.bos}{fmt.start}{fmt.user_role}\n{document.join(self.parts).strip()}{fmt.end}\n"
        return f"{prompt}{fmt.start}{fmt.model_role}\n" if self.add_generation_prompt else prompt

    def n_tokens(self, document: str) -> int:
        """White-space tokens of the chat prompt of one document."""
        return len(_TOKEN.findall(self.text(document)))
