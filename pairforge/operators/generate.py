"""Batch generation through a pluggable model backend.

A backend is a small picklable object whose ``load()`` returns a batch
function. The function takes a pandas frame with the columns ``prompt``,
``document``, ``max_new_tokens`` and ``seed`` and returns one output per row:
the prompt echo followed by the completion, as chat models return it, so the
same echo stripping applies to every backend. Each Python worker loads a
backend once and keeps it for all later tasks.

Generation runs in ``mapInPandas``: rows stream through in Arrow batches and
are handed to the model in batches of ``batch_size``. A failing batch is
retried row by row so that a bad row loses only itself. Each document enters
Python once; its prompt is made there, and the echo is cut off before the reply
leaves, so no second copy of the text is moved or stored.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pairforge.functions.text import strip_ws
from pairforge.operators.prompts import Prompt
from pairforge.session import bound_batches, ship_package

BatchFn = Callable[[pd.DataFrame], Sequence[str]]

_LOADED: dict[object, BatchFn] = {}


@dataclass(frozen=True)
class SamplingParams:
    """Sampling settings handed to neural backends (the defaults of the summarizer)."""

    temperature: float = 0.4
    do_sample: bool = True
    top_k: int = 50
    top_p: float = 0.95


_LEAD_RUNS = re.compile(r"[^.!?\n]+")


def lead3_text(document: str) -> str:
    """Up to three leading sentences as '- ' lines of at most 50 characters.

    Sentences are maximal runs of characters other than '.', '!', '?' and LF,
    trimmed of spaces; empty ones are skipped. Each is cut to 48 code points.
    """
    lines: list[str] = []
    for match in _LEAD_RUNS.finditer(document):
        run = match.group().strip(" ")
        if run:
            lines.append(run[:48].rstrip(" "))
            if len(lines) == 3:
                break
    return "\n".join("- " + line for line in lines)


def _lead3_batch(rows: pd.DataFrame) -> list[str]:
    return [p + lead3_text(d) for p, d in zip(rows["prompt"], rows["document"], strict=True)]


@dataclass(frozen=True)
class Lead3:
    """Deterministic stand-in model: echoes the prompt, then the lead-3 summary.

    It ignores sampling settings and seeds; it exists so that the whole
    generation path can be run and checked without model weights.
    """

    name: str = "lead3"
    params: SamplingParams = SamplingParams()

    def load(self) -> BatchFn:
        return _lead3_batch


def _backend_fn(backend) -> BatchFn:
    fn = _LOADED.get(backend)
    if fn is None:
        fn = backend.load()
        _LOADED[backend] = fn
    return fn


def row_seed(seed: int, key: Column) -> Column:
    """A per-row generation seed, so retried tasks sample the same output."""
    return F.xxhash64(F.lit(seed), key)


def generate(
    rows: DataFrame,
    backend,
    prompt: Prompt,
    on_error: str = "record",
    batch_size: int = 8,
    skip_col: str | None = None,
) -> DataFrame:
    """Add ``reply``, ``echoed``, ``prompt_chars`` and ``gen_error`` to rows with document/max_new_tokens/seed.

    ``reply`` is the output, without the prompt where it starts with it
    (``echoed``); :func:`completion` and :func:`whole_output` read it.
    ``on_error='record'`` keeps going and stores the error of a failing row
    (its ``reply`` is null); ``on_error='raise'`` fails the job on the
    first error. A backend that cannot load always fails the job. Rows whose
    ``skip_col`` is not null pass through without a model call and without
    their document, which lets one pass carry gated and ungated rows alike.
    """
    if on_error not in ("record", "raise"):
        raise ValueError(f"on_error must be 'record' or 'raise', not {on_error!r}")
    if skip_col:
        rows = rows.withColumn("document", F.when(F.col(skip_col).isNull(), F.col("document")))
    schema = StructType(list(rows.schema.fields))
    schema.add("reply", "string").add("echoed", "boolean").add("prompt_chars", "integer").add("gen_error", "string")
    raise_errors = on_error == "raise"
    ship_package(rows.sparkSession)
    bound_batches(rows.sparkSession)

    def answers(fn: BatchFn, chunk: pd.DataFrame) -> Iterator[tuple[str | None, str | None]]:
        """(output, error) of each row; after a failure the rows are tried one by one."""
        try:
            found = list(fn(chunk))
            if len(found) != len(chunk):
                raise RuntimeError(f"backend returned {len(found)} outputs for {len(chunk)} rows")
            yield from ((x, None) for x in found)
        except Exception as exc:
            if len(chunk) > 1:
                for i in range(len(chunk)):
                    yield from answers(fn, chunk.iloc[i : i + 1])
            elif raise_errors:
                raise
            else:
                yield None, f"{type(exc).__name__}: {exc}"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in batches:
            todo = whole[whole[skip_col].isna()] if skip_col else whole
            out = whole.assign(reply=None, echoed=None, prompt_chars=None, gen_error=None)
            if len(todo):
                fn = _backend_fn(backend)
                todo = todo.assign(prompt=[prompt.text(x) for x in todo["document"]])
                chunks = (todo.iloc[i : i + batch_size] for i in range(0, len(todo), batch_size))
                found = [x for chunk in chunks for x in answers(fn, chunk)]
                echoed = [o is not None and o.startswith(p) for p, (o, _) in zip(todo["prompt"], found, strict=True)]
                sizes = [len(x) for x in todo["prompt"]]
                replies = [o[n:] if e else o for n, e, (o, _) in zip(sizes, echoed, found, strict=True)]
                columns = {"reply": replies, "echoed": echoed, "prompt_chars": sizes, "gen_error": [e for _, e in found]}
                for name, values in columns.items():
                    out.loc[todo.index, name] = pd.Series(values, index=todo.index, dtype=object)
            yield out

    return rows.mapInPandas(run, schema)


def whole_output(prompt: Column) -> Column:
    """The backend's output of a generation table, prompt echo included."""
    return F.when(F.col("echoed"), F.concat(prompt, F.col("reply"))).otherwise(F.col("reply"))


def new_text() -> Column:
    """The stripped reply of a generation table, cut as :func:`completion` cuts whole outputs."""
    cut = F.when(F.col("echoed"), F.col("reply")).otherwise(
        F.substring(F.col("reply"), F.col("prompt_chars") + 1, F.length("reply"))
    )
    return strip_ws(cut)


def completion(generated: Column, prompt: Column) -> Column:
    """The reply: ``generated`` without its first ``length(prompt)`` code points, stripped.

    The cut is by length only, whether or not the text matches the prompt;
    a reply shorter than the prompt gives ''.
    """
    rest = F.when(F.length(generated) > F.length(prompt), F.substring(generated, F.length(prompt) + 1, 2147483647))
    return F.when(generated.isNotNull(), F.coalesce(strip_ws(rest), F.lit("")))
