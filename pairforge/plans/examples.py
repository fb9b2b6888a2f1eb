"""Fine-tuning examples straight from a corpus: gate, teacher, training text, split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairforge.functions.chat import training_text
from pairforge.operators.split import train_valid_split
from pairforge.operators.prompts import Prompt
from pairforge.plans.summarize import gated_prompts, generate_to, outcome


def examples_from_summaries(result: DataFrame, prompt: Prompt, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Training text and split for the 'ok' rows of a summarize result."""
    ok = result.where(F.col("status") == "ok")
    with_text = ok.withColumn(text_col, training_text(prompt.rendered(F.col("document")), F.col("summary")))
    return train_valid_split(with_text, id_col)


def table_examples(
    docs: DataFrame,
    templates: DataFrame,
    backend,
    out_dir: str,
    max_input_length: int = 2000,
    apply_room: bool = False,
    text_col: str = "text_sft",
) -> DataFrame:
    """Examples from a document table ``(doc_id, document)`` of any id type.

    Documents over the input limit and empty summaries are dropped. The split
    keys on the id written as a string.
    """
    prompt = Prompt.load(templates)
    rows = gated_prompts(
        docs.withColumn("_sid", F.col("doc_id").cast("string")),
        prompt,
        max_input_length=max_input_length,
        apply_room=apply_room,
    )
    stored = generate_to(rows, backend, prompt, f"{out_dir}/generations")
    status, summary = outcome()
    result = stored.select("doc_id", "_sid", "n_tokens", "document", status.alias("status"), summary.alias("summary"))
    ex = examples_from_summaries(result, prompt, id_col="_sid", text_col=text_col)
    return ex.drop("_sid", "document")
