"""Prompt template table: validation and selection of the template to render."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairforge.functions.chat import user_prompt
from pairforge.functions.once import with_computed
from pairforge.functions.templates import parse_template, render
from pairforge.functions.text import STRIP_CHARS, count_tokens


def validate_templates(templates: DataFrame) -> DataFrame:
    """``(template_id, status, n_slots, parts)``: one row per template."""
    parsed = parse_template("template")
    return templates.select(
        "template_id",
        parsed["status"].alias("status"),
        parsed["n_slots"].alias("n_slots"),
        parsed["parts"].alias("parts"),
    )


def usable_templates(templates: DataFrame) -> DataFrame:
    """Templates that render: status 'ok', or 'no_slot' (no document inserted)."""
    return validate_templates(templates).where(F.col("status").isin("ok", "no_slot"))


def template_parts(templates: DataFrame, template_id: int | None = None) -> Column:
    """The literal parts of one template as a scalar column.

    ``template_id=None`` picks the row flagged ``is_default``. The value is a
    one-row scalar subquery, so it is computed once and no join is planned. A
    template that doesn't render fails the job there, before any model call.
    """
    chosen = templates.where(F.col("is_default")) if template_id is None else templates.where(
        F.col("template_id") == F.lit(template_id)
    )
    checked = validate_templates(chosen)
    problem = F.concat(F.lit("unusable prompt template: "), F.col("status"))
    parts = F.when(F.col("status").isin("ok", "no_slot"), F.col("parts")).otherwise(F.raise_error(problem))
    return checked.select(parts.alias("parts")).scalar()


def _edges(document: Column) -> Column:
    """The document with all between its edge white space replaced by one letter."""
    left = F.char_length(document) - F.char_length(F.ltrim(document, F.lit(STRIP_CHARS)))
    right = F.char_length(F.rtrim(document, F.lit(STRIP_CHARS)))
    short = F.concat(F.substring(document, F.lit(1), left), F.lit("x"), F.substring(document, right + 1, F.char_length(document)))
    return F.when(right == 0, document).otherwise(short)


def template_room_report(docs: DataFrame, templates: DataFrame, max_length: int = 2000) -> DataFrame:
    """Per usable template: prompt tokens it leads to and documents left without room.

    ``docs`` are gated documents ``(doc_id, document)``. Each document is
    tokenized once: only its edges can join or leave a neighbouring token, so
    a template is rendered with the few distinct edges of the corpus, and the
    tokens in between are added for each slot.
    """
    usable = usable_templates(templates).select("template_id", "n_slots", "parts")
    all_templates = usable.select(F.collect_list(F.struct("template_id", "n_slots", "parts"))).scalar()
    counted = with_computed(docs.select("document"), edges=_edges(F.col("document")), n=count_tokens(F.col("document")))
    sizes = counted.groupBy("edges", (F.col("n") - count_tokens(F.col("edges"))).alias("inner"))
    sizes = sizes.agg(F.count(F.lit(1)).alias("docs"))
    bases = F.transform(
        F.col("_templates"),
        lambda t: F.struct(
            t["template_id"].alias("template_id"),
            t["n_slots"].alias("n_slots"),
            count_tokens(user_prompt(render(t["parts"], F.col("edges")))).alias("base"),
        ),
    )
    rendered = sizes.select("edges").distinct().select("edges", all_templates.alias("_templates"))
    rows = sizes.join(rendered.select("edges", F.inline(bases)), "edges")
    tokens = F.col("base") + F.col("n_slots") * F.col("inner")
    return rows.withColumn("pt", tokens).groupBy("template_id").agg(
        F.sum("docs").alias("n_docs"),
        (F.sum(F.col("pt") * F.col("docs")) / F.sum("docs")).alias("mean_prompt_tokens"),
        F.sum(F.when(F.col("pt") >= max_length, F.col("docs")).otherwise(0)).alias("n_no_room"),
        F.max("pt").cast("int").alias("max_prompt_tokens"),
    )
