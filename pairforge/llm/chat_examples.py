"""Conversations as supervised examples: one for each assistant turn.

An example has all preceding turns as context and only that reply as target.
Turns stand between markers; a text that holds marker strings is escaped so
that it reads back unchanged. Everything is Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<turn ", "</turn>\n"
ASSISTANT = "assistant"


def escape(text: Column) -> Column:
    r"""Hide marker strings: a backslash becomes \b, a marker's < becomes \l."""
    text = F.replace(text, F.lit("\\"), F.lit("\\b"))
    text = F.replace(text, F.lit("<turn"), F.lit("\\lturn"))
    return F.replace(text, F.lit("</turn"), F.lit("\\l/turn"))


def unescape(text: Column) -> Column:
    """The text that ``escape`` got."""
    text = F.replace(text, F.lit("\\g"), F.lit(">"))
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<")), F.lit("\\b"), F.lit("\\"))


def rendered(role: Column, text: Column) -> Column:
    """One turn with its markers; the role's > is escaped too, as > ends it."""
    return F.concat(F.lit(OPEN), F.replace(escape(role), F.lit(">"), F.lit("\\g")), F.lit(">"), escape(text), F.lit(CLOSE))


def chat_examples(turns: DataFrame) -> DataFrame:
    """Prefix-target expansion of turns (conv_id, turn, role, text).

    Returns conv_id, example (from 0), examples (how many the conversation
    has), context and target. ``target`` is the escaped reply and the only part
    to train on; ``context`` holds all turns before it and the reply's own
    opening marker. Turns after the last reply form one more example with a null
    target, so that no turn is lost. Null roles and texts count as empty. Rows
    with equal ``turn`` are ordered by role and text; a null turn comes first.
    """
    fields = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(fields)).alias("turns"))
    replies = F.filter(
        F.sequence(F.lit(0), F.size("turns") - 1), lambda i: F.get("turns", i)["role"] == ASSISTANT
    )
    ends_open = F.element_at("turns", -1)["role"] != ASSISTANT
    whole = whole.select(
        "conv_id",
        F.transform("turns", lambda t: rendered(t["role"], t["text"])).alias("marked"),
        F.transform("turns", lambda t: escape(t["text"])).alias("texts"),
        F.concat(replies, F.when(ends_open, F.array(F.size("turns"))).otherwise(F.array().cast("array<int>"))).alias("at"),
    )
    each = whole.select("conv_id", "marked", "texts", F.size("at").alias("examples"), F.posexplode("at").alias("example", "at"))
    opening = F.when(F.col("at") < F.size("marked"), f"{OPEN}{ASSISTANT}>").otherwise("")
    return each.select(
        "conv_id",
        "example",
        "examples",
        F.concat(F.array_join(F.slice("marked", 1, F.col("at")), ""), opening).alias("context"),
        F.get("texts", F.col("at")).alias("target"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted string."""

    def turn(part: Column) -> Column:
        border = F.instr(part, ">")
        role = F.substring(part, F.lit(len(OPEN) + 1), border - len(OPEN) - 1)
        text = F.substring(part, border + 1, F.char_length(part))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.filter(F.split(formatted, CLOSE), lambda x: x != ""), turn)


def example_audit(turns: DataFrame) -> DataFrame:
    """Per conversation, what its examples hold when read back.

    The longest example has every turn; the targets have all trained text.
    Equal digests before and after a change of template prove that no turn or
    reply was lost, repeated or altered.
    """
    examples = chat_examples(turns)
    text = F.concat("context", F.coalesce(F.concat("target", F.lit(CLOSE)), F.lit("")))
    # Only the longest example is parsed, and only digests are carried on.
    is_last = F.col("example") == F.col("examples") - 1
    listed = F.array_join(F.transform(read_turns(text), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = examples.select(
        "conv_id",
        "example",
        F.when(is_last, F.size(read_turns(text))).alias("n_turns"),
        F.when(is_last, F.sha2(listed, 256)).alias("turns_sha256"),
        unescape(F.col("target")).alias("reply"),
        F.char_length(text).cast("long").alias("chars"),
    )
    replies = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "reply"))), lambda x: x["reply"]), "")
    whole = read.groupBy("conv_id").agg(
        F.max("n_turns").cast("long").alias("n_turns"),
        F.max("turns_sha256").alias("turns_sha256"),
        replies.alias("replies"),
        F.sum("chars").alias("formatted_chars"),
    )
    return whole.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.char_length("replies").cast("long").alias("loss_chars"),
        F.sha2("replies", 256).alias("loss_sha256"),
        "formatted_chars",
    )
