"""Conversations rendered in the chat format, with the format's refusals.

A conversation is the rows of one conv_id ordered by turn. The chat format
accepts only alternating user and model turns starting with the user
('assistant' counts as 'model'); any other role (such as 'system'), two rows
on one turn or a missing text rejects the conversation. A null turn is a value
of its own and comes first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairforge.functions.chat import GEMMA, ChatFormat, turn

ACCEPTED_ROLES = ("user", "assistant", "model")


def chat_render(conversations: DataFrame, fmt: ChatFormat = GEMMA) -> DataFrame:
    """``(conv_id, status, text)``: one row per conversation, text null when rejected."""
    role = F.when(F.col("role") == "assistant", F.lit(fmt.model_role)).otherwise(F.col("role"))
    pos = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn"))
    rows = conversations.select("conv_id", "turn", "role", "text", role.alias("_role"), pos.alias("_pos"))
    expected = F.when(F.col("_pos") % 2 == 1, F.lit(fmt.user_role)).otherwise(F.lit(fmt.model_role))
    bad = (
        ~F.coalesce(F.col("role").isin(*ACCEPTED_ROLES), F.lit(False))
        | F.col("text").isNull()
        | (F.col("_role") != expected)
    )
    rows = rows.withColumn("_bad", bad).withColumn("_piece", turn(F.col("_role"), F.col("text"), fmt))
    agg = rows.groupBy("conv_id").agg(
        F.count(F.lit(1)).alias("_n"),
        (F.countDistinct("turn") + F.max(F.col("turn").isNull().cast("int"))).alias("_turns"),
        F.max(F.col("_bad").cast("int")).alias("_any_bad"),
        F.expr("listagg(_piece, '') WITHIN GROUP (ORDER BY turn)").alias("_body"),
    )
    rejected = (F.col("_any_bad") == 1) | (F.col("_n") != F.col("_turns"))
    return agg.select(
        "conv_id",
        F.when(rejected, F.lit("rejected")).otherwise(F.lit("ok")).alias("status"),
        F.when(~rejected, F.concat(F.lit(fmt.bos), F.col("_body"))).alias("text"),
    )


def _chat_render_sql() -> str:
    from pairforge.functions.text import STRIP_CHARS

    strip = "'" + STRIP_CHARS.replace("'", "''") + "'"
    return f"""
WITH c AS (
    SELECT *, CASE WHEN role = 'assistant' THEN 'model' ELSE role END AS r,
           row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS FIRST) AS pos
    FROM conversations
), agg AS (
    SELECT conv_id,
           bool_or(role IS NULL OR role NOT IN ('user', 'assistant', 'model') OR text IS NULL
                   OR r != CASE WHEN pos % 2 = 1 THEN 'user' ELSE 'model' END) AS bad,
           count(*) AS n, count(DISTINCT turn) + max((turn IS NULL)::INT) AS n_turns,
           string_agg('<start_of_turn>' || r || chr(10) || trim(text, {strip}) || '<end_of_turn>' || chr(10), ''
                      ORDER BY turn NULLS FIRST) AS body
    FROM c GROUP BY conv_id
)
SELECT conv_id,
       CASE WHEN bad OR n != n_turns THEN 'rejected' ELSE 'ok' END AS status,
       CASE WHEN bad OR n != n_turns THEN NULL ELSE '<bos>' || body END AS text
FROM agg
"""


# SQL statement of chat_render over the raw conversations table (DuckDB).
CHAT_RENDER_SQL = _chat_render_sql()
