"""Key-less pair rows: stable ids, training text and tokens."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairforge.functions.chat import GEMMA, ChatFormat, messages, training_text, user_prompt
from pairforge.functions.once import with_computed
from pairforge.functions.templates import render
from pairforge.functions.text import TOKEN_REGEX, count_tokens, strip_ws, tokens

MAX_SEQ_LENGTH = 2048
_NUL = "\u0000"
_SEP = "\u001f"
_CHUNK = 100_000


def pair_hash(document: Column, summary: Column) -> Column:
    """Hex SHA-256 of ``f(document) + U+001F + f(summary)``, where f(null) is U+0000."""
    return F.sha2(F.concat(F.coalesce(document, F.lit(_NUL)), F.lit(_SEP), F.coalesce(summary, F.lit(_NUL))), 256)


def pair_row_ids(pairs: DataFrame, chunk: int = _CHUNK) -> DataFrame:
    """``(pair_id, document, summary, occurrence)``: one row per input row.

    Equal rows (nulls equal) are counted once with a map-side combined
    aggregate and then expanded back into occurrences 1..k, so ids do not
    depend on row order or partitioning. A group with many copies is expanded
    in chunks spread over tasks, so no task has to emit it whole.
    """
    groups = pairs.groupBy("document", "summary").agg(F.count(F.lit(1)).alias("_k"))
    groups = groups.withColumn("_h", pair_hash(F.col("document"), F.col("summary")))
    small = groups.where(F.col("_k") <= F.lit(chunk)).withColumn(
        "occurrence", F.explode(F.sequence(F.lit(1), F.col("_k")))
    )
    # Groups with more copies than one chunk are cut into chunks that are
    # spread over tasks before they are expanded.
    chunks = groups.where(F.col("_k") > F.lit(chunk)).withColumn(
        "_c", F.explode(F.sequence(F.lit(0), ((F.col("_k") - 1) / F.lit(chunk)).cast("bigint")))
    )
    start = F.col("_c") * F.lit(chunk) + 1
    stop = F.least(F.col("_k"), (F.col("_c") + 1) * F.lit(chunk))
    large = chunks.repartition("_h", "_c").withColumn("occurrence", F.explode(F.sequence(start, stop))).drop("_c")
    rows = small.unionByName(large).withColumn("occurrence", F.col("occurrence").cast("int"))
    return rows.select(
        F.concat(F.col("_h"), F.lit("-"), F.col("occurrence").cast("string")).alias("pair_id"),
        "document",
        "summary",
        "occurrence",
    )


def chat_messages(pairs: DataFrame, parts: Column, with_model_turn: bool = True, fmt: ChatFormat = GEMMA) -> DataFrame:
    """``(pair_id, messages)``: the prompted document as a user turn, then the summary."""
    prompt = render(parts, F.col("document"))
    msgs = messages(prompt, F.col("summary") if with_model_turn else None, fmt)
    return pairs.select("pair_id", msgs.alias("messages"))


def sft_text(pairs: DataFrame, parts: Column, fmt: ChatFormat = GEMMA) -> DataFrame:
    """Add ``text`` to pairs whose document and summary are both present."""
    kept = pairs.where(F.col("document").isNotNull() & F.col("summary").isNotNull())
    return kept.withColumn("text", training_text(render(parts, F.col("document")), F.col("summary"), fmt))


def tokenize_truncate(
    rows: DataFrame, text_col: str = "text", max_seq_length: int = MAX_SEQ_LENGTH, tokenizer=None
) -> DataFrame:
    """Add ``tokens`` (first ``max_seq_length`` tokens), ``n_tokens`` and ``truncated``.

    One example per sequence: no packing, nothing carried between rows. With
    the default white-space tokenizer tokens are strings; with a
    :class:`pairforge.functions.subword.SentencePiece` vocabulary they are
    integer ids, with no begin-of-sequence id added since the chat text
    already starts with its marker.
    """
    if tokenizer is None:
        all_tokens = tokens(F.col(text_col))
    else:
        from pairforge.functions.subword import subword_ids

        all_tokens = subword_ids(F.col(text_col), tokenizer.with_bos(False))
    return (
        rows.withColumn("_all", all_tokens)
        .withColumn("truncated", F.size("_all") > F.lit(max_seq_length))
        .withColumn("tokens", F.slice("_all", 1, max_seq_length))
        .withColumn("n_tokens", F.size("tokens").cast("int"))
        .drop("_all")
    )


def fit_documents(pairs: DataFrame, parts: Column, limit: int = MAX_SEQ_LENGTH, fmt: ChatFormat = GEMMA) -> DataFrame:
    """Add ``text``, ``n_tokens`` and ``tokens_cut``: training texts whose documents are cut, never their answers.

    A text of over ``limit`` white-space tokens loses whole tokens from the end
    of its document, as few as needed. Where even an empty document leaves it
    too long, n_tokens stays above the limit.
    """
    kept = pairs.where(F.col("document").isNotNull() & F.col("summary").isNotNull())

    def text(document: Column) -> Column:
        return training_text(render(parts, document), F.col("summary"), fmt)

    counted = with_computed(kept, _whole=count_tokens(text(F.col("document"))))
    # Each token with the white space before it, so that any number of them is a prefix.
    words = F.regexp_extract_all("document", F.lit("[ \\t\\n\\r\\f\\x0B]*" + TOKEN_REGEX), F.lit(0))
    counted = counted.withColumn("_words", F.when(F.col("_whole") > limit, words))
    # The text with one token in each slot; every further one adds a token a slot.
    slots = F.greatest(F.size(parts) - 1, F.lit(1))
    first = count_tokens(text(F.concat(F.coalesce(F.get("_words", F.lit(0)), F.lit("")), F.lit("x"))))
    room = F.floor((F.lit(limit) - first) / slots) + 1
    keep = F.greatest(F.lit(0), F.least(F.size("_words"), room)).cast("int")
    counted = with_computed(counted, _keep=F.when(F.col("_words").isNotNull(), keep))
    short = F.array_join(F.slice("_words", F.lit(1), F.col("_keep")), "")
    cut = F.coalesce(F.size("_words") - F.col("_keep"), F.lit(0)).cast("int")
    document = F.when(F.col("_words").isNull(), F.col("document")).otherwise(short)
    fitted = with_computed(counted.withColumn("tokens_cut", cut), text=text(document))
    return fitted.withColumn("n_tokens", count_tokens(F.col("text"))).drop("_whole", "_words", "_keep")


def conflicting_pairs(pairs: DataFrame) -> DataFrame:
    """Documents paired with more than one distinct summary.

    Returns ``(doc_hash, n_rows, n_summaries)`` per such document: training on
    them teaches the student two answers for one input. Documents are
    compared exactly; null documents and null summaries are left out.
    """
    rows = pairs.where(F.col("document").isNotNull() & F.col("summary").isNotNull())
    per_doc = rows.groupBy(F.sha2(F.col("document"), 256).alias("doc_hash")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct(F.sha2(F.col("summary"), 256)).alias("n_summaries")
    )
    return per_doc.where(F.col("n_summaries") > 1)


# SQL statement of pair_row_ids over the raw summary_pairs table (DuckDB).
PAIR_IDS_SQL = """
SELECT sha256(coalesce(document, chr(0)) || chr(31) || coalesce(summary, chr(0)))
         || '-' || CAST(row_number() OVER (PARTITION BY document, summary) AS VARCHAR) AS pair_id,
       document, summary,
       CAST(row_number() OVER (PARTITION BY document, summary) AS INTEGER) AS occurrence
FROM summary_pairs
"""

# SQL statement of conflicting_pairs over the raw summary_pairs table (DuckDB).
CONFLICTING_PAIRS_SQL = """
SELECT sha256(document) AS doc_hash, count(*) AS n_rows, count(DISTINCT summary) AS n_summaries
FROM summary_pairs WHERE document IS NOT NULL AND summary IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT summary) > 1
"""


def strip_prompt_echo(pairs: DataFrame, parts: Column, fmt: ChatFormat = GEMMA) -> DataFrame:
    """Add ``echo`` and ``summary_fixed``, the summary without the prompt echo it starts with.

    ``parts`` is the prompt template. echo is 'stripped' where the summary
    starts with the document's whole prompt, 'mismatch' where it starts like
    a prompt but holds another one (left as it is), else 'none'.
    """
    prompt = user_prompt(render(parts, F.col("document")), fmt)
    start = F.lit(f"{fmt.bos}{fmt.start}{fmt.user_role}")
    rows = with_computed(pairs, _prompt=prompt)
    echo = (
        F.when(~F.coalesce(F.startswith("summary", start), F.lit(False)), F.lit("none"))
        .when(F.startswith("summary", "_prompt"), F.lit("stripped"))
        .otherwise(F.lit("mismatch"))
    )
    answer = strip_ws(F.substring("summary", F.char_length("_prompt") + 1, F.char_length("summary")))
    fixed = F.when(echo == "stripped", answer).otherwise(F.col("summary"))
    return rows.withColumns({"echo": echo, "summary_fixed": fixed}).drop("_prompt")


def answer_truncation(pairs: DataFrame, parts: Column, echo_parts: Column, limit: int = MAX_SEQ_LENGTH) -> DataFrame:
    """How much of each training text's answer lies within the first ``limit`` tokens.

    The answer is the summary without a prompt echo. It ends the text, so its
    tokens are the text's last ones. ``parts`` renders the training text and
    ``echo_parts`` the prompt that old summaries repeat. lost is 'none', 'part' or 'all'.
    """
    texts = with_computed(sft_text(pairs, parts), text_tokens=count_tokens(F.col("text"))).drop("text")
    answers = with_computed(
        strip_prompt_echo(texts, echo_parts), answer_tokens=count_tokens(strip_ws(F.col("summary_fixed")))
    )
    before = F.col("text_tokens") - F.col("answer_tokens")
    kept = F.greatest(F.lit(0), F.least(F.col("answer_tokens"), F.lit(limit) - before))
    lost = F.when(kept == F.col("answer_tokens"), "none").when(kept == 0, "all").otherwise("part")
    return answers.select("pair_id", "text_tokens", "answer_tokens", kept.alias("kept_tokens"), lost.alias("lost"))
