"""Format rules the summary prompt asks for, checked per text.

The prompt asks for three lines, each starting with '- ', of at most 50
characters, and no Markdown. Lines are split on LF, stripped, and blank
lines and the result wrapper tags are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairforge.functions.text import STRIP_CHARS

# Wrapper lines some outputs put around the summary ("summary result" tags).
WRAPPER_LINES = ("<요약 결과>", "</요약 결과>")
MAX_LINE_CHARS = 50
FLAG_NAMES = ("n_lines", "three_lines", "dash_led", "short_lines", "no_markdown", "passes")
# A Markdown link [text](target).
_LINK = r"\[[^\]]*\]\([^)]*\)"


def _sql_literal(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def summary_lines(text_col: str) -> Column:
    """The stripped lines of a summary, without blank ones and wrapper tags."""
    wrappers = ", ".join(_sql_literal(w) for w in WRAPPER_LINES)
    return F.expr(
        f"filter(transform(split(`{text_col}`, '\\n', -1), l -> btrim(l, {_sql_literal(STRIP_CHARS)})), "
        f"l -> l != '' AND l NOT IN ({wrappers}))"
    )


def with_format_flags(df: DataFrame, text_col: str, max_chars: int = MAX_LINE_CHARS) -> DataFrame:
    """Add n_lines, three_lines, dash_led, short_lines, no_markdown and passes.

    The kept lines are computed once per row; each flag is then one SQL
    expression over them.
    """
    markdown = (
        "exists(_lines, l -> contains(l, '**') OR contains(l, '__') OR contains(l, '`') "
        f"OR startswith(l, '#') OR l RLIKE {_sql_literal(_LINK)})"
    )
    return (
        df.withColumn("_lines", summary_lines(text_col))
        .withColumns(
            {
                "n_lines": F.expr("CAST(size(_lines) AS INT)"),
                "three_lines": F.expr("size(_lines) = 3"),
                "dash_led": F.expr("forall(_lines, l -> startswith(l, '- '))"),
                "short_lines": F.expr(f"forall(_lines, l -> char_length(l) <= {int(max_chars)})"),
                "no_markdown": F.expr(f"NOT {markdown}"),
            }
        )
        .withColumn("passes", F.expr("three_lines AND dash_led AND short_lines AND no_markdown"))
        .drop("_lines")
    )


def numbers(text: str) -> Column:
    """The distinct numbers in a text column, as strings; none for a null text.

    A number is a run of digits, in which single commas or points may stand
    between digits. Commas are dropped, so '1,200' is 1200; '2.0' isn't '2'.
    """
    joined = F.regexp_replace(text, "(?<=[0-9]),(?=[0-9])", "")
    joined = F.regexp_replace(joined, r"(?<![0-9])\.|\.(?![0-9])", " ")
    return F.array_distinct(F.regexp_extract_all(F.coalesce(joined, F.lit("")), F.lit("[0-9.]+"), 0))
