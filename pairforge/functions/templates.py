"""Prompt templates in format-string syntax, parsed and rendered natively.

``{{`` and ``}}`` are literal braces; any other ``{`` opens a slot that ends at
the next ``}``, and the slot name is the text between them, taken literally.
Parsing splits a template into the literal parts between its slots, with the
braces already unescaped, so rendering is ``array_join(parts, document)``: the
document is inserted as is and never interpreted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Brace tokens, scanned left to right: escaped braces first, then a slot up to
# the next closing brace. Any brace not taken by these is a lone brace.
_SPLITTERS = r"\{\{|\}\}|\{[^}]*\}"

DOCUMENT_SLOT = "document"
TEMPLATE_STATUSES = ("ok", "bad_syntax", "unknown_slot", "no_slot")


# The brace tokens in SQL regex syntax (character classes, so no escapes).
_SQL_TOKENS = "[{][{]|[}][}]|[{][^}]*[}]"


def parse_template(template: str, slot: str = DOCUMENT_SLOT) -> Column:
    """STRUCT<status STRING, n_slots INT, parts ARRAY<STRING>> for a template.

    status is the first of 'bad_syntax' (an unclosed slot or a lone ``}``),
    'unknown_slot' (a slot named other than ``slot``), 'no_slot' (no slot at
    all) and 'ok'. parts are the literal pieces between slots; for 'ok' and
    'no_slot' templates, joining them with the document renders the prompt.

    The brace tokens are found in one left-to-right regex pass. Whatever is
    left after removing them is a lone brace, which is a syntax error. To
    cut the parts, each token is fenced with NUL characters, so escaped
    braces and slots can then be rewritten with plain literal replaces and
    the slots become split points (U+0001). Templates must not contain NUL
    or U+0001 themselves. ``template`` names the column; the whole parse is
    one SQL expression.
    """
    col = f"`{template}`"
    sql = f"""
    named_struct(
      'status', CASE
        WHEN {col} IS NULL THEN CAST(NULL AS STRING)
        WHEN regexp_replace({col}, '{_SQL_TOKENS}', '') RLIKE '[{{}}]' THEN 'bad_syntax'
        WHEN exists(regexp_extract_all({col}, '{_SQL_TOKENS}', 0),
                    t -> t NOT IN ('{{{{', '}}}}') AND t != '{{{slot}}}') THEN 'unknown_slot'
        WHEN size(filter(regexp_extract_all({col}, '{_SQL_TOKENS}', 0), t -> t NOT IN ('{{{{', '}}}}'))) = 0
          THEN 'no_slot'
        ELSE 'ok' END,
      'n_slots', CAST(CASE WHEN regexp_replace({col}, '{_SQL_TOKENS}', '') RLIKE '[{{}}]' THEN 0
        ELSE size(filter(regexp_extract_all({col}, '{_SQL_TOKENS}', 0), t -> t NOT IN ('{{{{', '}}}}'))) END AS INT),
      'parts', CASE WHEN NOT (regexp_replace({col}, '{_SQL_TOKENS}', '') RLIKE '[{{}}]') THEN
        split(
          replace(replace(replace(
            regexp_replace({col}, '{_SQL_TOKENS}', concat(chr(0), '$0', chr(0))),
            concat(chr(0), '{{{{', chr(0)), '{{'),
            concat(chr(0), '}}}}', chr(0)), '}}'),
            concat(chr(0), '{{{slot}}}', chr(0)), chr(1)),
          chr(1), -1)
      END)
    """
    return F.expr(sql)


def render(parts: Column, document: Column) -> Column:
    """The prompt: literal ``parts`` joined by ``document`` (null stays null)."""
    return F.call_function("array_join", parts, document)
