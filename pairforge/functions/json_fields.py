"""Read one top-level key out of a JSON text, with a status per text.

The text must hold exactly one JSON value, as Python's ``json.loads`` demands:
white space around it is fine, anything after it is a parse error, and a
repeated key keeps its last value (see :func:`pairforge.session.ensure_json_semantics`).
Spark's variant parser stops after the first value, so the body is parsed
inside an array that ends in a fixed marker string: trailing content then
either breaks the array or shows up as extra elements.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON text of the marker string closing the wrapping array (NUL, the word,
# NUL); a body that really ends with it followed by more text is the one
# case this check cannot see.
_END_JSON = ',"\\u0000pairforge-end\\u0000"]'

# The parser refuses long strings and numbers by default; a valid body must
# not count as broken because of its size. Single quotes stay an error.
_PARSER = {"maxStringLen": str(2**31 - 1), "maxNumLen": str(2**31 - 1), "allowSingleQuotes": "false"}

# Bodies up to this size hit no limit of the variant parser. It gives up on
# values above 128 MiB and on keys above 50,000 characters.
_SURELY_READ = 50_000
_LONG_KEY = '"[^"]{50001,}+"[ \\t\\r\\n]*:'

STATUSES = ("ok", "parse_error", "missing_key", "bad_type")


def _path(key: str) -> str:
    return "$[0]['" + key.replace("'", "\\'") + "']"


def wrapped_body(body: Column) -> Column:
    """The body parsed inside ``[body, marker]``: one parse, null when unparsable."""
    return F.from_json(F.concat(F.lit("["), body, F.lit(_END_JSON)), "variant", _PARSER)


def large_body(body: Column, parsed: Column, key: str) -> Column:
    """STRUCT<value STRING, status STRING> of a large body that the variant parser gave up on, else null.

    Only the wanted key is read, by the parser for typed rows, which takes
    strings of any size. A key too long for either parser is an error, since
    the body may be valid.
    """
    wrapped = F.concat(F.lit('{"body":'), body, F.lit(_END_JSON.replace(',"', ',"end":"', 1).replace("]", "}")))
    typed = F.from_json(wrapped, f"struct<body:struct<`{key}`:string>,end:string>", _PARSER)
    value, closed = typed["body"][key], F.coalesce(typed["end"] == "\0pairforge-end\0", F.lit(False))
    is_text = F.regexp_like(body, F.lit(f'"{re.escape(key)}"[ \\t\\r\\n]*:[ \\t\\r\\n]*"'))
    status = (
        F.when(closed & value.isNotNull() & is_text, F.lit("ok"))
        .when(F.regexp_like(body, F.lit(_LONG_KEY)), F.raise_error(F.lit("a JSON key of over 50,000 characters cannot be read")))
        .when(~closed, F.lit("parse_error"))
        .when(value.isNull(), F.lit("missing_key"))
        .otherwise(F.lit("bad_type"))
    )
    unread = parsed.isNull() & (F.octet_length(body) > _SURELY_READ)
    return F.when(unread, F.struct(value.alias("value"), status.alias("status")))


def _sql_literal(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def key_path_sql(key: str) -> str:
    """SQL literal of the variant path of top-level ``key`` inside the wrapping array."""
    return _sql_literal(_path(key))


def status_sql(wrapped: str, key: str) -> str:
    """SQL CASE giving the status of ``key`` in the wrapped parse column ``wrapped``."""
    marker = "concat(chr(0), 'pairforge-end', chr(0))"
    closed = (
        f"coalesce(try_variant_get(`{wrapped}`, '$[1]', 'string') = {marker} "
        f"AND try_variant_get(`{wrapped}`, '$[2]', 'variant') IS NULL, false)"
    )
    value = f"try_variant_get(`{wrapped}`, {key_path_sql(key)}, 'variant')"
    return (
        f"CASE WHEN NOT {closed} THEN 'parse_error' "
        f"WHEN {value} IS NULL THEN 'missing_key' "
        f"WHEN schema_of_variant({value}) != 'STRING' THEN 'bad_type' ELSE 'ok' END"
    )


def string_value_sql(wrapped: str, key: str) -> str:
    """SQL of the top-level ``key`` when it is a JSON string, else null."""
    value = f"try_variant_get(`{wrapped}`, {key_path_sql(key)}, 'variant')"
    return f"CASE WHEN schema_of_variant({value}) = 'STRING' THEN variant_get({value}, '$', 'string') END"
