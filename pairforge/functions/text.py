"""White-space handling shared by every job, as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 code points Python's str.strip() removes: U+0009-000D, U+001C-001F,
# U+0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F
# and U+3000. Spark's trim() removes only U+0020.
STRIP_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A token of the white-space tokenizer: a maximal run of characters other than
# space, tab, LF, CR, form feed and vertical tab. Other Unicode spaces are
# token characters.
TOKEN_REGEX = "[^ \\t\\n\\r\\f\\x0B]+"


def strip_ws(col: Column) -> Column:
    """Remove the :data:`STRIP_CHARS` set from both ends, like ``str.strip``."""
    return F.btrim(col, F.lit(STRIP_CHARS))


def count_tokens(col: Column) -> Column:
    """Number of white-space tokens in ``col`` (INT; null stays null)."""
    return F.regexp_count(col, F.lit(TOKEN_REGEX)).cast("int")


def tokens(col: Column) -> Column:
    """The white-space tokens of ``col`` in order, as ARRAY<STRING>."""
    return F.regexp_extract_all(col, F.lit(TOKEN_REGEX), 0)
