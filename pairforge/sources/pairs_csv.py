"""The pair CSV: ``document,summary`` with header and a byte-order mark.

Writing follows RFC 4180: fields holding a comma, a double quote, CR or LF are
quoted and inner quotes doubled; nothing is trimmed; a null is an unquoted
empty field and an empty string is ``""``. Spark writes a folder of part
files, each with its own header, so both writing and reading stay parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BOM = "\ufeff"
PAIR_SCHEMA = "document STRING, summary STRING"
# Read-side marker for null: Spark reads both empty forms as null unless the
# null marker is something else, which leaves '' for a quoted empty field.
_NULL_MARKER = "\u0000\u0001null\u0001\u0000"


def write_pairs_csv(pairs: DataFrame, path: str, columns: tuple[str, ...] = ("document", "summary")) -> None:
    """Write ``columns`` of ``pairs`` to the folder ``path``, replacing its content."""
    first, *rest = columns
    out = pairs.select(F.col(first).alias(BOM + first), *[F.col(c) for c in rest])
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .option("lineSep", "\n")
        .csv(path)
    )


def read_pairs_csv(spark: SparkSession, path: str, schema: str = PAIR_SCHEMA) -> DataFrame:
    """Read a pair CSV as strings: no type inference, nothing trimmed.

    A quoted field may span lines; '007' and 'NA' stay text; an unquoted empty
    field is null and a quoted empty field is ''. The header (and its BOM) is
    skipped in every part file.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", _NULL_MARKER)
        .option("encoding", "UTF-8")
        .option("mode", "FAILFAST")
        .csv(path)
    )
