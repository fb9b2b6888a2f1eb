"""Columns computed once per row, even under filters.

Catalyst pushes a filter below the projection that defines the column it
tests, substituting the column's expression: a filter on a token count or
a parse status then recomputes the tokenization or the parse, and the
projection computes it again. Columns produced by a one-row ``inline`` are
generator outputs, which no filter can be pushed below, so they are
computed exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` plus ``columns``, each evaluated once per row."""
    fields = [expr.alias(name) for name, expr in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))
