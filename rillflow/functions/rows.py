"""Filtering on derived columns without evaluating them twice.

``df.withColumn("x", expensive).where(cond(x))`` is rewritten by Catalyst into
a filter below the projection with ``expensive`` inlined, so a JSON parse
would run once for the filter and again for the output.  Packing the output
row into a one-element array and expanding it with an outer generator keeps
the condition inside the single projection: the filter that drops the
empty rows refers to the generator's output and cannot move below it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEPT = "_kept_row"


def select_where(df: DataFrame, condition: Column, columns: Sequence[Column]) -> DataFrame:
    """``columns`` of the rows where ``condition`` is true; shared inputs are computed once."""
    packed = F.when(condition, F.array(F.struct(*columns)))
    return (
        df.select(F.explode_outer(packed).alias(_KEPT))
        .where(F.col(_KEPT).isNotNull())
        .select(f"{_KEPT}.*")
    )


def select_many(df: DataFrame, rows: Column) -> DataFrame:
    """Expand an array of row structs (null or empty for none) into rows, once per input row."""
    return df.select(F.explode_outer(rows).alias(_KEPT)).where(F.col(_KEPT).isNotNull()).select(f"{_KEPT}.*")
