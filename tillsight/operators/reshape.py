"""Long-to-wide and wide-to-long reshaping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_measure(df: DataFrame, rows: Sequence[str], column: str, values: Sequence,
                  measure: str, names: Sequence[str] | None = None) -> DataFrame:
    """One row per ``rows`` key, one column per listed value of ``column``.

    The value list is fixed up front, so Spark needs no extra pass to discover
    it. Cells without rows are NULL. ``names`` renames the value columns.
    """
    wide = df.groupBy(*rows).pivot(column, list(values)).agg(F.sum(measure))
    if names:
        for value, name in zip(values, names):
            wide = wide.withColumnRenamed(str(value), name)
    return wide


def unpivot_measures(df: DataFrame, ids: Sequence[str], columns: Sequence[str],
                     variable: str = "metric", value: str = "value",
                     keep_nulls: bool = False) -> DataFrame:
    """Wide to long: one row per id and listed column; NULL values dropped by default."""
    long = df.unpivot(list(ids), list(columns), variable, value)
    if not keep_nulls:
        long = long.filter(F.col(value).isNotNull())
    return long
