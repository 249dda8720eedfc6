"""Grouped measures: totals, latest period, grand total, price statistics, counts.

All are hash aggregates with a map-side partial step, so only one partial row
per group and task crosses the shuffle, whatever the skew of the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.functions.numeric import ratio, total, whole_units


def _names(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def group_totals(df: DataFrame, keys, measures: Sequence[str] | dict[str, str]) -> DataFrame:
    """Exact sums of measures per group.

    ``measures`` is a list of column names (output keeps the name) or a mapping
    of output name to input column. Decimal sums widen to decimal(38, s);
    integer sums are bigint.
    """
    pairs = measures.items() if isinstance(measures, dict) else [(m, m) for m in measures]
    aggs = []
    for out, src in pairs:
        dtype = df.schema[src].dataType
        if isinstance(dtype, T.DecimalType):
            aggs.append(F.sum(src).cast(T.DecimalType(38, dtype.scale)).alias(out))
        else:
            aggs.append(F.sum(src).alias(out))
    return df.groupBy(*_names(keys)).agg(*aggs)


def latest_period(df: DataFrame, period: str, alias: str | None = None) -> DataFrame:
    """One row holding the largest period value (NULL on empty input)."""
    return df.agg(F.max(period).alias(alias or period))


def grand_total(df: DataFrame, measure: str, alias: str = "grand_total") -> DataFrame:
    """One row: the exact total rounded to whole units, half away from zero."""
    return df.agg(whole_units(F.sum(measure)).alias(alias))


def price_stats(df: DataFrame, keys, price: str = "unit_price") -> DataFrame:
    """Minimum, maximum and plain (row-weighted) mean price per group.

    The mean is kept as an exact sum and a count so callers can round it
    exactly.
    """
    return df.groupBy(*_names(keys)).agg(
        F.min(price).alias(f"min_{price}"),
        F.max(price).alias(f"max_{price}"),
        F.sum(price).alias(f"sum_{price}"),
        F.count(price).alias(f"count_{price}"),
    )


def group_count(df: DataFrame, keys, alias: str = "nb_orders") -> DataFrame:
    """Rows per group (rows, not distinct transactions)."""
    return df.groupBy(*_names(keys)).agg(F.count(F.lit(1)).alias(alias))


def profit_ratio(profit: str | Column = "profit", sales: str | Column = "total_sales") -> Column:
    """Aggregate expression: summed profit over summed sales, NULL on zero sales."""
    return ratio(F.sum(profit), F.sum(sales))


__all__ = [
    "group_totals", "latest_period", "grand_total", "price_stats", "group_count",
    "profit_ratio", "total",
]
