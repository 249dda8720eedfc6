"""Comparisons of a period with the one before it.

"Previous" means the period key minus one step (a year, a month), never the
previous row: a season after a gap has no predecessor. All take a table with
one row per period and entity and look back with a window over it, so the rows
it was summed from are read once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _with_previous(agg: DataFrame, period: str, keys: Sequence[str], measures: Sequence[str],
                   suffix: str, step: int) -> DataFrame:
    """Add the previous period's measures, and whether there is such a period (``__follows``)."""
    earlier = F.lag(F.struct(period, *measures)).over(Window.partitionBy(*keys).orderBy(period))
    follows = F.col(f"__earlier.{period}") + F.lit(step) == F.col(period)
    for key in keys:
        follows = follows & F.col(key).isNotNull()
    return agg.withColumn("__earlier", earlier) \
        .withColumn("__follows", F.coalesce(follows, F.lit(False))) \
        .select(*agg.columns, "__follows", *[
            F.when(F.col("__follows"), F.col(f"__earlier.{m}")).alias(f"{m}{suffix}") for m in measures])


def previous_period_inner(agg: DataFrame, period: str, measures: Sequence[str],
                          suffix: str = "_prev", step: int = 1) -> DataFrame:
    """Periods that have a direct predecessor, with its measures alongside."""
    return _with_previous(agg, period, [], measures, suffix, step).filter("__follows").drop("__follows")


def previous_period_left(agg: DataFrame, period: str, keys: Sequence[str],
                         measures: Sequence[str], suffix: str = "_prev", step: int = 1) -> DataFrame:
    """Every (period, entity) with the entity's previous-period measures or NULL.

    A NULL entity key never has a predecessor.
    """
    return _with_previous(agg, period, keys, measures, suffix, step).drop("__follows")


def latest_period_rows(agg: DataFrame, period: str) -> DataFrame:
    """Rows of the largest period."""
    return agg.withColumn("__latest", F.max(period).over(Window.partitionBy())) \
        .filter(F.col(period) == F.col("__latest")).drop("__latest")


def latest_vs_previous(agg: DataFrame, period: str, measures: Sequence[str],
                       suffix: str = "_prev", step: int = 1) -> DataFrame:
    """The latest period next to the one before; no row if that one is missing."""
    paired = _with_previous(agg, period, [], measures, suffix, step)
    return latest_period_rows(paired, period).filter("__follows").drop("__follows")


def lag_measure(df: DataFrame, keys: Sequence[str], order: str, measure: str,
                offset: int = 1, alias: str | None = None) -> DataFrame:
    """Value of ``measure`` from the previous row of the same entity."""
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc_nulls_first())
    return df.withColumn(alias or f"prev_{measure}", F.lag(measure, offset).over(w))
