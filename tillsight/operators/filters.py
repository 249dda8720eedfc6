"""Row filters: excluded months, complete seasons and dashboard slicers."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.calendar import exclude_month_ranges, season_label_of, season_year


def exclude_months(df: DataFrame, date: str, months: Sequence[tuple[int, int]]) -> DataFrame:
    """Drop rows of the listed (year, month) pairs and rows without a date.

    The predicate is a set of date ranges, so it reaches the Parquet scan.
    """
    return df.filter(exclude_month_ranges(date, months))


def complete_seasons(df: DataFrame, date: str = "date", months: Sequence[int] = (11, 12, 1),
                     last_month: int = 1) -> DataFrame:
    """In-season rows of seasons that have rows in every listed month.

    Rows with a NULL date or another month are dropped first. Completeness is
    decided from the data: a per-season distinct-month count (one small row per
    season) is broadcast and semi-joined back to the rows.
    """
    in_season = df.filter(F.col(date).isNotNull() & F.month(date).isin(list(months)))
    keyed = in_season.withColumn("season_year", season_year(date, last_month))
    complete = (keyed.groupBy("season_year")
                .agg(F.countDistinct(F.month(date)).alias("__months"))
                .filter(F.col("__months") == len(set(months)))
                .select("season_year"))
    kept = keyed.join(F.broadcast(complete), on="season_year", how="left_semi")
    return kept.select(*df.columns, "season_year",
                       season_label_of("season_year").alias("season_label"))


def slice_sales(df: DataFrame, date_col: str | None = None,
                date_range: tuple[datetime.date, datetime.date] | None = None,
                **members: Sequence) -> DataFrame:
    """Dashboard slicer: inclusive date range, OR within a dimension, AND across.

    ``members`` maps a column to its allowed values. Matching is exact on the
    stored values; a NULL value never matches.
    """
    cond = F.lit(True)
    if date_range is not None and date_col is not None:
        lo, hi = date_range
        cond = cond & F.col(date_col).between(F.lit(lo), F.lit(hi))
    for column, allowed in members.items():
        if allowed is not None:
            cond = cond & F.col(column).isin(list(allowed))
    return df.filter(cond)
