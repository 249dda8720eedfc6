"""Ranks and top-k lists.

Per-group ranking runs as a window partitioned by the group, so each group is
sorted by one task; global top-k uses ``orderBy().limit()``, which Spark plans
as a bounded per-task top-k followed by a merge of k rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_rank_by(df: DataFrame, keys: Sequence[str], measure: str,
                  alias: str = "rank") -> DataFrame:
    """Gap-free descending rank of ``measure`` within each group of ``keys``."""
    w = Window.partitionBy(*keys).orderBy(F.col(measure).desc_nulls_last())
    return df.withColumn(alias, F.dense_rank().over(w).cast("int"))


def top_performers(df: DataFrame, entity: str, measure: str, k: int,
                   within: Sequence[str] = (), alias: str = "rank") -> DataFrame:
    """The best ``k`` entities by ``measure``, ties broken by the smaller entity key.

    With ``within`` the list is per group (a window limited to k rows per
    group, which Spark evaluates with a group limit before the shuffle).
    """
    order = [F.col(measure).desc_nulls_last(), F.col(entity).asc_nulls_last()]
    if not within:
        top = df.orderBy(*order).limit(k)
        w = Window.orderBy(*order)
        # At most k rows reach this window.
        return top.withColumn(alias, F.row_number().over(w).cast("int"))
    w = Window.partitionBy(*within).orderBy(*order)
    return df.withColumn(alias, F.row_number().over(w).cast("int")).filter(F.col(alias) <= k)
