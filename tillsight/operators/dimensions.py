"""Star-schema joins: attach dimension attributes to fact rows.

Joins are left outer on the dimension key, so every fact row survives and is
never multiplied (dimension keys are unique). No broadcast is forced: the
planner broadcasts a dimension only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` (adaptive execution re-checks at run
time) and falls back to a sort-merge join otherwise, so a dimension that
grows with the business (such as shoppers) cannot exhaust executor memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Join keys that rows without a key are dealt to.
SPREAD = 10_000


def attach(fact: DataFrame, dim: DataFrame, key: str, columns: Sequence[str],
           prefix: str = "", spread: str | None = None) -> DataFrame:
    """Left-join ``columns`` of ``dim`` onto ``fact`` by ``key``.

    A NULL fact key finds nothing; unmatched rows get NULL attributes. If many
    rows lack a key, ``spread`` names a column of ``fact`` that deals them over
    the tasks of the join, where otherwise they would all meet in one.
    """
    picked = dim.select(F.col(key).alias("__dim_key"),
                        *[F.col(c).alias(prefix + c) for c in columns])
    if spread is None:
        return fact.join(picked, fact[key] == picked["__dim_key"], "left").drop("__dim_key")
    part = F.when(F.col(key).isNull(), 1 + F.pmod(F.xxhash64(spread), F.lit(SPREAD))).otherwise(0)
    keyed = fact.withColumn("__key", F.struct(F.col(key).alias("key"), part.alias("part")))
    picked = picked.withColumn("__dim_key", F.struct(F.col("__dim_key").alias("key"), F.lit(0).cast("long").alias("part")))
    return keyed.join(picked, F.col("__key") == F.col("__dim_key"), "left").drop("__key", "__dim_key")


def star_join(fact: DataFrame, dimensions: Sequence[tuple[DataFrame, str, Sequence[str]]]
              ) -> DataFrame:
    """Attach several dimensions in turn: ``[(dim, key, columns), ...]``."""
    out = fact
    for dim, key, columns in dimensions:
        out = attach(out, dim, key, columns)
    return out


def keep_members(fact: DataFrame, dim: DataFrame, key: str, column: str,
                 allowed: Sequence) -> DataFrame:
    """Fact rows whose dimension member (``dim.column`` via ``key``) is listed.

    A semi join against the filtered dimension: unknown keys never match.
    """
    members = dim.filter(F.col(column).isin(list(allowed))).select(key)
    return fact.join(members, on=key, how="left_semi")
