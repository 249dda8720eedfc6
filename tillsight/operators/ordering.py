"""Running statistics in arrival order, computed in parallel.

"The largest event time among messages received before this one" is a
prefix maximum over a global order. A single ordered window would sort all
rows in one task; instead rows are grouped into time buckets, each bucket
contributes one maximum, a prefix over the (few) bucket maxima gives each
bucket its starting value, and a running window inside each bucket finishes
the job. The result is exact; only the bucket width affects balance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def prior_max(df: DataFrame, order: Sequence[str], value: str, bucket: Column,
              initial: Column | None = None, alias: str = "prior_max") -> DataFrame:
    """Add the maximum of ``value`` over all rows strictly earlier in ``order``.

    ``bucket`` must be non-decreasing in ``order`` (for example the arrival
    time truncated to a minute). ``initial`` is a value already seen before
    the first row (for example carried from earlier micro-batches). NULL
    values are ignored; with nothing earlier the result is ``initial``.
    """
    keyed = df.withColumn("__bucket", bucket)
    per_bucket = keyed.groupBy("__bucket").agg(F.max(value).alias("__bmax"))
    # One row per bucket: a small ordered window.
    before = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_bucket.select("__bucket", F.max("__bmax").over(before).alias("__start"))
    joined = keyed.join(starts, "__bucket")
    inside = Window.partitionBy("__bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    running = F.max(value).over(inside)
    best = F.greatest(F.col("__start"), running)
    if initial is not None:
        best = F.greatest(best, initial)
    return joined.withColumn(alias, best).drop("__bucket", "__start")
