"""Exact exclusive percentiles, computed without gathering values in one task.

The exclusive definition (Hyndman and Fan type 6, the one behind
``PERCENTILE.EXC``) places percentile p at rank h = p (n + 1) among the n
sorted values and interpolates linearly between ranks floor(h) and ceil(h).

Spark's exact ``percentile`` collects every value of a group into one buffer,
and a global ``row_number`` sorts everything in one partition. Here instead:

1. count rows per distinct value (a hash aggregate with partial combining);
2. split the distinct values into buckets at approximate quantile boundaries
   (``percentile_approx``: one small array per group) so buckets are balanced;
3. take a running count inside each bucket (a window partitioned by bucket)
   and add the bucket's offset (a running sum over the few bucket totals);
4. equi-join the wanted ranks to the values by bucket and pick the value
   whose rank range holds each wanted rank.

Boundaries only affect balance, so the result is exact. Ranks are computed
with integers: for p = a / b, h = a (n + 1) / b, so floor and fraction are
``a (n + 1) div b`` and ``a (n + 1) mod b``.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

VALUE = T.DecimalType(28, 4)
RESULT = T.DecimalType(38, 6)


def _fractions(probs: Sequence[float]) -> list[Fraction]:
    out = []
    for p in probs:
        f = Fraction(str(p)) if not isinstance(p, Fraction) else p
        if not 0 < f < 1:
            raise ValueError(f"percentile {p} is outside (0, 1)")
        out.append(f)
    return out


def count_below(bounds: str, value: str, most: int) -> Column:
    """How many of the sorted ``bounds``, fewer than ``most``, are below ``value``: a binary search."""
    steps = [F.lit(1 << k) for k in reversed(range(most.bit_length()))]
    return F.aggregate(F.array(*steps), F.lit(0), lambda found, step: F.when(
        F.get(F.col(bounds), found + step - 1) < F.col(value), found + step).otherwise(found))


def exact_percentiles(df: DataFrame, value: str, probs: Sequence[float],
                      by: Sequence[str] = (), clamp: bool = False,
                      buckets: int = 64, value_type: T.DataType = VALUE) -> DataFrame:
    """Exclusive percentiles of ``value`` (NULLs ignored), per ``by`` group.

    Returns one row per group and p: ``by`` columns, ``p`` (double), ``n``
    (values in the group) and ``value`` (decimal(38,6), or double if
    ``value_type``, which the values are cast to, is double). If h = p (n + 1)
    falls outside 1..n the value is NULL, unless ``clamp`` moves the rank to
    1 or n. Groups are expected to be few, such as measures: their bucket
    bounds are broadcast, so that no group's values meet in one task.
    """
    by = list(by)
    fracs = _fractions(probs)
    vals = df.filter(F.col(value).isNotNull()).select(*by, F.col(value).cast(value_type).alias("v"))
    counts = vals.groupBy(*by, "v").agg(F.count(F.lit(1)).alias("c"))

    # Balanced bucket boundaries per group over the distinct values.
    cuts = [k / buckets for k in range(1, buckets)]
    bounds = counts.groupBy(*by).agg(
        F.percentile_approx("v", cuts, 1000 * buckets).alias("bounds"),
        F.sum("c").alias("n"))
    keyed = counts.join(F.broadcast(bounds), on=by, how="inner") if by else counts.crossJoin(bounds)
    keyed = keyed.withColumn("bucket", count_below("bounds", "v", buckets))
    keyed = keyed.drop("bounds")

    # Rank range of each distinct value: offset of its bucket + running count.
    in_bucket = Window.partitionBy(*by, "bucket").orderBy("v") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = keyed.withColumn("hi", F.sum("c").over(in_bucket))
    bucket_totals = ranked.groupBy(*by, "bucket").agg(F.sum("c").alias("bucket_rows"))
    # Few rows per group (one per bucket): a small ordered window.
    before = Window.partitionBy(*by).orderBy("bucket") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = bucket_totals.withColumn("bucket_end", F.sum("bucket_rows").over(before)) \
        .withColumn("bucket_start", F.col("bucket_end") - F.col("bucket_rows") + 1)
    ranked = ranked.join(offsets.select(*by, "bucket", "bucket_start"), on=[*by, "bucket"])
    ranked = ranked.select(*by, "v", "bucket",
                           (F.col("bucket_start") + F.col("hi") - F.col("c")).alias("rank_lo"),
                           (F.col("bucket_start") + F.col("hi") - 1).alias("rank_hi"))

    # Wanted ranks: floor(h) and floor(h) + 1 for each p, placed in their bucket.
    probs_df = df.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(float(f)).alias("p"), F.lit(f.numerator).cast("long").alias("num"),
                 F.lit(f.denominator).cast("long").alias("den")) for f in fracs])))
    groups = bounds.select(*by, "n")
    targets = groups.crossJoin(F.broadcast(probs_df))
    h_num = F.col("num") * (F.col("n") + 1)
    lo = F.call_function("div", h_num, F.col("den"))
    rem = h_num - lo * F.col("den")
    inside = (lo >= 1) & ((lo < F.col("n")) | ((lo == F.col("n")) & (rem == 0)))
    if clamp:
        lo_rank = F.when(lo < 1, F.lit(1)).when(lo >= F.col("n"), F.col("n")).otherwise(lo)
        rem_adj = F.when((lo < 1) | (lo >= F.col("n")), F.lit(0)).otherwise(rem)
        valid = F.col("n") > 0
    else:
        lo_rank, rem_adj, valid = lo, rem, inside
    targets = targets.select(*by, "p", "n", "den", valid.alias("valid"),
                             lo_rank.cast("long").alias("r_lo"), rem_adj.cast("long").alias("rem"))
    wanted = targets.filter("valid").select(*by, "p", "r_lo", "rem", "den").withColumn(
        "r_hi", F.when(F.col("rem") > 0, F.col("r_lo") + 1).otherwise(F.col("r_lo")))
    needed = wanted.select(*by, "p", F.explode(F.array("r_lo", "r_hi")).alias("r")).distinct()
    placed = needed.join(offsets.select(*by, "bucket", "bucket_start", "bucket_end"),
                         on=by, how="inner") if by else needed.crossJoin(
        offsets.select("bucket", "bucket_start", "bucket_end"))
    placed = placed.filter((F.col("r") >= F.col("bucket_start")) & (F.col("r") <= F.col("bucket_end")))
    picked = placed.join(ranked, on=[*by, "bucket"], how="inner").filter(
        (F.col("r") >= F.col("rank_lo")) & (F.col("r") <= F.col("rank_hi"))) \
        .select(*by, "p", "r", "v")

    lo_v = picked.select(*by, "p", F.col("r").alias("r_lo"), F.col("v").alias("x_lo"))
    hi_v = picked.select(*by, "p", F.col("r").alias("r_hi"), F.col("v").alias("x_hi"))
    interp = wanted.join(lo_v, on=[*by, "p", "r_lo"]).join(hi_v, on=[*by, "p", "r_hi"])
    step = (F.col("x_hi") - F.col("x_lo")) * F.col("rem")
    result = value_type if isinstance(value_type, T.DoubleType) else RESULT
    interp = interp.select(*by, "p", (F.col("x_lo") + step / F.col("den")).cast(result).alias("value"))
    out = targets.select(*by, "p", "n").join(interp, on=[*by, "p"], how="left")
    return out.select(*by, "p", "n", "value")
