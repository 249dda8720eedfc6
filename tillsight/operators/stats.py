"""Group profiles, composition and the Pearson chi-square test of independence."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.numeric import ratio
from tillsight.operators.features import present


def cluster_profiles(df: DataFrame, cluster: str, cols: Sequence[str],
                     rows_alias: str = "records") -> DataFrame:
    """Per group and feature: group size, mean of present values, overall mean, difference."""
    per = df.groupBy(cluster).agg(F.count(F.lit(1)).alias(rows_alias),
                                  *[F.avg(present(c)).alias(c) for c in cols])
    overall = df.agg(*[F.avg(present(c)).alias(f"{c}__all") for c in cols])
    joined = per.crossJoin(F.broadcast(overall))
    long = joined.select(cluster, rows_alias, F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("mean"),
                 F.col(f"{c}__all").alias("overall_mean")) for c in cols])).alias("s"))
    return long.select(cluster, "s.feature", rows_alias, "s.mean", "s.overall_mean",
                       (F.col("s.mean") - F.col("s.overall_mean")).alias("diff"))


def cluster_composition(df: DataFrame, cluster: str, category: str,
                        rows_alias: str = "records") -> DataFrame:
    """Category mix within each group, the overall mix, and the lift between them.

    Counts are one two-key aggregate; the group and category totals are
    window sums over that small table.
    """
    counts = df.groupBy(cluster, category).agg(F.count(F.lit(1)).alias(rows_alias))
    in_group = F.sum(rows_alias).over(Window.partitionBy(cluster))
    in_category = F.sum(rows_alias).over(Window.partitionBy(category))
    everything = counts.agg(F.sum(rows_alias).alias("__n"))
    out = counts.crossJoin(F.broadcast(everything)) \
        .withColumn("share_in_group", ratio(F.col(rows_alias), in_group)) \
        .withColumn("overall_share", ratio(in_category, F.col("__n")))
    return out.select(cluster, category, rows_alias, "share_in_group", "overall_share",
                      ratio("share_in_group", "overall_share").alias("lift"))


def _log_gamma_half(a: Column) -> Column:
    """ln Gamma(a) for a a positive multiple of 1/2, by stepping down to Gamma(1) or Gamma(1/2)."""
    steps = F.ceil(a).cast("int") - 1
    base = F.when(F.ceil(a) == a, F.lit(0.0)).otherwise(F.lit(0.5 * math.log(math.pi)))
    return base + F.aggregate(F.sequence(F.lit(0), steps), F.lit(0.0),
                              lambda acc, k: acc + F.when(k >= 1, F.log(a - k)).otherwise(0.0))


def chi_square_p_value(statistic: Column, dof: Column) -> Column:
    """Upper-tail probability of the chi-square distribution, as a JVM-side expression.

    Q(a, x) = Gamma(a, x) / Gamma(a) with a = dof / 2 and x = statistic / 2:
    the power series of the lower part for x < a + 1, otherwise the continued
    fraction of the upper part (modified Lentz). Both run a fixed number of
    steps that grows with sqrt(a), past the point where further steps no
    longer change a double. NULL for missing input or dof < 1.
    """
    a = dof.cast("double") / 2.0
    x = statistic.cast("double") / 2.0
    log_front = -x + a * F.log(x) - _log_gamma_half(a)
    steps = F.sequence(F.lit(1), (F.lit(200) + F.ceil(F.sqrt(a) * 40)).cast("int"))
    tiny = F.lit(1e-300)

    def series_step(acc, i):
        term = acc["term"] * x / (a + i)
        return F.struct(term.alias("term"), (acc["total"] + term).alias("total"))

    series = F.aggregate(steps, F.struct((1.0 / a).alias("term"), (1.0 / a).alias("total")),
                         series_step)
    lower = F.greatest(F.lit(0.0), 1.0 - series["total"] * F.exp(log_front))

    def fraction_step(acc, i):
        an = -i * (i - a)
        b = acc["b"] + 2.0
        d = an * acc["d"] + b
        d = F.when(F.abs(d) < tiny, tiny).otherwise(d)
        c = b + an / acc["c"]
        c = F.when(F.abs(c) < tiny, tiny).otherwise(c)
        d = 1.0 / d
        return F.struct(b.alias("b"), c.alias("c"), d.alias("d"), (acc["h"] * d * c).alias("h"))

    b0 = x + 1.0 - a
    fraction = F.aggregate(steps, F.struct(b0.alias("b"), (1.0 / tiny).alias("c"),
                                           (1.0 / b0).alias("d"), (1.0 / b0).alias("h")),
                           fraction_step)
    upper = F.least(F.lit(1.0), F.exp(log_front) * fraction["h"])
    return (F.when(statistic.isNull() | dof.isNull() | (dof < 1) | F.isnan(statistic), None)
            .when(x <= 0, F.lit(1.0))
            .when(x < a + 1, lower)
            .otherwise(upper))


def relative_trends(df: DataFrame, by: Sequence[str], year: str, quarter: str, cols: Sequence[str],
                    places: int = 6) -> DataFrame:
    """Per group: rows and each column's yearly trend as a share of its mean level.

    The trend is the slope of the least-squares line through the quarterly
    means, each quarter weighing once. It is NULL with fewer than two quarters
    or a mean level of zero. NULL keys form groups of their own.
    """
    quarterly = df.groupBy(*by, year, quarter).agg(
        F.count(F.lit(1)).alias("__rows"), *[F.avg(present(c)).alias(c) for c in cols])
    time = F.col(year) + (F.col(quarter) - 1) / 4
    trends = [F.when(F.count(c) >= 2, F.round(F.try_divide(F.regr_slope(c, time), F.avg(c)), places)).alias(f"{c}_trend")
              for c in cols]
    return quarterly.groupBy(*by).agg(F.sum("__rows").alias("records"), *trends)


def chi_square_test(df: DataFrame, a: str, b: str) -> DataFrame:
    """Pearson test of independence between two categorical columns.

    Rows with a NULL in either column are dropped. Uses
    statistic = N (sum over observed cells of O^2 / (row total x column total) - 1),
    which equals the sum of (O - E)^2 / E over all r x c cells, empty cells
    included, without materialising the empty cells. No continuity correction.
    """
    pairs = df.filter(F.col(a).isNotNull() & F.col(b).isNotNull())
    cells = pairs.groupBy(a, b).agg(F.count(F.lit(1)).cast("double").alias("o"))
    rows = cells.groupBy(a).agg(F.sum("o").alias("row_total"))
    cols = cells.groupBy(b).agg(F.sum("o").alias("col_total"))
    joined = cells.join(rows, a).join(cols, b)
    parts = joined.agg(F.sum(F.col("o") * F.col("o") / (F.col("row_total") * F.col("col_total")))
                       .alias("s"), F.sum("o").alias("n"))
    shape = rows.agg(F.count(F.lit(1)).alias("r")).crossJoin(cols.agg(F.count(F.lit(1)).alias("c")))
    stat = parts.crossJoin(shape).select(
        (F.col("n") * (F.col("s") - 1)).alias("statistic"),
        ((F.col("r") - 1) * (F.col("c") - 1)).cast("int").alias("dof"))
    return stat.select("statistic", "dof", chi_square_p_value(F.col("statistic"), F.col("dof")).alias("p_value"))
