"""Sales-dashboard measures over order lines.

Inputs are order lines, each line once, with whatever attributes the caller
attached (store country, product category, ...). Ratios are ratios of sums,
never means of line ratios, and are NULL on a zero denominator.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.functions.calendar import month_range
from tillsight.functions.numeric import ratio, total
from tillsight.operators.periods import previous_period_left
from tillsight.operators.ranking import dense_rank_by

DEC = T.DecimalType(38, 4)


def sales_kpis(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Revenue, profit, units, margin and distinct orders at any grain."""
    agg = lines.groupBy(*by).agg(
        total("total_sales").alias("revenue"),
        total("profit").alias("profit"),
        F.sum("quantity").cast("long").alias("quantity"),
        F.countDistinct("order_id").alias("orders"),
    )
    return agg.select(*by, "revenue", "profit", "quantity",
                      ratio("profit", "revenue").alias("margin"), "orders")


def calendar_growth(agg: DataFrame, period: str, keys: Sequence[str], measure: str,
                    months: int = 1, null_safe: bool = True) -> DataFrame:
    """Add the previous calendar period's ``measure`` and the growth on it.

    The period column holds month starts; "previous" is ``months`` earlier,
    so a missing month yields NULL rather than an older row. With
    ``null_safe`` a NULL key is compared to the previous period's NULL key.
    """
    earlier = F.lag(F.struct(period, measure)).over(Window.partitionBy(*keys).orderBy(period))
    follows = F.add_months(F.col(f"__earlier.{period}"), months) == F.col(period)
    for k in keys if not null_safe else ():
        follows = follows & F.col(k).isNotNull()
    joined = agg.withColumn("__earlier", earlier) \
        .withColumn(f"prev_{measure}", F.when(follows, F.col(f"__earlier.{measure}"))).drop("__earlier")
    return joined.withColumn(
        f"{measure}_growth",
        ratio(F.col(measure) - F.col(f"prev_{measure}"), F.col(f"prev_{measure}")))


def growth_trend(lines: DataFrame, period: str = "month", by: Sequence[str] = (),
                 months: int = 1) -> DataFrame:
    """Revenue and profit per period of ``months`` and segment, with growth on the previous period."""
    agg = lines.groupBy(period, *by).agg(total("total_sales").alias("revenue"),
                                         total("profit").alias("profit"))
    return calendar_growth(agg, period, by, "revenue", months)


def drill_down(lines: DataFrame, hierarchy: Sequence[str]) -> DataFrame:
    """Revenue, profit and margin at every level of a hierarchy (ROLLUP).

    ``level`` is the number of hierarchy columns grouped (0 = grand total);
    columns rolled up at a level are NULL, while a NULL member at a deeper
    level is a real group, told apart by the level.
    """
    depth = len(hierarchy)
    agg = lines.rollup(*hierarchy).agg(
        F.grouping_id().alias("__gid"),
        total("total_sales").alias("revenue"),
        total("profit").alias("profit"),
    )
    # grouping_id has bit (depth - 1 - i) set when hierarchy[i] is rolled up.
    rolled = sum(F.shiftright("__gid", i).bitwiseAND(1) for i in range(depth)) if depth else F.lit(0)
    return agg.select((F.lit(depth) - rolled).cast("int").alias("level"), *hierarchy,
                      "revenue", "profit", ratio("profit", "revenue").alias("margin"))


def monthly_series(lines: DataFrame, period: str = "month", measures: dict | None = None
                   ) -> DataFrame:
    """Monthly totals with every month between the first and last present.

    Each month present also fills the gap up to the next one, so months
    without lines appear with zero.
    """
    measures = measures or {"revenue": total("total_sales")}
    agg = lines.groupBy(period).agg(*[expr.alias(name) for name, expr in measures.items()])
    following = F.lead(period).over(Window.orderBy(period))
    filled = agg.filter(F.col(period).isNotNull()) \
        .withColumn("__last", F.coalesce(F.add_months(following, -1), F.col(period))) \
        .withColumn("__month", F.explode(month_range(period, "__last")))
    return filled.select(F.col("__month").alias(period), *[
        F.coalesce(F.when(F.col("__month") == F.col(period), F.col(name)),
                   F.lit(0).cast(agg.schema[name].dataType)).alias(name) for name in measures])


def declining_periods(monthly: DataFrame, period: str = "month",
                      measure: str = "revenue") -> DataFrame:
    """Periods below the previous one, with the drop and the position in a run.

    ``monthly`` must hold one row per consecutive period (see
    :func:`monthly_series`); it is one row per month, so the ordered window
    over it is small.
    """
    w = Window.orderBy(period)
    prev = F.lag(measure).over(w)
    flagged = monthly.select(period, measure, prev.alias(f"prev_{measure}"))
    flagged = flagged.withColumn(
        "__decline", F.coalesce(F.col(measure) < F.col(f"prev_{measure}"), F.lit(False)))
    runs = flagged.withColumn(
        "__run", F.sum(F.when(F.col("__decline"), 0).otherwise(1)).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    positioned = runs.withColumn(
        "run_position",
        (F.row_number().over(Window.partitionBy("__run").orderBy(period)) - 1).cast("int"))
    return positioned.filter("__decline").select(
        period, measure, f"prev_{measure}",
        (F.col(f"prev_{measure}") - F.col(measure)).cast(DEC).alias(f"{measure}_drop"),
        "run_position")


def purchase_patterns(order_totals: DataFrame, segment: str) -> DataFrame:
    """Per segment: orders per customer, mean order value, repeat-customer share.

    ``order_totals`` has one row per (segment, customer_id, order_id) with the
    order's ``revenue``. An order that several customers of a segment share
    counts once for the segment, in the row of the first of them.
    """
    first = F.row_number().over(Window.partitionBy(segment, "order_id").orderBy("customer_id")) == 1
    per_customer = order_totals.withColumn("__first", first).groupBy(segment, "customer_id").agg(
        F.count(F.lit(1)).alias("own_orders"), F.count_if("__first").alias("orders"), F.sum("revenue").alias("revenue"))
    return per_customer.groupBy(segment).agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("own_orders") >= 2).alias("repeaters"),
        F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")).select(
        segment, "customers", "orders",
        ratio("orders", "customers").alias("orders_per_customer"),
        ratio("revenue", "orders").alias("mean_order_value"),
        ratio("repeaters", "customers").alias("repeat_share"))


def calculate_measure(lines: DataFrame, measure: str, by: Sequence[str],
                      removed: Sequence[str], alias: str, instead: Column | None = None) -> DataFrame:
    """The measure per ``by`` group next to the same measure with the ``removed``
    keys taken out of the filter context (a coarser total per remaining keys).
    ``instead``, a condition on the ``by`` keys, replaces the filter taken out:
    the coarser total then counts only the groups that meet it.

    The coarse total is a window sum over the small aggregate, so the lines
    are aggregated once. NULL keys form their own groups and totals.
    """
    kept = [k for k in by if k not in removed]
    agg = lines.groupBy(*by).agg(total(measure).alias(measure))
    w = Window.partitionBy(*kept) if kept else Window.partitionBy()
    counted = F.col(measure) if instead is None else F.when(instead, F.col(measure))
    return agg.withColumn(alias, F.sum(counted).over(w).cast(DEC))


def promo_split(lines: DataFrame, by: Sequence[str], flag: str = "is_promo",
                measure: str = "total_sales") -> DataFrame:
    """Promotional and regular revenue per group and the promotional share."""
    zero = F.lit(0).cast(DEC)
    agg = lines.groupBy(*by).agg(
        F.coalesce(F.sum(F.when(F.col(flag), F.col(measure))).cast(DEC), zero).alias("promo_revenue"),
        F.coalesce(F.sum(F.when(~F.col(flag) | F.col(flag).isNull(), F.col(measure))).cast(DEC),
                   zero).alias("regular_revenue"))
    return agg.withColumn("promo_share", ratio(
        "promo_revenue", F.col("promo_revenue") + F.col("regular_revenue")))


def volatility(series: DataFrame, measure: str) -> DataFrame:
    """Count, mean, sample standard deviation and coefficient of variation."""
    x = F.col(measure).cast("double")
    agg = series.agg(F.count(F.lit(1)).alias("months"), F.avg(x).alias("mean_revenue"),
                     F.stddev_samp(x).alias("stddev_revenue"))
    return agg.select("months", "mean_revenue",
                      F.when(F.col("months") > 1, F.col("stddev_revenue")).alias("stddev_revenue"),
                      F.when((F.col("months") > 1) & (F.col("mean_revenue") != 0),
                             F.col("stddev_revenue") / F.col("mean_revenue")).alias("cv"))


def margin_against_overall(agg: DataFrame, entity: str) -> DataFrame:
    """Per-period margin next to the entity's margin over all its periods."""
    w = Window.partitionBy(entity)
    with_overall = agg.withColumn(
        "overall_margin", ratio(F.sum("profit").over(w), F.sum("revenue").over(w)))
    return with_overall.withColumn("margin", ratio("profit", "revenue")) \
        .withColumn("margin_gap", F.col("margin") - F.col("overall_margin"))


def yearly_growth_with_rank(agg: DataFrame, entity: str, year: str, group: str) -> DataFrame:
    """Previous-year revenue, growth and dense revenue rank within ``group`` per year."""
    paired = previous_period_left(agg, year, [entity], ["revenue"], suffix="_prev")
    ranked = dense_rank_by(paired, [group, year], "revenue", "country_rank")
    return ranked.withColumn("growth", ratio(F.col("revenue") - F.col("revenue_prev"),
                                             F.col("revenue_prev")))


def months_between_starts(later: Column, earlier: Column) -> Column:
    """Whole months between two month-start dates."""
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")
