"""The season view and the holiday-season sales reports.

Every report takes the season view ``v`` (see :func:`season_view`) and
aggregates it once; ratios are taken on exact, unscaled sums, and scaling to
millions or thousands happens last, in decimal, rounding half away from zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.functions import calendar as cal
from tillsight.functions.numeric import (
    growth_rate, millions, ratio, rounded_ratio, scale_truncate, thousands, total,
)
from tillsight.operators.aggregates import grand_total, group_count, group_totals, latest_period
from tillsight.operators.filters import exclude_months
from tillsight.operators.periods import (
    latest_period_rows, latest_vs_previous, previous_period_inner, previous_period_left,
)
from tillsight.operators.ranking import dense_rank_by
from tillsight.operators.reshape import pivot_measure
from tillsight.operators.shares import grand_total_share, parent_share

# The lone partial month at the start of the extract, left out of every season.
DEFAULT_EXCLUDED_MONTHS = ((2018, 1),)

DERIVED_COLUMNS = ("season_year", "season_label", "year", "end_date_of_month",
                   "weekday", "weekday_name", "hour")


def season_view(sales: DataFrame, exclude: Sequence[tuple[int, int]] = DEFAULT_EXCLUDED_MONTHS,
                name: str | None = None, last_month: int = 1) -> DataFrame:
    """Sales rows with season and calendar columns, excluded months removed.

    Rows without a date are dropped too. Every input column passes through
    unchanged, followed by season_year, season_label, year, end_date_of_month,
    weekday (1 = Sunday), weekday_name and hour (from the 'HH:mm:ss' text).
    With ``name`` the result is also registered as a temporary view.
    """
    kept = exclude_months(sales, "date", exclude)
    sy = cal.season_year("date", last_month)
    view = kept.select(
        "*",
        sy.alias("season_year"),
        cal.season_label_of(sy).alias("season_label"),
        cal.calendar_year("date").alias("year"),
        cal.month_end("date").alias("end_date_of_month"),
        cal.weekday_number("date").alias("weekday"),
        cal.weekday_name("date").alias("weekday_name"),
        cal.hour_of_day("time").alias("hour"),
    )
    if name:
        view.createOrReplaceTempView(name)
    return view


def _label(year_col: str = "season_year"):
    return cal.season_label_of(year_col).alias("season_label")


def season_summary(v: DataFrame) -> DataFrame:
    """Revenue, quantity, cost and profit per season (millions; quantity in thousands)."""
    agg = group_totals(v, "season_year", ["total_sales", "quantity", "cost", "profit"])
    return agg.select(
        "season_year", _label(),
        millions("total_sales").alias("sales"),
        thousands("quantity").alias("quantity"),
        millions("cost").alias("cost"),
        millions("profit").alias("profit"),
    )


def latest_season_growth(v: DataFrame, truncate_quantity: bool = True) -> DataFrame:
    """The latest season against the one before, for sales, quantity and profit.

    Quantities are whole thousands truncated toward zero (the report's own
    convention); pass ``truncate_quantity=False`` for rounded thousands.
    """
    measures = ["sales", "quantity", "profit"]
    agg = group_totals(v, "season_year", {"sales": "total_sales", "quantity": "quantity",
                                          "profit": "profit"})
    pair = latest_vs_previous(agg, "season_year", measures, suffix="_prev_season")

    def qty(c):
        return scale_truncate(c, 3) if truncate_quantity else thousands(c)

    return pair.select(
        "season_year", _label(),
        millions("sales").alias("sales"),
        millions("sales_prev_season").alias("sales_prev_season"),
        growth_rate("sales", "sales_prev_season", 3).alias("sales_growth_percentage"),
        qty("quantity").alias("quantity"),
        qty("quantity_prev_season").alias("quantity_prev_season"),
        growth_rate(F.col("quantity").cast("decimal(20,0)"),
                    F.col("quantity_prev_season").cast("decimal(20,0)"), 3)
        .alias("quantity_growth_percentage"),
        millions("profit").alias("profit"),
        millions("profit_prev_season").alias("profit_prev_season"),
        growth_rate("profit", "profit_prev_season", 3).alias("profit_growth_percentage"),
    )


def season_growth(v: DataFrame) -> DataFrame:
    """Year-over-year sales growth of every season with a direct predecessor."""
    agg = group_totals(v, "season_year", {"sales": "total_sales"})
    pair = previous_period_inner(agg, "season_year", ["sales"], suffix="_prev_season")
    return pair.select(
        "season_year", _label(),
        millions("sales").alias("sales"),
        millions("sales_prev_season").alias("sales_prev_season"),
        growth_rate("sales", "sales_prev_season", 3).alias("growth_yoy"),
    )


def channel_share_by_season(v: DataFrame) -> DataFrame:
    """Each channel's revenue within each season and its share of the season."""
    agg = group_totals(v, ["season_year", "purchase_type"], {"sales": "total_sales"})
    with_total = parent_share(agg, ["season_year"], "sales", "season_sales")
    return with_total.select(
        "season_year", _label(), "purchase_type",
        millions("sales").alias("sales"),
        millions("season_sales").alias("total_sales"),
        rounded_ratio("sales", "season_sales", 3).alias("sales_ratio"),
    ).orderBy("season_year", "purchase_type")


def country_revenue(v: DataFrame) -> DataFrame:
    """Revenue by country over all seasons, largest first (on the rounded value)."""
    agg = group_totals(v, "country", {"sales": "total_sales"})
    out = agg.select("country", millions("sales").alias("sales"))
    return out.orderBy(F.col("sales").desc(), F.col("country").asc())


def city_revenue(v: DataFrame) -> DataFrame:
    """Revenue by country and city; by country, then rounded revenue descending."""
    agg = group_totals(v, ["country", "city"], {"sales": "total_sales"})
    out = agg.select("country", "city", millions("sales").alias("sales"))
    return out.orderBy(F.col("country").asc(), F.col("sales").desc(), F.col("city").asc())


def country_latest_growth(v: DataFrame) -> DataFrame:
    """Countries selling in the latest season against their previous season."""
    agg = group_totals(v, ["season_year", "country"], {"sales": "total_sales"})
    paired = previous_period_left(agg, "season_year", ["country"], ["sales"], suffix="_prev")
    latest = latest_period_rows(paired, "season_year")
    out = latest.select(
        "season_year", _label(), "country",
        millions("sales").alias("sales"),
        millions("sales_prev").alias("prev_sales"),
        growth_rate("sales", "sales_prev").alias("sales_growth_percentage"),
    )
    return out.orderBy(F.col("season_year"), F.col("sales").desc(), F.col("country"))


def _share_of_grand_total(v: DataFrame, key: str, places: int | None) -> DataFrame:
    agg = group_totals(v, key, {"sales": "total_sales"})
    with_total = grand_total_share(agg, "sales", "grand_total", whole=True)
    share = (ratio("sales", "grand_total") if places is None
             else rounded_ratio("sales", "grand_total", places))
    return with_total.select(key, F.col("sales").cast(T.DecimalType(38, 4)).alias("sales"),
                             share.alias("sales_proportion"))


def age_group_share(v: DataFrame) -> DataFrame:
    """Revenue per age band and its share of the whole-unit grand total."""
    return _share_of_grand_total(v, "customer_age_range", None)


def gender_share(v: DataFrame) -> DataFrame:
    """Revenue per gender and its share of the whole-unit grand total."""
    return _share_of_grand_total(v, "gender", None).orderBy("gender")


def channel_share(v: DataFrame) -> DataFrame:
    """Revenue per channel and its share of the grand total, to three places."""
    return _share_of_grand_total(v, "purchase_type", 3).orderBy("purchase_type")


def _share_within_age(v: DataFrame, child: str) -> DataFrame:
    agg = group_totals(v, ["customer_age_range", child], {"sales": "total_sales"})
    with_total = parent_share(agg, ["customer_age_range"], "sales", "band_sales")
    return with_total.select(
        "customer_age_range", child,
        millions("sales").alias("sales"),
        millions("band_sales").alias("total_sales"),
        rounded_ratio("sales", "band_sales", 3).alias("sales_proportion"),
    ).orderBy("customer_age_range", child)


def channel_share_by_age(v: DataFrame) -> DataFrame:
    """Within each age band, each channel's revenue and share of the band."""
    return _share_within_age(v, "purchase_type")


def payment_share_by_age(v: DataFrame) -> DataFrame:
    """Within each age band, each payment method's revenue and share of the band."""
    return _share_within_age(v, "payment_method")


def _performance(v: DataFrame, keys: list[str], detail: bool) -> DataFrame:
    aggs = [
        F.sum("total_sales").alias("sales"),
        F.sum("profit").alias("profit"),
        F.sum("unit_price").alias("price_sum"),
        F.count("unit_price").alias("price_count"),
    ]
    if detail:
        aggs += [F.sum("quantity").alias("quantity"),
                 F.min("unit_price").alias("min_price"),
                 F.max("unit_price").alias("max_price")]
    agg = v.groupBy(*keys).agg(*aggs)
    with_total = grand_total_share(agg, "sales", "grand_total", whole=True)
    cols = [*keys, millions("sales").alias("sales"),
            rounded_ratio("sales", "grand_total", 3).alias("sales_proportion")]
    if detail:
        cols += [F.col("quantity").cast("long").alias("quantity"),
                 F.round("min_price", 2).cast("double").alias("min_unit_price"),
                 F.round("max_price", 2).cast("double").alias("max_unit_price")]
    cols += [rounded_ratio("price_sum", "price_count", 2).alias("avg_unit_price"),
             rounded_ratio("profit", "sales", 4).alias("profit_ratio")]
    return with_total.select(*cols).orderBy(*keys)


def category_performance(v: DataFrame) -> DataFrame:
    """Per category: revenue, share of the grand total, mean price, profit ratio."""
    return _performance(v, ["product_category"], detail=False)


def product_performance(v: DataFrame) -> DataFrame:
    """Per product: revenue, share of the grand total, units, price range, profit ratio."""
    return _performance(v, ["product_category", "product_name"], detail=True)


def orders_by_gender_weekday(v: DataFrame) -> DataFrame:
    """Sales rows per gender and weekday (rows, not distinct transactions)."""
    counts = group_count(v, ["gender", "weekday"])
    return counts.select("gender", "weekday", cal.weekday_name_of("weekday").alias("weekday_name"),
                         "nb_orders").orderBy("gender", "weekday")


def orders_by_hour(v: DataFrame) -> DataFrame:
    """Sales rows per hour of the day; unreadable times form the NULL hour."""
    return group_count(v, ["hour"]).orderBy("hour")


def latest_season(v: DataFrame) -> DataFrame:
    """One row: the largest season year in the view and its label."""
    latest = latest_period(v, "season_year", "latest_season_year")
    return latest.select("latest_season_year",
                         cal.season_label_of("latest_season_year").alias("season_label"))


def season_grand_total(v: DataFrame) -> DataFrame:
    """One row: the view's revenue in whole units, as the share reports divide by it."""
    return grand_total(v, "total_sales", "grand_total")


def growth_drivers(v: DataFrame) -> DataFrame:
    """Split each season's revenue change into volume and price effects.

    With P = revenue / quantity: volume = (Q1 - Q0) P0 and price = (P1 - P0) Q1,
    which add up to the change R1 - R0.
    """
    agg = group_totals(v, "season_year", {"revenue": "total_sales", "qty": "quantity"})
    pair = previous_period_inner(agg, "season_year", ["revenue", "qty"], suffix="_prev")
    r1, r0 = F.col("revenue").cast("double"), F.col("revenue_prev").cast("double")
    q1, q0 = F.col("qty").cast("double"), F.col("qty_prev").cast("double")
    p1, p0 = F.try_divide(r1, q1), F.try_divide(r0, q0)
    valid = (q1 != 0) & (q0 != 0)
    return pair.select(
        "season_year",
        r1.alias("revenue"), r0.alias("prev_revenue"),
        (F.col("revenue") - F.col("revenue_prev")).cast("double").alias("revenue_change"),
        F.when(valid, (q1 - q0) * p0).alias("volume_effect"),
        F.when(valid, (p1 - p0) * q1).alias("price_effect"),
    )


def country_season_rank(v: DataFrame) -> DataFrame:
    """Countries ranked by exact revenue within each season, gap-free."""
    agg = group_totals(v, ["season_year", "country"], {"sales": "total_sales"})
    return dense_rank_by(agg, ["season_year"], "sales", "sales_rank")


def season_product_growth(v: DataFrame) -> DataFrame:
    """Each product's seasonal revenue against its previous season, with rank."""
    keys = ["product_category", "product_name"]
    agg = group_totals(v, ["season_year", *keys], {"sales": "total_sales"})
    paired = previous_period_left(agg, "season_year", keys, ["sales"], suffix="_prev")
    ranked = dense_rank_by(paired, ["season_year"], "sales", "sales_rank")
    return ranked.select("season_year", *keys, "sales", F.col("sales_prev").alias("prev_sales"),
                         growth_rate("sales", "sales_prev").alias("growth"), "sales_rank")


def season_channel_growth(v: DataFrame) -> DataFrame:
    """Each channel's seasonal revenue against its previous season, and its
    contribution to the whole view's growth (change over last season's total)."""
    agg = group_totals(v, ["season_year", "purchase_type"], {"sales": "total_sales"})
    agg = agg.withColumn("total", F.sum("sales").over(Window.partitionBy("season_year")))
    paired = previous_period_left(agg, "season_year", ["purchase_type"], ["sales", "total"], suffix="_prev")
    return paired.select(
        "season_year", "purchase_type", "sales", F.col("sales_prev").alias("prev_sales"),
        growth_rate("sales", "sales_prev").alias("growth"),
        ratio(F.col("sales") - F.col("sales_prev"), "total_prev").alias("contribution"),
    )


# Channels shown as columns of the season-by-channel table, as stored.
PIVOT_CHANNELS = ("Online", "Store", "Market")


def season_channel_pivot(v: DataFrame) -> DataFrame:
    """One row per season, one revenue column per listed channel (NULL if none)."""
    wide = pivot_measure(v, ["season_year"], "purchase_type", list(PIVOT_CHANNELS),
                         "total_sales", names=["online_sales", "store_sales", "market_sales"])
    return wide.select(
        "season_year",
        *[F.col(c).cast(T.DecimalType(38, 4)).alias(c)
          for c in ("online_sales", "store_sales", "market_sales")])


def weekday_hour_heatmap(v: DataFrame) -> DataFrame:
    """Full 7 x 24 grid of sales rows and revenue; zero where nothing was sold.

    The counts aggregate the rows; the grid itself is generated (168 rows)
    and left-joined, so empty cells appear.
    """
    counts = (v.filter(F.col("hour").isNotNull())
              .groupBy("weekday", "hour")
              .agg(F.count(F.lit(1)).alias("nb_orders"), total("total_sales").alias("sales")))
    spark = v.sparkSession
    grid = (spark.range(1, 8).select(F.col("id").cast("int").alias("weekday"))
            .crossJoin(spark.range(0, 24).select(F.col("id").cast("int").alias("hour"))))
    joined = grid.join(counts, on=["weekday", "hour"], how="left")
    return joined.select(
        "weekday", cal.weekday_name_of("weekday").alias("weekday_name"), "hour",
        F.coalesce("nb_orders", F.lit(0)).cast("long").alias("nb_orders"),
        F.coalesce("sales", F.lit(0).cast(T.DecimalType(38, 4))).alias("sales"),
    ).orderBy("weekday", "hour")


# The sixteen seasonal reports, by name.
SEASON_REPORTS = {
    "season_summary": season_summary,
    "latest_season_growth": latest_season_growth,
    "season_growth": season_growth,
    "channel_share_by_season": channel_share_by_season,
    "country_revenue": country_revenue,
    "city_revenue": city_revenue,
    "country_latest_growth": country_latest_growth,
    "age_group_share": age_group_share,
    "gender_share": gender_share,
    "channel_share": channel_share,
    "channel_share_by_age": channel_share_by_age,
    "payment_share_by_age": payment_share_by_age,
    "category_performance": category_performance,
    "product_performance": product_performance,
    "orders_by_gender_weekday": orders_by_gender_weekday,
    "orders_by_hour": orders_by_hour,
}
