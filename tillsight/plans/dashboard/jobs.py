"""Sales-dashboard jobs.

Each job reads the order-line export (each (order_id, line_no) once: the
export repeats some lines as exact copies), attaches store, product or
shopper attributes where needed, and returns one dashboard table. Dates,
months and years of ``order_ts`` are taken in UTC.
"""

from __future__ import annotations

import datetime
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.functions import calendar as cal
from tillsight.functions.numeric import ratio, total
from tillsight.operators import audit, baskets, events, measures
from tillsight.operators.dimensions import attach, keep_members
from tillsight.operators.ranking import top_performers
from tillsight.operators.reshape import unpivot_measures
from tillsight.operators.rfm import distinct_lines
from tillsight.session import materialize, output_dir
from tillsight.sources import tables

DEC = T.DecimalType(38, 4)


def _lines(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    return tables.distinct_order_lines(spark, base, *columns)


# Default dashboard slicer: the 2021 holiday season, two markets, two categories.
SLICER_DATES = (datetime.date(2021, 11, 1), datetime.date(2022, 1, 31))
SLICER_COUNTRIES = ("Germany", "France")
SLICER_CATEGORIES = ("Toys", "Decorations")

GRAIN_MONTHS = {"month": 1, "quarter": 3, "year": 12}

SLICE_COLUMNS = ("order_id", "line_no", "order_ts", "customer_id", "store_id", "product_id",
                 "quantity", "total_sales", "profit", "is_promo")


def slice_sales(spark: SparkSession, base: str,
                dates: tuple[datetime.date, datetime.date] = SLICER_DATES,
                countries: Sequence[str] | None = SLICER_COUNTRIES,
                categories: Sequence[str] | None = SLICER_CATEGORIES,
                stores: Sequence[int] | None = None, segments: Sequence[str] | None = None) -> DataFrame:
    """Order lines matching the slicer: UTC order date in the inclusive range,
    and store country, product category, store and customer segment among the
    chosen ones (None: any).

    The date bounds become an instant range on ``order_ts`` that reaches the
    Parquet scan; dimension members are semi joins, so unknown stores or
    products never match.
    """
    lo = datetime.datetime.combine(dates[0], datetime.time(), datetime.timezone.utc)
    hi = datetime.datetime.combine(dates[1] + datetime.timedelta(days=1), datetime.time(),
                                   datetime.timezone.utc)
    raw = tables.order_lines(spark, base).select(*SLICE_COLUMNS)
    in_range = raw.filter((F.col("order_ts") >= F.lit(lo)) & (F.col("order_ts") < F.lit(hi)))
    out = in_range
    if countries is not None:
        out = keep_members(out, tables.stores(spark, base), "store_id", "country", countries)
    if categories is not None:
        out = keep_members(out, tables.products(spark, base), "product_id", "product_category",
                           categories)
    if stores is not None:
        out = out.filter(F.col("store_id").isin(list(stores)))
    if segments is not None:
        out = keep_members(out, tables.shoppers(spark, base), "customer_id", "customer_segment",
                           segments)
    return out.dropDuplicates(["order_id", "line_no"]).select(*SLICE_COLUMNS)


def sales_kpis(spark: SparkSession, base: str) -> DataFrame:
    """KPIs per UTC order year and store country."""
    lines = _lines(spark, base, "order_ts", "store_id", "total_sales", "profit", "quantity")
    lines = attach(lines, tables.stores(spark, base), "store_id", ["country"])
    lines = lines.withColumn("order_year", cal.utc_year("order_ts"))
    return measures.sales_kpis(lines, ["order_year", "country"])


def growth_trend(spark: SparkSession, base: str, grain: str = "month") -> DataFrame:
    """Revenue and profit per month, quarter or year and product category, with
    growth on the period before; ``grain`` also names the column of period starts."""
    lines = _lines(spark, base, "order_ts", "product_id", "total_sales", "profit")
    lines = attach(lines, tables.products(spark, base), "product_id", ["product_category"])
    lines = lines.withColumn(grain, F.trunc(cal.utc_month("order_ts"), grain))
    out = measures.growth_trend(lines, grain, ["product_category"], GRAIN_MONTHS[grain])
    return out.select(grain, "product_category", "revenue", "profit", "prev_revenue",
                      "revenue_growth")


def drill_down(spark: SparkSession, base: str) -> DataFrame:
    """Revenue, profit and margin at every level of country > city > store."""
    lines = _lines(spark, base, "store_id", "total_sales", "profit")
    lines = attach(lines, tables.stores(spark, base), "store_id", ["country", "city"])
    return measures.drill_down(lines, ["country", "city", "store_id"])


def monthly_revenue_trend(spark: SparkSession, base: str) -> DataFrame:
    """Revenue and active customers per UTC month, months without lines as zero."""
    lines = _lines(spark, base, "order_ts", "customer_id", "total_sales") \
        .withColumn("month", cal.utc_month("order_ts"))
    return measures.monthly_series(lines, "month", {
        "revenue": total("total_sales"),
        "active_customers": F.countDistinct("customer_id"),
    })


def declining_periods(spark: SparkSession, base: str) -> DataFrame:
    """Months whose revenue fell below the previous calendar month's."""
    lines = _lines(spark, base, "order_ts", "total_sales") \
        .withColumn("month", cal.utc_month("order_ts"))
    return measures.declining_periods(measures.monthly_series(lines, "month"))


def revenue_volatility(spark: SparkSession, base: str) -> DataFrame:
    """Mean, sample standard deviation and coefficient of variation of monthly revenue."""
    lines = _lines(spark, base, "order_ts", "total_sales") \
        .withColumn("month", cal.utc_month("order_ts"))
    return measures.volatility(measures.monthly_series(lines, "month"), "revenue")


def purchase_patterns(spark: SparkSession, base: str) -> DataFrame:
    """Per customer segment: orders per customer, mean order value, repeat share.

    Lines are first reduced to one row per (customer, order), and only then
    joined to the shopper dimension, which grows with the customer base.
    """
    lines = _lines(spark, base, "customer_id", "total_sales").filter(F.col("customer_id").isNotNull())
    orders = lines.groupBy("customer_id", "order_id").agg(total("total_sales").alias("revenue"))
    orders = attach(orders, tables.shoppers(spark, base), "customer_id", ["customer_segment"])
    return measures.purchase_patterns(orders, "customer_segment")


def calculate_measure(spark: SparkSession, base: str, year: int = 2022) -> DataFrame:
    """Revenue per country and category in a year next to the country's total
    for that year with the category filter removed."""
    lo = datetime.datetime(year, 1, 1, tzinfo=datetime.timezone.utc)
    hi = datetime.datetime(year + 1, 1, 1, tzinfo=datetime.timezone.utc)
    raw = tables.order_lines(spark, base).select("order_id", "line_no", "order_ts", "store_id",
                                                 "product_id", "total_sales")
    lines = raw.filter((F.col("order_ts") >= F.lit(lo)) & (F.col("order_ts") < F.lit(hi))) \
        .dropDuplicates(["order_id", "line_no"])
    lines = attach(lines, tables.stores(spark, base), "store_id", ["country"])
    lines = attach(lines, tables.products(spark, base), "product_id", ["product_category"])
    out = measures.calculate_measure(lines, "total_sales", ["country", "product_category"],
                                     ["product_category"], "country_revenue")
    return out.select("country", "product_category", F.col("total_sales").alias("revenue"),
                      "country_revenue",
                      ratio("total_sales", "country_revenue").alias("share_of_country"))


def top_products_by_revenue(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k products with the highest revenue (ties: smaller product_id)."""
    lines = _lines(spark, base, "product_id", "total_sales")
    per_product = lines.groupBy("product_id").agg(total("total_sales").alias("revenue"))
    top = top_performers(per_product, "product_id", "revenue", k, alias="product_rank")
    named = attach(top, tables.products(spark, base), "product_id", ["product_name"])
    return named.select("product_rank", "product_id", "product_name", "revenue") \
        .orderBy("product_rank")


def top_stores_per_country(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """The k highest-revenue stores of each country (ties: smaller store_id)."""
    lines = _lines(spark, base, "store_id", "total_sales")
    per_store = lines.groupBy("store_id").agg(total("total_sales").alias("revenue"))
    known = per_store.join(tables.stores(spark, base).select("store_id", "store_name", "country"),
                           on="store_id", how="inner")
    top = top_performers(known, "store_id", "revenue", k, within=["country"], alias="store_rank")
    return top.select("country", "store_rank", "store_id", "store_name", "revenue") \
        .orderBy("country", "store_rank")


def monthly_revenue_lag(spark: SparkSession, base: str) -> DataFrame:
    """Each store's monthly revenue next to its previous month with sales."""
    lines = _lines(spark, base, "order_ts", "store_id", "total_sales") \
        .withColumn("month", cal.utc_month("order_ts"))
    agg = lines.groupBy("store_id", "month").agg(total("total_sales").alias("revenue"))
    # One row per store and month: the per-store window is small.
    win = Window.partitionBy("store_id").orderBy("month")
    out = agg.select("store_id", "month", "revenue",
                     F.lag("month").over(win).alias("prev_month"),
                     F.lag("revenue").over(win).alias("prev_revenue"))
    return out.withColumn("months_gap", measures.months_between_starts(F.col("month"),
                                                                       F.col("prev_month")))


def kpi_unpivot(spark: SparkSession, base: str) -> DataFrame:
    """Yearly revenue, profit, cost and quantity in long form (NULL values left out)."""
    lines = _lines(spark, base, "order_ts", "total_sales", "profit", "cost", "quantity") \
        .withColumn("order_year", cal.utc_year("order_ts"))
    wide = lines.groupBy("order_year").agg(
        total("total_sales").alias("revenue"), total("profit").alias("profit"),
        total("cost").alias("cost"), F.sum("quantity").cast(DEC).alias("quantity"))
    return unpivot_measures(wide, ["order_year"], ["revenue", "profit", "cost", "quantity"],
                            "metric", "value")


def store_performance_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """Per listed store and year: revenue, profit, margin, growth, rank in country."""
    lines = _lines(spark, base, "order_ts", "store_id", "total_sales", "profit") \
        .withColumn("order_year", cal.utc_year("order_ts"))
    agg = lines.groupBy("store_id", "order_year").agg(total("total_sales").alias("revenue"),
                                                      total("profit").alias("profit"))
    known = agg.join(tables.stores(spark, base).select("store_id", "country"), "store_id", "inner")
    scored = measures.yearly_growth_with_rank(known, "store_id", "order_year", "country")
    return scored.select("store_id", "order_year", "country", "revenue", "profit",
                         ratio("profit", "revenue").alias("margin"),
                         F.col("revenue_prev").alias("prev_revenue"), "growth", "country_rank")


def category_margin_trend(spark: SparkSession, base: str) -> DataFrame:
    """Monthly margin of each category against its margin over the whole period."""
    lines = _lines(spark, base, "order_ts", "product_id", "total_sales", "profit")
    lines = attach(lines, tables.products(spark, base), "product_id", ["product_category"]) \
        .withColumn("month", cal.utc_month("order_ts"))
    agg = lines.groupBy("product_category", "month").agg(total("total_sales").alias("revenue"),
                                                         total("profit").alias("profit"))
    out = measures.margin_against_overall(agg, "product_category")
    return out.select("product_category", "month", "revenue", "profit", "margin",
                      "overall_margin", "margin_gap")


def promo_revenue_split(spark: SparkSession, base: str) -> DataFrame:
    """Promotional and regular revenue per UTC year and the promotional share."""
    lines = _lines(spark, base, "order_ts", "is_promo", "total_sales") \
        .withColumn("order_year", cal.utc_year("order_ts"))
    return measures.promo_split(lines, ["order_year"])


def product_affinity(spark: SparkSession, base: str) -> DataFrame:
    """Which products are bought together more often than chance would give; returns are no purchases."""
    bought = tables.order_lines(spark, base).filter("quantity > 0").select("order_id", "product_id")
    return baskets.product_affinity(bought)


def store_opening_effect(spark: SparkSession, base: str) -> DataFrame:
    """Revenue before and after each store opened and closed, for the store and its neighbours.

    Covers the order lines and the receipts of the years before them.
    """
    lines = _lines(spark, base, "store_id", "order_ts", "total_sales").select(
        "store_id", cal.utc_date("order_ts").alias("day"), "total_sales")
    receipts = tables.past_receipts(spark, base).dropDuplicates(["receipt_id"]).select(
        "store_id", cal.utc_date("sold_at").alias("day"), "total_sales")
    daily = materialize(events.daily_revenue(lines, receipts))
    return events.before_and_after(daily, tables.stores(spark, base), {"opened": "opened_on", "closed": "closed_on"})


# ---------------------------------------------------------------- published tables

LINE_COLUMNS = [f.name for f in tables.schemas.ORDER_LINES.fields]


def order_lines_month_load(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Load the export into a month-partitioned line table, each line once.

    Only the months present in this load are replaced (dynamic partition
    overwrite), so re-running the same export leaves the table unchanged and
    other months untouched. Returns the loaded lines read back from the table.
    """
    target = target or os.path.join(output_dir(spark), "order_lines")
    lines = tables.order_lines(spark, base).dropDuplicates(["order_id", "line_no"]) \
        .withColumn("order_month", cal.utc_month("order_ts"))
    months = lines.select("order_month").distinct()
    # Rebalanced by month so each task writes few month folders (a hot month
    # is split over several tasks); dynamic overwrite replaces only the
    # months in this load.
    lines.hint("rebalance", "order_month").write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("order_month").parquet(target)
    table = spark.read.parquet(target)
    loaded = table.join(F.broadcast(months), "order_month", "left_semi")
    return loaded.select(*LINE_COLUMNS, "order_month")


def order_lines_audit(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Lines of the export with broken references, sums or dates, by rule, before dashboards are built on it.

    Every such line is written with the rule's name, replacing the previous findings.
    """
    target = target or os.path.join(output_dir(spark), "order_lines_audit")
    lines = distinct_lines(tables.order_lines(spark, base))
    audit.broken_lines(lines, tables.stores(spark, base), tables.products(spark, base), tables.shoppers(spark, base)) \
        .write.mode("overwrite").parquet(target)
    keys = tables.order_lines(spark, base).select("order_id", "line_no").distinct()
    return audit.audit_report(spark.read.parquet(target), keys)


FACT_COLUMNS = ["order_id", "line_no", "order_ts", "order_date", "customer_id", "store_id",
                "product_id", "purchase_type", "payment_method", "quantity", "unit_price",
                "gross_sales", "discount_amount", "total_sales", "cost", "profit", "is_promo",
                "product_name", "product_category", "country", "city", "store_type",
                "customer_segment", "gender"]


def dashboard_fact(spark: SparkSession, base: str) -> DataFrame:
    """The flat dashboard fact: each line once with product, store, shopper attributes."""
    lines = tables.distinct_order_lines(spark, base)
    fact = attach(lines, tables.products(spark, base), "product_id",
                  ["product_name", "product_category"])
    fact = attach(fact, tables.stores(spark, base), "store_id", ["country", "city", "store_type"])
    fact = attach(fact, tables.shoppers(spark, base), "customer_id", ["customer_segment", "gender"], spread="order_id")
    return fact.withColumn("order_date", cal.utc_date("order_ts")).select(*FACT_COLUMNS)


class RowCountMismatch(RuntimeError):
    """The fact table lost or multiplied lines."""


def dashboard_fact_refresh(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Publish the dashboard fact partitioned by order month, once its row count is verified.

    A mismatch raises an error and leaves the published table as it was.
    """
    target = target or os.path.join(output_dir(spark), "dashboard_fact")
    fact = materialize(
        dashboard_fact(spark, base).withColumn("order_month", F.trunc("order_date", "month")))
    expected = tables.order_lines(spark, base).select("order_id", "line_no").distinct().count()
    got = fact.count()
    if got != expected:
        raise RowCountMismatch(f"dashboard fact has {got} rows, expected {expected}")
    fact.hint("rebalance", "order_month").write.mode("overwrite") \
        .partitionBy("order_month").parquet(target)
    return spark.read.parquet(target).select(*FACT_COLUMNS)


# ---------------------------------------------------------------- sketches

def approx_monthly_active_customers(spark: SparkSession, base: str, lg_k: int = 16) -> DataFrame:
    """Approximate distinct buying customers per UTC month.

    A HyperLogLog sketch per month and task is merged after the shuffle, so
    the cost is one pass with no per-customer state and no removal of
    repeated lines (a repeat names a customer already counted). With 2**lg_k
    buckets the relative standard error is about 1.04 / 2**(lg_k / 2).
    """
    lines = tables.order_lines(spark, base).select("order_ts", "customer_id") \
        .filter(F.col("customer_id").isNotNull())
    return lines.groupBy(cal.utc_month("order_ts").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).alias("active_customers_estimate"))


def approx_top_products(spark: SparkSession, base: str, support: float = 0.02,
                        cut: float = 0.0175) -> DataFrame:
    """Products on at least ``support`` of the lines, with their line counts.

    Counts come from the distinct (order_id, line_no) keys, shuffled with just
    the product id (three numeric columns), then a per-product partial
    aggregate; the share test uses a cut between the guaranteed support and
    the 1.5 % floor so products near the boundary are decided consistently.
    """
    lines = _lines(spark, base, "product_id")
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines_estimate"))
    total = counts.agg(F.sum("lines_estimate").alias("n"))
    threshold = min(cut, support)
    return counts.crossJoin(F.broadcast(total)) \
        .filter(F.col("lines_estimate") >= F.col("n") * F.lit(threshold)) \
        .select("product_id", "lines_estimate")
