"""Seasonal sales jobs.

Each job takes a session and the folder holding the retail tables, reads the
seasonal extract (``season_lines``) with its declared schema, builds the
season view and returns one report. ``season_view_load`` publishes the view
as a season-partitioned table; ``season_report_batch`` writes every report.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import seasonal as reports
from tillsight.operators.filters import complete_seasons as keep_complete_seasons
from tillsight.session import output_dir
from tillsight.sources.tables import scan_sales, table_path

SEASON_VIEW_NAME = "season_view"


def season_view(spark: SparkSession, base: str) -> DataFrame:
    """The season view over ``<base>/season_lines.parquet`` (lazy, not written)."""
    return reports.season_view(scan_sales(spark, table_path(base, "season_lines")))


def season_summary(spark: SparkSession, base: str) -> DataFrame:
    return reports.season_summary(season_view(spark, base))


def latest_season_growth(spark: SparkSession, base: str) -> DataFrame:
    return reports.latest_season_growth(season_view(spark, base))


def season_growth(spark: SparkSession, base: str) -> DataFrame:
    return reports.season_growth(season_view(spark, base))


def channel_share_by_season(spark: SparkSession, base: str) -> DataFrame:
    return reports.channel_share_by_season(season_view(spark, base))


def country_revenue(spark: SparkSession, base: str) -> DataFrame:
    return reports.country_revenue(season_view(spark, base))


def city_revenue(spark: SparkSession, base: str) -> DataFrame:
    return reports.city_revenue(season_view(spark, base))


def country_latest_growth(spark: SparkSession, base: str) -> DataFrame:
    return reports.country_latest_growth(season_view(spark, base))


def age_group_share(spark: SparkSession, base: str) -> DataFrame:
    return reports.age_group_share(season_view(spark, base))


def gender_share(spark: SparkSession, base: str) -> DataFrame:
    return reports.gender_share(season_view(spark, base))


def channel_share(spark: SparkSession, base: str) -> DataFrame:
    return reports.channel_share(season_view(spark, base))


def channel_share_by_age(spark: SparkSession, base: str) -> DataFrame:
    return reports.channel_share_by_age(season_view(spark, base))


def payment_share_by_age(spark: SparkSession, base: str) -> DataFrame:
    return reports.payment_share_by_age(season_view(spark, base))


def category_performance(spark: SparkSession, base: str) -> DataFrame:
    return reports.category_performance(season_view(spark, base))


def product_performance(spark: SparkSession, base: str) -> DataFrame:
    return reports.product_performance(season_view(spark, base))


def orders_by_gender_weekday(spark: SparkSession, base: str) -> DataFrame:
    return reports.orders_by_gender_weekday(season_view(spark, base))


def orders_by_hour(spark: SparkSession, base: str) -> DataFrame:
    return reports.orders_by_hour(season_view(spark, base))


def latest_season(spark: SparkSession, base: str) -> DataFrame:
    return reports.latest_season(season_view(spark, base))


def season_grand_total(spark: SparkSession, base: str) -> DataFrame:
    return reports.season_grand_total(season_view(spark, base))


def growth_drivers(spark: SparkSession, base: str) -> DataFrame:
    return reports.growth_drivers(season_view(spark, base))


def country_season_rank(spark: SparkSession, base: str) -> DataFrame:
    return reports.country_season_rank(season_view(spark, base))


def season_product_growth(spark: SparkSession, base: str) -> DataFrame:
    return reports.season_product_growth(season_view(spark, base))


def season_channel_growth(spark: SparkSession, base: str) -> DataFrame:
    return reports.season_channel_growth(season_view(spark, base))


def season_channel_pivot(spark: SparkSession, base: str) -> DataFrame:
    return reports.season_channel_pivot(season_view(spark, base))


def weekday_hour_heatmap(spark: SparkSession, base: str) -> DataFrame:
    return reports.weekday_hour_heatmap(season_view(spark, base))


def complete_seasons(spark: SparkSession, base: str) -> DataFrame:
    """In-season rows of seasons with sales in each of November, December, January."""
    sales = scan_sales(spark, table_path(base, "season_lines"))
    return keep_complete_seasons(sales, "date", (11, 12, 1))


def publish_season_view(view: DataFrame, path: str, name: str = SEASON_VIEW_NAME) -> DataFrame:
    """Write the view partitioned by season_year, register it, and return it read back.

    Rewriting replaces the previous table (whole-table overwrite), so a re-run
    never doubles rows. Reading back cuts the lineage: later reports scan the
    written files and prune season partitions.
    """
    columns = view.columns
    # Rebalance by season so each task writes few season folders, splitting a
    # season that holds most rows over several tasks instead of one.
    view.hint("rebalance", "season_year").write.mode("overwrite") \
        .partitionBy("season_year").parquet(path)
    published = view.sparkSession.read.parquet(path).select(*columns)
    published.createOrReplaceTempView(name)
    return published


def season_view_load(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Check the extract's schema, build the season view, publish it as a table."""
    target = target or os.path.join(output_dir(spark), "season_view")
    return publish_season_view(season_view(spark, base), target)


def season_report_batch(spark: SparkSession, base: str, target: str | None = None,
                        parallel_writes: int = 4) -> DataFrame:
    """Publish the season view, then write each of the sixteen reports to its own folder.

    The reports only read the published view, so their writes are submitted
    from a few threads at once; Spark runs those jobs side by side on the
    executors instead of leaving them idle between small jobs. Returns one
    row per report: its name, folder and row count (read back from the
    written files).
    """
    root = target or os.path.join(output_dir(spark), "season_reports")
    view = season_view_load(spark, base, os.path.join(root, "_season_view"))

    def publish(item):
        name, report = item
        path = os.path.join(root, name)
        report(view).write.mode("overwrite").parquet(path)
        return name, path

    with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
        written = list(pool.map(publish, reports.SEASON_REPORTS.items()))
    summaries = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
                 .select(F.lit(name).alias("report"), F.lit(path).alias("path"), "rows")
                 for name, path in written]
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out
