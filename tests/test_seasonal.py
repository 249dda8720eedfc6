"""Seasonal reports against their reference SQL, plus hand-checked edge cases."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillsight.operators import seasonal
from tillsight.plans.seasonal import jobs
from tillsight.plans.sql import reference_sql
from tillsight.sources.tables import SchemaMismatch

from oracle import check_against_sql

SEASONAL_QUERIES = [
    "season_summary", "latest_season_growth", "season_growth", "channel_share_by_season",
    "country_revenue", "city_revenue", "country_latest_growth", "age_group_share",
    "gender_share", "channel_share", "channel_share_by_age", "payment_share_by_age",
    "category_performance", "product_performance", "orders_by_gender_weekday",
    "orders_by_hour", "latest_season", "season_grand_total", "complete_seasons",
    "growth_drivers", "country_season_rank", "season_product_growth",
    "season_channel_growth", "season_channel_pivot", "weekday_hour_heatmap",
]


@pytest.mark.parametrize("name", [
    "latest_season_growth", "season_growth", "country_latest_growth", "season_product_growth",
    "season_channel_growth", "category_performance", "product_performance", "growth_drivers"])
def test_reads_the_sales_lines_once(spark, sf001, name):
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1


@pytest.mark.parametrize("name, key", [
    ("country_revenue", lambda r: (-r["sales"], r["country"])),
    ("city_revenue", lambda r: (r["country"], -r["sales"], r["city"] is not None, r["city"] or "")),
    ("orders_by_gender_weekday", lambda r: (r["gender"] is not None, r["gender"] or "", r["weekday"])),
    ("orders_by_hour", lambda r: (r["hour"] is not None, r["hour"] or 0)),
    ("weekday_hour_heatmap", lambda r: (r["weekday"], r["hour"]))])
def test_reports_come_in_order(spark, sf001, name, key):
    rows = getattr(jobs, name)(spark, sf001).collect()
    assert len(rows) > 3 and rows == sorted(rows, key=key)


def test_season_view_is_replaced_partition_by_partition(spark, sf001, tmp_path):
    target = str(tmp_path / "view")
    first = jobs.season_view_load(spark, sf001, target)
    check_against_sql(first, reference_sql("tillsight.plans.seasonal", "season_view_load"), sf001)
    seasons = {r["season_year"] for r in first.select("season_year").distinct().collect()}
    folders = {int(path.name.split("=")[1]) for path in (tmp_path / "view").glob("season_year=*")}
    assert folders == seasons and len(seasons) > 1

    # An extract that has lost all but one season replaces the whole view, and twice makes no difference.
    kept = max(seasons)
    lines = spark.read.parquet(f"{sf001}/season_lines.parquet").filter(
        (F.col("date") >= datetime.date(kept, 11, 1)) & (F.col("date") < datetime.date(kept + 1, 2, 1)))
    lines.write.parquet(str(tmp_path / "season_lines.parquet"))
    for _ in range(2):
        again = jobs.season_view_load(spark, str(tmp_path), target)
        assert {r["season_year"]: r["count"] for r in again.groupBy("season_year").count().collect()} == {kept: lines.count()}


def test_season_view_refuses_another_schema(spark, sf001, tmp_path):
    lines = spark.read.parquet(f"{sf001}/season_lines.parquet").limit(5)
    lines.withColumn("quantity", F.col("quantity").cast("string")).drop("city").write.parquet(str(tmp_path / "season_lines.parquet"))
    with pytest.raises(SchemaMismatch, match="missing column city.*quantity is string"):
        jobs.season_view_load(spark, str(tmp_path), str(tmp_path / "view"))
    assert not (tmp_path / "view").exists()


def test_report_batch_writes_what_the_reports_return(spark, sf001, tmp_path):
    written = {r["report"]: r for r in jobs.season_report_batch(spark, sf001, str(tmp_path)).collect()}
    assert len(written) == 16
    for name in ("season_summary", "city_revenue"):
        rows = spark.read.parquet(written[name]["path"])
        assert rows.count() == written[name]["rows"]
        check_against_sql(rows, reference_sql("tillsight.plans.seasonal", name), sf001)
