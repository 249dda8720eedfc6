"""Dashboard tables against their reference SQL on the sample tables and odd rows."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillsight.operators import audit, measures
from tillsight.operators.baskets import product_affinity
from tillsight.operators.dimensions import attach
from tillsight.plans.dashboard import jobs
from tillsight.plans.sql import reference_sql
from tillsight.sources import tables

from oracle import check_against_sql, duck

DASHBOARD_QUERIES = [
    "slice_sales", "sales_kpis", "growth_trend", "drill_down", "monthly_revenue_trend",
    "declining_periods", "revenue_volatility", "purchase_patterns", "calculate_measure",
    "top_products_by_revenue", "top_stores_per_country", "monthly_revenue_lag", "kpi_unpivot",
    "store_performance_scorecard", "category_margin_trend", "promo_revenue_split",
    "order_lines_month_load", "dashboard_fact_refresh", "product_affinity", "store_opening_effect", "order_lines_audit",
]


@pytest.mark.parametrize("name", DASHBOARD_QUERIES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name):
    base = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, base)
    check_against_sql(df, reference_sql("tillsight.plans.dashboard", name), base, rel=1e-9)


@pytest.mark.parametrize("name, relations", [
    ("monthly_revenue_trend", 1), ("declining_periods", 1), ("revenue_volatility", 1),
    ("growth_trend", 2), ("store_performance_scorecard", 2), ("purchase_patterns", 2)])
def test_reads_each_table_once(spark, sf001, name, relations):
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == relations


def test_growth_by_year_adds_up_the_months(spark, sf001):
    months = jobs.growth_trend(spark, sf001).groupBy(
        F.year("month").alias("y"), "product_category").agg(F.sum("revenue").alias("revenue"))
    expected = {(r["y"], r["product_category"]): r["revenue"] for r in months.collect()}
    years = jobs.growth_trend(spark, sf001, "year").collect()
    assert {(r["year"].year, r["product_category"]): r["revenue"] for r in years} == expected
    for r in years:
        assert r["prev_revenue"] == expected.get((r["year"].year - 1, r["product_category"]))


def test_slices_by_store_and_customer_segment(spark, sf001):
    every = jobs.slice_sales(spark, sf001, countries=None, categories=None)
    shoppers = tables.shoppers(spark, sf001)
    segment = shoppers.where("customer_segment is not null").first()["customer_segment"]
    store = every.where("store_id is not null").first()["store_id"]
    members = {r["customer_id"] for r in shoppers.where(F.col("customer_segment") == segment).collect()}
    expected = {(r["order_id"], r["line_no"]) for r in every.collect()
                if r["store_id"] == store and r["customer_id"] in members}
    got = jobs.slice_sales(spark, sf001, countries=None, categories=None, stores=[store], segments=[segment])
    assert {(r["order_id"], r["line_no"]) for r in got.collect()} == expected


def test_measure_with_a_filter_replaced(spark):
    lines = spark.createDataFrame([("A", "x", 1), ("A", "y", 2), ("B", "y", 4), ("C", "x", 8)],
                                  "country string, category string, sales int") \
        .withColumn("sales", F.col("sales").cast("decimal(18,4)"))
    out = measures.calculate_measure(lines, "sales", ["country", "category"], ["category"], "y_sales",
                                     instead=F.col("category") == "y")
    assert {(r["country"], r["category"]): r["y_sales"] for r in out.collect()} == {
        ("A", "x"): 2, ("A", "y"): 2, ("B", "y"): 4, ("C", "x"): None}


def test_rows_without_a_key_are_spread_over_the_join(spark):
    lines = spark.range(2_000).selectExpr("id order_id", "if(id % 4 = 0, id % 10, null) customer_id", "'x' note")
    customers = spark.createDataFrame([(0, "zero"), (2, "two")], "customer_id long, name string")
    before = {name: spark.conf.get(name) for name in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        joined = attach(lines, customers, "customer_id", ["name"], spread="order_id")
        assert joined.columns == ["order_id", "customer_id", "note", "name"]
        rows = joined.withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert {(r["order_id"], r["name"]) for r in rows} == {
        (i, {0: "zero", 2: "two"}.get(i % 10) if i % 4 == 0 else None) for i in range(2_000)}
    guests = [r["task"] for r in rows if r["customer_id"] is None]
    assert max(guests.count(task) for task in set(guests)) < 0.3 * len(guests)


def test_products_bought_together(spark):
    baskets = {1: [5, 7, 7], 2: [7, 5, 9], 3: [7], 4: [9]}
    lines = spark.createDataFrame([(order, p) for order, found in baskets.items() for p in found], "order_id long, product_id long")
    rows = {(r["product_a"], r["product_b"]): r for r in product_affinity(lines).collect()}
    assert set(rows) == {(5, 7), (5, 9), (7, 9)}
    pair = rows[5, 7]
    assert (pair["orders_together"], pair["orders_a"], pair["orders_b"]) == (2, 2, 3)
    assert (pair["confidence_a_to_b"], pair["lift"]) == (1.0, 2 * 4 / (2 * 3))
    assert product_affinity(lines.filter("false")).count() == 0


def test_revenue_around_events_adds_up_to_the_store(spark, sf001):
    whole = {r[0]: r[1] for r in duck(sf001).execute(
        "SELECT store_id, sum(total_sales) FROM (SELECT DISTINCT order_id, line_no, store_id, total_sales FROM order_lines "
        "UNION ALL SELECT DISTINCT receipt_id, -1, store_id, total_sales FROM past_receipts) GROUP BY ALL").fetchall()}
    for r in jobs.store_opening_effect(spark, sf001).collect():
        assert r["revenue_before"] + r["revenue_after"] == whole.get(r["store_id"], 0)


def test_audit_finds_each_kind_of_broken_line(spark):
    # Made-up lines: a good one, then one for each rule, and an order split between a guest and a customer.
    good = dict(order_id=1, line_no=1, order_ts=datetime.datetime(2021, 5, 1, 12), customer_id=1, store_id=1, product_id=1, quantity=2,
                unit_price=Decimal("5.00"), gross_sales=Decimal(10), discount_rate=Decimal("0.10"), discount_amount=Decimal(1),
                total_sales=Decimal(9), cost=Decimal(4), profit=Decimal(5))
    changes = {"unknown_store": {"store_id": 9}, "unknown_product": {"product_id": 9}, "unknown_customer": {"customer_id": 9},
               "wrong_gross": {"quantity": 3}, "wrong_discount": {"discount_rate": Decimal("0.20")}, "wrong_profit": {"profit": Decimal(6)},
               "missing_cost": {"cost": None}, "before_opening": {"order_ts": datetime.datetime(2019, 12, 31, 12)},
               "after_closing": {"order_ts": datetime.datetime(2022, 1, 2, 12)}, "before_launch": {"product_id": 2}}
    rows = [good] + [good | change | {"order_id": k} for k, change in enumerate(changes.values(), 2)]
    rows += [good | {"order_id": 50}, good | {"order_id": 50, "line_no": 2, "customer_id": None}]
    fields = tables.schemas.ORDER_LINES.fields
    lines = spark.createDataFrame([tuple(row.get(f.name) for f in fields) for row in rows], tables.schemas.ORDER_LINES)
    stores = spark.createDataFrame([(1, datetime.date(2020, 1, 1), datetime.date(2022, 1, 1))], "store_id long, opened_on date, closed_on date")
    products = spark.createDataFrame([(1, datetime.date(2019, 1, 1)), (2, datetime.date(2021, 6, 1))], "product_id long, launched_on date")
    shoppers = spark.createDataFrame([(1,)], "customer_id long")
    found = sorted((r["order_id"], r["rule"]) for r in audit.broken_lines(lines, stores, products, shoppers).collect())
    assert found == [(k, rule) for k, rule in enumerate(changes, 2)] + [(50, "split_order")] * 2
