"""Customers over time: made-up orders with known results, and laws that hold on the sample tables."""

from __future__ import annotations

import datetime
from collections import defaultdict
from decimal import Decimal
from itertools import product

from pyspark.sql import functions as F

from tillsight.operators import lifecycle, rfm
from tillsight.plans.customers import jobs

# Made-up lines (order, line, time, customer, store, revenue). Orders 2 and 4 span two stores or years.
LINES = [(1, 1, "2021-01-05", 7, 1, 10), (2, 1, "2021-01-06", 7, 1, 5), (2, 2, "2021-01-06", 7, 2, 5), (3, 1, "2021-12-30", 8, 2, 40),
         (4, 1, "2021-12-31", 7, 1, 20), (4, 2, "2022-01-01", 7, 1, 2), (5, 1, "2022-03-01", None, 1, 9), (6, 1, "2022-02-01", 9, 3, -4)]


def lines(spark):
    rows = [(o, n, datetime.datetime.fromisoformat(t + "T12:00"), c, s, Decimal(r)) for o, n, t, c, s, r in LINES]
    return rfm.distinct_lines(spark.createDataFrame(
        rows, "order_id long, line_no int, order_ts timestamp, customer_id long, store_id long, total_sales decimal(18,4)"))


def test_orders_that_span_stores_or_years_count_once_in_each_choice(spark):
    segments = {}
    found = {}
    for r in lifecycle.sliced_kpis(lifecycle.customer_slices(lines(spark))).collect():
        found[r["order_year"], r["segment"], r["store_id"]] = (
            r["customers"], r["revenue"], round(r["avg_recency_days"], 6), round(r["avg_frequency"], 6))
    months = lifecycle.customer_months(lines(spark))
    for r in lifecycle.segment_periods(months).filter("is_current").collect():
        segments[r["customer_id"]] = r["segment"]
    groups = defaultdict(list)
    for order, _, day, customer, store, revenue in LINES:
        if customer:
            for key in product((int(day[:4]), None), (segments[customer], None), (store, None)):
                groups[key].append((customer, order, datetime.date.fromisoformat(day), revenue))
    expected = {}
    for key, rows in groups.items():
        customers = {c for c, *_ in rows}
        recency = [(datetime.date(2022, 3, 1) - max(d for c, _, d, _ in rows if c == one)).days for one in customers]
        expected[key] = (len(customers), sum(r for *_, r in rows), round(sum(recency) / len(customers), 6),
                         round(len({(c, o) for c, o, *_ in rows}) / len(customers), 6))
    assert found == expected


def test_months_without_lines_still_count(spark):
    periods = lifecycle.segment_periods(lifecycle.customer_months(lines(spark))).collect()
    months = defaultdict(int)
    for r in periods:
        months[r["customer_id"]] += r["months"]
    assert months == {7: 15, 8: 4, 9: 2}  # from the first order to March 2022, when only a guest bought
    cohorts = lifecycle.cohort_retention(lifecycle.customer_months(lines(spark))).collect()
    assert {(r["cohort_month"].month, r["months_since"]): r["revenue"] for r in cohorts if r["revenue"]} == {
        (1, 0): 20, (1, 11): 20, (1, 12): 2, (12, 0): 40, (2, 0): -4}
    assert len(cohorts) == 14 + 3 + 1


def test_segment_periods_follow_each_other(spark, sf001):
    first_order = {r["customer_id"]: r["month"] for r in jobs._customer_months(spark, sf001).groupBy("customer_id").agg(
        F.min("month").alias("month")).filter("customer_id is not null").collect()}
    periods = defaultdict(list)
    for r in jobs.customer_segment_history(spark, sf001).collect():
        periods[r["customer_id"]].append(r)
    assert periods.keys() == first_order.keys()
    for customer, rows in periods.items():
        rows.sort(key=lambda r: r["from_month"])
        assert rows[0]["from_month"] == first_order[customer] and [r["is_current"] for r in rows] == [False] * (len(rows) - 1) + [True]
        for earlier, later in zip(rows, rows[1:]):
            assert (earlier["to_month"] + datetime.timedelta(days=31)).replace(day=1) == later["from_month"]
            assert earlier["segment"] != later["segment"]
    current = {customer: rows[-1]["segment"] for customer, rows in periods.items()}
    assert current == {r["customer_id"]: r["segment"] for r in jobs.rfm_segmentation(spark, sf001).collect()}


def test_unfiltered_figures_equal_the_headline_ones(spark, sf001):
    whole = jobs.customer_dashboard_kpis(spark, sf001).filter("order_year is null and segment is null and store_id is null").first()
    headline = jobs.customer_kpis(spark, sf001).first()
    assert (whole["customers"], whole["revenue"]) == (headline["customers"], headline["total_revenue"])
    for name in ("avg_recency_days", "avg_frequency", "avg_monetary"):
        assert abs(whole[name] - headline[name]) < 1e-6
