"""Customer segmentation jobs against their reference SQL, plus percentile and score cases."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillsight.operators import rfm
from tillsight.operators.quantiles import count_below, exact_percentiles
from tillsight.operators.rfm import rfm_cut_points, rfm_scores
from tillsight.plans.customers import jobs

CUSTOMER_QUERIES = [
    "rfm_metrics", "customer_kpis", "rfm_segmentation", "segment_distribution",
    "segment_behavior", "revenue_concentration", "churn_risk", "promotion_effectiveness",
    "discount_usage", "discount_dependency", "segment_scorecard", "monetary_percentiles",
    "demographic_profile", "customer_360", "rfm_segment_migration", "shoppers_clean",
    "customer_segment_history", "customer_cohort_retention", "customer_dashboard_kpis",
]


@pytest.mark.parametrize("name", [
    "churn_risk",
    "customer_360",
    "discount_dependency",
    "discount_usage",
    "promotion_effectiveness",
    "revenue_concentration",
    "rfm_segment_migration",
    "rfm_segmentation",
    "segment_behavior",
    "segment_distribution",
    "segment_scorecard",
])
def test_tasks_follow_the_number_of_lines(spark, sf0001, monkeypatch, name):
    deal, dealt = rfm.distinct_lines, []
    monkeypatch.setattr(rfm, "LINES_PER_TASK", 400)
    monkeypatch.setattr(rfm, "distinct_lines", lambda lines: dealt.append((lines.count(), deal(lines))) or dealt[-1][1])
    getattr(jobs, name)(spark, sf0001)
    assert dealt
    for lines, found in dealt:
        assert lines > 800 and found.select(F.spark_partition_id()).distinct().count() > lines / 800


def _pct(spark, values, probs, clamp, buckets=4):
    df = spark.createDataFrame([(v,) for v in values], "x int")
    rows = exact_percentiles(df, "x", probs, clamp=clamp, buckets=buckets).orderBy("p").collect()
    return [None if r["value"] is None else float(r["value"]) for r in rows]


def test_bounds_below_a_value_are_counted(spark):
    rows = [([2 * (k // 2) for k in range(size)], value) for size in (0, 1, 3, 6, 63) for value in range(-1, 66, 3)]
    found = spark.createDataFrame(rows, "bounds array<int>, v int").select("bounds", "v", count_below("bounds", "v", 64).alias("n"))
    assert all(r["n"] == sum(b < r["v"] for b in r["bounds"]) for r in found.collect())


def test_exclusive_percentiles_interpolate(spark):
    values = [10, 20, 30, 40, 50, 60, 70, 80, 90, 100]
    assert _pct(spark, values, [0.2, 0.4, 0.6, 0.8], False) == [22.0, 44.0, 66.0, 88.0]


def test_exclusive_percentiles_heavy_ties(spark):
    assert _pct(spark, [1] * 9 + [2], [0.2, 0.4, 0.6, 0.8], False) == [1.0, 1.0, 1.0, 1.0]


def test_exclusive_percentiles_out_of_range(spark):
    assert _pct(spark, [10, 20, 30], [0.2, 0.4, 0.6, 0.8], False) == [None, 16.0, 24.0, None]
    assert _pct(spark, [10, 20, 30], [0.2, 0.4, 0.6, 0.8], True) == [10.0, 16.0, 24.0, 30.0]


def test_percentiles_do_not_depend_on_bucket_count(spark):
    values = [7, 3, 3, 9, 1, 1, 1, 5, 8, 2, 2, 6, 4, 4, 4, 4, 10, 12, 15, 11]
    probs = [k / 10 for k in range(1, 10)]
    assert _pct(spark, values, probs, False, 2) == _pct(spark, values, probs, False, 16)


def test_scores_are_equal_for_ties_and_recency_reversed(spark):
    rows = [(i, r, f, Decimal(m)) for i, (r, f, m) in enumerate(
        [(1, 1, "10"), (1, 1, "10"), (5, 2, "20"), (9, 3, "30"), (30, 9, "-5")])]
    rfm = spark.createDataFrame(rows, "customer_id long, recency_days int, frequency long, "
                                      "monetary decimal(38,4)")
    scored = {r["customer_id"]: r for r in rfm_scores(rfm, rfm_cut_points(rfm)).collect()}
    assert scored[0]["rfm_code"] == scored[1]["rfm_code"]
    assert scored[0]["r_score"] >= scored[4]["r_score"]
    assert scored[4]["m_score"] == 1
