"""Values at the edges of what the parsers, roll-ups and clusterings accept."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillsight.functions import calendar
from tillsight.operators import cleaning
from tillsight.plans.dashboard import jobs as dashboard


def test_hour_needs_the_exact_form(spark):
    times = spark.createDataFrame([("12:00:00",), ("12:00:00\n",), ("24:00:00",)], "t string")
    assert [r[0] for r in times.select(calendar.hour_of_day("t")).collect()] == [12, None, None]


def test_event_time_never_rolls_over(spark):
    times = spark.createDataFrame(
        [("2022-12-01 09:59:60",), ("2022-12-01T09:59:59.9999999Z",)], "t string")
    found = times.select(F.unix_micros(cleaning.parse_event_time("t")) % 60_000_000).collect()
    assert [r[0] for r in found] == [None, 59_999_999]


def test_failed_refresh_leaves_the_published_fact(spark, monkeypatch, sf0001, tmp_path):
    target = str(tmp_path / "fact")
    rows = dashboard.dashboard_fact_refresh(spark, sf0001, target).count()
    whole = dashboard.dashboard_fact
    monkeypatch.setattr(dashboard, "dashboard_fact", lambda *a: whole(*a).limit(rows - 1))
    with pytest.raises(dashboard.RowCountMismatch):
        dashboard.dashboard_fact_refresh(spark, sf0001, target)
    assert spark.read.parquet(target).count() == rows
