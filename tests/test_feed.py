"""Feed cleaning, quarantine and merge against their reference SQL, plus parsing cases."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillsight.functions.calendar import utc_month
from tillsight.operators import cleaning
from tillsight.plans.feed import jobs
from tillsight.sources import tables

FEED_QUERIES = ["clean_transactions", "feed_quarantine_report", "pos_feed_ingest", "feed_restatement_log"]


RAW = ("message_id long, received_at timestamp, event_time string, order_ref string, "
       "line_ref string, action string, customer_ref string, store_ref string, "
       "product_ref string, qty string, unit_price string, channel string, payment string, "
       "note string")


def test_parsing_rules(spark):
    # Made-up feed rows covering each accepted and rejected spelling.
    at = datetime.datetime(2022, 12, 1, 10, 0, 0)
    rows = [
        (1, at, "2022-12-01 09:59:58", " 70 ", "1", "ADD", "", "1001", "5001", " 3", "12,50", " STORE ", " Card ", "  "),
        (2, at, "2022-12-01T09:59:58.250Z", "71", "+2", "Void", "42", "1001", "5001", "1", "7.5", "online", None, "x"),
        (3, at, "2022-12-01 9:59:58", "72", "1", "add", "1", "1", "1", "1", "1.00", "web", "Cash", None),
        (4, at, "2022-12-01 09:59:58", "73", "1", "add", "1", "1", "1", "n/a", "1.00", "Store", "Cash", None),
        (5, at, "2022-12-01 09:59:58", "74", "1", "add", "1", "1", "1", "1", "1.005", "Store", "Cash", None),
        (6, at, "2022-02-30 09:59:58", "75", "1", "add", "1", "1", "1", "1", "1.00", "Store", "Cash", None),
    ]
    raw = spark.createDataFrame(rows, RAW)
    parsed = {r["message_id"]: r for r in cleaning.parse_feed(raw).collect()}
    one = parsed[1]
    assert one["event_time"] == datetime.datetime(2022, 12, 1, 9, 59, 58)
    assert (one["order_id"], one["action"], one["customer_id"], one["quantity"]) == (70, "add", None, 3)
    assert one["unit_price"] == Decimal("12.50") and one["channel"] == "Store"
    assert one["payment"] == "Card" and one["note"] is None and one["reject_reason"] is None
    two = parsed[2]
    assert two["event_time"] == datetime.datetime(2022, 12, 1, 9, 59, 58, 250000)
    assert (two["line_no"], two["action"], two["channel"]) == (2, "void", "Online")
    assert parsed[3]["reject_reason"] == "event_time" and parsed[3]["channel"] is None
    assert parsed[4]["reject_reason"] == "quantity"
    assert parsed[5]["reject_reason"] == "unit_price"
    assert parsed[6]["reject_reason"] == "event_time"


def test_times_do_not_depend_on_session_zone(spark):
    raw = spark.createDataFrame(
        [(1, datetime.datetime(2022, 12, 1), "2022-12-01 23:30:00", "1", "1", "add", "", "1",
          "1", "1", "1.00", "Store", None, None)], RAW)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = cleaning.parse_feed(raw).select(F.unix_micros("event_time")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    expected = int(datetime.datetime(2022, 12, 1, 23, 30, tzinfo=datetime.timezone.utc).timestamp() * 1e6)
    assert got == expected


def test_restatements_explain_the_revenue_of_every_month(spark, sf001):
    """Revenue before the ingest, less what the log takes away, plus what it adds, is the revenue after."""
    def by_month(df, month, revenue):
        return {r[0]: r[1] for r in df.groupBy(month).agg(F.sum(revenue)).collect() if r[0] is not None}

    log = jobs.feed_restatement_log(spark, sf001)
    assert {r["change"] for r in log.select("change").distinct().collect()} >= {"insert", "replace"}
    before = by_month(tables.distinct_order_lines(spark, sf001), utc_month("order_ts"), "total_sales")
    after = by_month(jobs.pos_feed_ingest(spark, sf001), utc_month("order_ts"), "total_sales")
    old, new = by_month(log, "old_month", "old_revenue"), by_month(log, "new_month", "new_revenue")
    for month in before.keys() | after.keys() | new.keys():
        assert after.get(month, 0) == before.get(month, 0) - old.get(month, 0) + new.get(month, 0)
