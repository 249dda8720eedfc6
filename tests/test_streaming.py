"""Streaming feed jobs: final results against reference SQL, in one batch and across restarts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tillsight.sources import tables
from tillsight.streaming import jobs, state
from tillsight.plans.sql import reference_sql

from oracle import duck

STREAM_QUERIES = ["feed_dedupe_stream", "live_store_hourly_revenue", "live_channel_sliding_revenue",
                  "late_feed_rows", "live_customer_running_totals", "pos_feed_stream_ingest"]


def _chunks(spark, base: str, parts: int) -> list[str]:
    """Split the feed by arrival time into files, oldest first (test input only)."""
    feed = tables.pos_feed(spark, base)
    folder = tempfile.mkdtemp(prefix="feed-chunks-")
    bounds = feed.select(F.percentile_approx(F.unix_micros("received_at"),
                                             [i / parts for i in range(1, parts)], 10000)).first()[0]
    edges = [None, *bounds, None]
    paths = []
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.unix_micros("received_at") > F.lit(edges[i]))
        if edges[i + 1] is not None:
            cond = cond & (F.unix_micros("received_at") <= F.lit(edges[i + 1]))
        path = os.path.join(folder, f"part-{i:03d}")
        feed.filter(cond).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(paths, upto: int, landing: str) -> None:
    """Make the first ``upto`` chunk files visible in the landing folder, in order."""
    for i, p in enumerate(paths[:upto]):
        target = os.path.join(landing, f"chunk-{i:03d}.parquet")
        if os.path.exists(target):
            continue
        data = [f for f in os.listdir(p) if f.endswith(".parquet")][0]
        os.link(os.path.join(p, data), target)
        os.utime(target, (1_000_000 + i, 1_000_000 + i))


def test_closed_windows_are_written_once_and_not_carried_on(spark, odd):
    paths = _chunks(spark, odd, 4)
    landing = tempfile.mkdtemp(prefix="feed-landing-")
    root = tempfile.mkdtemp(prefix="live-state-")
    _stage(paths, 4, landing)
    jobs.run_live_revenue(spark, landing, root, max_files_per_trigger=1)
    closed = state.read_before(spark, root, "closed", None, jobs.HOURLY)
    windows = closed.select("store_id", "window_start")
    assert closed.count() == windows.distinct().count() > 0
    left = state.read_latest(spark, root, "open", None, jobs.HOURLY)
    mark = state.read_latest(spark, root, "progress", None, jobs.PROGRESS).first()[0]
    assert left.count() < closed.count()
    assert all((mark - row["window_start"]).total_seconds() < 3600 + jobs.LATE_AFTER_SECONDS for row in left.collect())


def test_daily_customer_estimates_within_tolerance(spark, odd):
    got = {r["event_date"]: r["customers_estimate"] for r in jobs.approx_live_daily_customers(spark, odd).collect()}
    sql = reference_sql("tillsight.plans.feed", "clean_transactions").rsplit("SELECT DISTINCT", 1)[0]
    exact = dict(duck(odd).execute(
        sql + "SELECT CAST(timezone('UTC', event_time) AS DATE), count(DISTINCT customer_id) FROM valid "
              "WHERE action = 'add' AND customer_id IS NOT NULL GROUP BY ALL").fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_keys_before_reads_only_the_batch_key_range(spark):
    root = tempfile.mkdtemp(prefix="keys-state-")
    schema = "message_id long"
    state.write_batch(spark.createDataFrame([(i,) for i in range(1, 11)], schema), root, "seen", 0)
    state.write_batch(spark.createDataFrame([(i,) for i in range(11, 21)], schema), root, "seen", 1)
    state.write_batch(spark.createDataFrame([(i,) for i in range(21, 31)], schema), root, "seen", 2)
    batch = spark.createDataFrame([(15,), (25,), (40,), (15,)], schema)
    got = state.keys_before(spark, root, "seen", 2, jobs.SEEN, "message_id", batch)
    assert sorted(r[0] for r in got.collect()) == list(range(15, 21))
    fresh = batch.join(got, "message_id", "left_anti")
    assert sorted(r[0] for r in fresh.collect()) == [25, 40]
    empty = spark.createDataFrame([], schema)
    assert state.keys_before(spark, root, "seen", 3, jobs.SEEN, "message_id", empty).count() == 0
