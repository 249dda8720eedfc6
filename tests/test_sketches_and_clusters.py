"""Approximate queries within their stated error, and customer clusters as valid K-means."""

from __future__ import annotations

import numpy as np

from tillsight.plans.customers import jobs as customers
from tillsight.plans.dashboard import jobs as dashboard

from oracle import duck

DISTINCT_LINES = "(SELECT DISTINCT * FROM order_lines)"


def test_monthly_active_customers_within_five_percent(spark, sf001):
    got = {r["month"]: r["active_customers_estimate"]
           for r in dashboard.approx_monthly_active_customers(spark, sf001).collect()}
    exact = dict(duck(sf001).execute(
        "SELECT CAST(date_trunc('month', timezone('UTC', order_ts)) AS DATE), count(DISTINCT customer_id) "
        "FROM order_lines WHERE customer_id IS NOT NULL GROUP BY ALL").fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[m] - n) <= 0.05 * n for m, n in exact.items())


def test_top_products_support_bounds(spark, sf001):
    got = {r["product_id"]: r["lines_estimate"] for r in dashboard.approx_top_products(spark, sf001).collect()}
    con = duck(sf001)
    n = con.execute(f"SELECT count(*) FROM {DISTINCT_LINES}").fetchall()[0][0]
    counts = dict(con.execute(f"SELECT product_id, count(*) FROM {DISTINCT_LINES} GROUP BY ALL").fetchall())
    for pid, c in counts.items():
        if c >= 0.02 * n:
            assert pid in got
        if c < 0.015 * n:
            assert pid not in got
    assert all(abs(got[p] - counts[p]) <= 0.001 * n for p in got)


def test_rfm_cut_points_rank_bounds(spark, sf001):
    rows = customers.approx_rfm_cut_points(spark, sf001).collect()
    m = customers.rfm_metrics(spark, sf001).toPandas()
    n = len(m)
    for metric in ("recency_days", "frequency", "monetary"):
        vals = np.sort(m[metric].astype(float).to_numpy())
        picked = sorted((r for r in rows if r["metric"] == metric), key=lambda r: r["p"])
        assert [r["p"] for r in picked] == [0.2, 0.4, 0.6, 0.8]
        assert all(a["value"] <= b["value"] for a, b in zip(picked, picked[1:]))
        for r in picked:
            pos = np.nonzero(vals == r["value"])[0]
            assert len(pos) > 0
            target = np.ceil(r["p"] * n)
            first, last = pos[0] + 1, pos[-1] + 1
            assert first - 0.01 * n <= target <= last + 0.01 * n


def test_customer_rfm_kmeans_valid(spark, sf0001):
    labels = customers.customer_rfm_kmeans(spark, sf0001).toPandas()
    m = customers.rfm_metrics(spark, sf0001).toPandas().set_index("customer_id")
    cols = ["recency_days", "frequency", "monetary"]
    x = m[cols].astype(float)
    sd = x.std(ddof=1).replace(0, np.nan)
    z = ((x - x.mean()) / sd).fillna(0.0)
    pts = z.loc[labels["customer_id"]].to_numpy()
    lab = labels["cluster"].to_numpy()
    assert set(lab) == set(range(5))
    cents = np.array([pts[lab == c].mean(0) for c in range(5)])
    d = ((pts[:, None, :] - cents[None]) ** 2).sum(-1)
    assert np.all(d[np.arange(len(pts)), lab] <= d.min(1) + 1e-9)
    assert list(np.argsort(cents[:, 2])) == [0, 1, 2, 3, 4]
