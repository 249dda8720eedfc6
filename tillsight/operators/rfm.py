"""Recency, frequency and monetary (RFM) customer scoring and segments.

The per-customer table is built from order lines in two aggregation steps:
first per (customer, order), then per customer. Lines are hash-partitioned by
``order_id`` once, which both removes repeated lines and serves the
per-order step, and the per-customer step combines map-side before its
shuffle, so a customer with a huge number of orders costs one row per task.

Scores are quintiles: 1 plus the number of exclusive-percentile cut points
(p = 0.2, 0.4, 0.6, 0.8, rank clamped to 1..n) strictly below the value;
recency is reversed so recent buyers score high. Equal values always get
equal scores. The cut points are one small row broadcast to every customer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.functions.calendar import utc_date
from tillsight.functions.numeric import switch_bands
from tillsight.operators.quantiles import exact_percentiles
from tillsight.session import materialize

DEC = T.DecimalType(38, 4)
# Lines that one task removes repeats from and sums by order; these take about 1 KB each.
LINES_PER_TASK = 100_000
QUINTILES = (0.2, 0.4, 0.6, 0.8)
RFM_MEASURES = ("recency_days", "frequency", "monetary")

# Segment rules, first match wins: (name, condition on the r, f, m scores).
DEFAULT_RULES = (
    ("high_value", lambda r, f, m: (r >= 4) & (f >= 4) & (m >= 4)),
    ("churned", lambda r, f, m: r == 1),
    ("at_risk", lambda r, f, m: (r == 2) & ((f >= 3) | (m >= 3))),
    ("dormant", lambda r, f, m: r == 2),
    ("loyal", lambda r, f, m: f >= 4),
)
DEFAULT_SEGMENT = "regular"


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each (order_id, line_no) once, hash-partitioned by ``order_id``.

    Later per-order aggregations reuse this partitioning without another
    shuffle; an order has a bounded number of lines, so no task is hot. The
    number of tasks follows the number of lines: by their compressed size alone,
    Spark would give one task more lines than fit its memory.
    """
    tasks = lines.count() // LINES_PER_TASK + 1
    return lines.repartition(tasks, "order_id").dropDuplicates(["order_id", "line_no"])


def customer_orders(lines: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per (customer_id, order_id) of buying customers.

    ``lines`` must already hold each line once. Carries the order's latest
    UTC date and revenue, plus any ``extra`` aggregate expressions.
    """
    aggs = [F.max(utc_date("order_ts")).alias("order_date"),
            F.sum("total_sales").cast(DEC).alias("order_revenue")]
    aggs += [expr.alias(name) for name, expr in (extra or {}).items()]
    return lines.filter(F.col("customer_id").isNotNull()) \
        .groupBy("customer_id", "order_id").agg(*aggs)


def as_of_date(lines: DataFrame) -> DataFrame:
    """One row: the latest UTC order date over all lines (guests included)."""
    return lines.agg(utc_date(F.max("order_ts")).alias("as_of"))


def rfm_metrics(orders: DataFrame, as_of: DataFrame,
                extra: dict[str, Column] | None = None) -> DataFrame:
    """Per customer: last order date, recency in days at ``as_of``, distinct
    orders and revenue (returns subtract), plus ``extra`` aggregates over the
    per-order rows."""
    aggs = [F.max("order_date").alias("last_order_date"),
            F.count(F.lit(1)).alias("frequency"),
            F.sum("order_revenue").cast(DEC).alias("monetary")]
    aggs += [expr.alias(name) for name, expr in (extra or {}).items()]
    per_customer = orders.groupBy("customer_id").agg(*aggs)
    with_date = per_customer.crossJoin(F.broadcast(as_of))
    return with_date.withColumn(
        "recency_days", F.datediff("as_of", "last_order_date").cast("int")).drop("as_of")


def rfm_cut_points(rfm: DataFrame, probs: Sequence[float] = QUINTILES,
                   measures: Sequence[str] = RFM_MEASURES, by: Sequence[str] = ()) -> DataFrame:
    """An array of cut points per measure (exact, rank clamped), in one row or one per ``by`` group."""
    long = rfm.select(*by, F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("decimal(28,4)").alias("x"))
        for m in measures])).alias("kv")).select(*by, "kv.metric", "kv.x")
    pct = exact_percentiles(long, "x", probs, by=[*by, "metric"], clamp=True)
    arrays = pct.groupBy(*by, "metric").agg(
        F.sort_array(F.collect_list(F.struct("p", "value"))).alias("cuts"))
    # One row per measure, each with len(probs) cut points: a tiny pivot.
    row = arrays.groupBy(*by).pivot("metric", list(measures)).agg(
        F.first(F.transform("cuts", lambda c: c["value"])))
    return row.select(*by, *[F.col(m).alias(f"{m}_cuts") for m in measures])


def _below(cuts: str, value: str) -> Column:
    return F.size(F.filter(F.col(cuts), lambda c: c < F.col(value).cast("decimal(28,4)")))


def rfm_scores(rfm: DataFrame, cuts: DataFrame, bins: int = 5, by: Sequence[str] = ()) -> DataFrame:
    """Add r, f and m scores 1..bins and the three-digit code, by the cut points of the row's ``by`` group."""
    scored = rfm.join(F.broadcast(cuts), list(by)) if by else rfm.crossJoin(F.broadcast(cuts))
    scored = scored.withColumn("r_score", (F.lit(bins) - _below("recency_days_cuts", "recency_days")).cast("int")) \
        .withColumn("f_score", (F.lit(1) + _below("frequency_cuts", "frequency")).cast("int")) \
        .withColumn("m_score", (F.lit(1) + _below("monetary_cuts", "monetary")).cast("int"))
    scored = scored.drop("recency_days_cuts", "frequency_cuts", "monetary_cuts")
    return scored.withColumn("rfm_code", F.concat(
        F.col("r_score").cast("string"), F.col("f_score").cast("string"),
        F.col("m_score").cast("string")))


def rfm_segments(scores: DataFrame, rules=DEFAULT_RULES, default: str = DEFAULT_SEGMENT
                 ) -> DataFrame:
    """Assign the first matching segment name (a chained CASE)."""
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    return scores.withColumn("segment", switch_bands([(rule(r, f, m), name) for name, rule in rules],
                                                     default))


def score_customers(orders: DataFrame, as_of: DataFrame,
                    extra: dict[str, Column] | None = None) -> DataFrame:
    """Metrics, scores and segment for every buying customer.

    The per-customer table is read twice (for the cut points and for the
    scores), so it is checkpointed once: the order lines are scanned and
    shuffled a single time, and a lost executor does not send the job back
    to the lines.
    """
    rfm = materialize(rfm_metrics(orders, as_of, extra))
    return rfm_segments(rfm_scores(rfm, rfm_cut_points(rfm)))
