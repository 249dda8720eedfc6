"""Customer segmentation jobs (recency, frequency, monetary).

All jobs share one per-customer table built from the order lines (each line
once, guests excluded): metrics, quintile scores and a segment, together
with line-level promotion and discount totals carried through the same two
aggregation steps, so no job joins raw lines to customers.
"""

from __future__ import annotations

import datetime
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.functions.numeric import ratio
from tillsight.operators import clustering, lifecycle, rfm
from tillsight.operators.features import standardize
from tillsight.operators.profiles import age_band, age_years, clean_birth_date, clean_shoppers
from tillsight.operators.profiles import income_band, normalize_gender
from tillsight.operators.quantiles import exact_percentiles
from tillsight.session import materialize, output_dir
from tillsight.sources import tables

DEC = T.DecimalType(38, 4)

LINE_COLUMNS = ("order_id", "line_no", "order_ts", "customer_id", "total_sales", "is_promo",
                "discount_rate", "discount_amount", "gross_sales")


def _line_stats() -> dict[str, Column]:
    """Per-order totals of the line-level measures the promotion reports use."""
    promo = F.coalesce(F.col("is_promo"), F.lit(False))
    discounted = F.col("discount_rate") > 0
    return {
        "lines": F.count(F.lit(1)),
        "promo_lines": F.count_if(promo),
        "promo_sales": F.sum(F.when(promo, F.col("total_sales"))),
        "regular_lines": F.count_if(~promo),
        "regular_sales": F.sum(F.when(~promo, F.col("total_sales"))),
        "discounted_lines": F.count_if(discounted),
        "discount_rate_sum": F.sum(F.when(discounted, F.col("discount_rate"))),
        "discount_amount": F.sum("discount_amount"),
        "gross_sales": F.sum("gross_sales"),
    }


def _customer_totals() -> dict[str, Column]:
    """Per-customer sums of the per-order line statistics."""
    return {name: F.sum(name) for name in _line_stats()}


def _orders(spark: SparkSession, base: str, before: datetime.datetime | None = None):
    raw = tables.order_lines(spark, base).select(*LINE_COLUMNS)
    if before is not None:
        raw = raw.filter(F.col("order_ts") < F.lit(before))
    lines = rfm.distinct_lines(raw)
    return rfm.customer_orders(lines, _line_stats()), rfm.as_of_date(raw)


def scored_customers(spark: SparkSession, base: str,
                     before: datetime.datetime | None = None) -> DataFrame:
    """Every buying customer with metrics, scores, segment and line totals."""
    orders, as_of = _orders(spark, base, before)
    return rfm.score_customers(orders, as_of, _customer_totals())


RFM_COLUMNS = ["customer_id", "last_order_date", "recency_days", "frequency", "monetary"]
SEGMENT_COLUMNS = ["customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score",
                   "m_score", "rfm_code", "segment"]


def rfm_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Per buying customer: recency at the latest order date, orders, revenue."""
    orders, as_of = _orders(spark, base)
    return rfm.rfm_metrics(orders, as_of).select(*RFM_COLUMNS)


def customer_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Customer count, total revenue and per-customer means of R, F and M."""
    m = rfm_metrics(spark, base)
    return m.agg(F.count(F.lit(1)).alias("customers"),
                 F.sum("monetary").cast(DEC).alias("total_revenue"),
                 F.avg(F.col("recency_days").cast("double")).alias("avg_recency_days"),
                 F.avg(F.col("frequency").cast("double")).alias("avg_frequency"),
                 F.avg(F.col("monetary").cast("double")).alias("avg_monetary"))


def rfm_segmentation(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Score and segment every buying customer and write the segment table.

    The table is replaced on every run; the returned DataFrame reads it back,
    so reports built on it do not recompute the scoring.
    """
    target = target or os.path.join(output_dir(spark), "customer_segments")
    scored = scored_customers(spark, base).select(*SEGMENT_COLUMNS)
    scored.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select(*SEGMENT_COLUMNS)


def _shares(seg: DataFrame) -> DataFrame:
    """Per segment: customers and revenue with their shares of all customers."""
    per = seg.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"),
                                     F.sum("monetary").cast(DEC).alias("revenue"))
    totals = per.agg(F.sum("customers").alias("all_customers"),
                     F.sum("revenue").alias("all_revenue"))
    return per.crossJoin(F.broadcast(totals)) \
        .withColumn("customer_share", ratio("customers", "all_customers")) \
        .withColumn("revenue_share", ratio("revenue", "all_revenue"))


def segment_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Customers and share of customers per segment."""
    return _shares(scored_customers(spark, base)).select("segment", "customers", "customer_share")


def segment_behavior(spark: SparkSession, base: str) -> DataFrame:
    """Per segment: mean recency, frequency and monetary value, revenue per order."""
    seg = scored_customers(spark, base)
    return seg.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.col("recency_days").cast("double")).alias("avg_recency_days"),
        F.avg(F.col("frequency").cast("double")).alias("avg_frequency"),
        F.avg(F.col("monetary").cast("double")).alias("avg_monetary"),
        ratio(F.sum("monetary"), F.sum("frequency")).alias("revenue_per_order"))


def revenue_concentration(spark: SparkSession, base: str) -> DataFrame:
    """Revenue share, customer share and their ratio per segment."""
    s = _shares(scored_customers(spark, base))
    return s.select("segment", "revenue", "revenue_share", "customer_share",
                    ratio("revenue_share", "customer_share").alias("concentration_index"))


# Segments counted as at risk of churning.
RISK_SEGMENTS = ("at_risk", "dormant")


def churn_risk(spark: SparkSession, base: str) -> DataFrame:
    """Customers and past revenue in the at-risk segments, with their shares."""
    seg = scored_customers(spark, base)
    risky = F.col("segment").isin(list(RISK_SEGMENTS))
    agg = seg.agg(F.count_if(risky).alias("customers_at_risk"),
                  F.coalesce(F.sum(F.when(risky, F.col("monetary"))),
                             F.lit(0)).cast(DEC).alias("revenue_at_risk"),
                  F.count(F.lit(1)).alias("all_customers"),
                  F.sum("monetary").alias("all_revenue"))
    return agg.select("customers_at_risk", "revenue_at_risk",
                      ratio("customers_at_risk", "all_customers").alias("customer_share"),
                      ratio("revenue_at_risk", "all_revenue").alias("revenue_share"))


def promotion_effectiveness(spark: SparkSession, base: str) -> DataFrame:
    """Per segment: share of promotion buyers and mean promoted vs regular line revenue."""
    seg = scored_customers(spark, base)
    agg = seg.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("promo_lines") > 0).alias("promo_customers"),
        F.sum("promo_sales").alias("promo_sales"), F.sum("promo_lines").alias("promo_lines"),
        F.sum("regular_sales").alias("regular_sales"), F.sum("regular_lines").alias("regular_lines"))
    promo_avg = ratio("promo_sales", "promo_lines")
    regular_avg = ratio("regular_sales", "regular_lines")
    out = agg.select("segment", ratio("promo_customers", "customers").alias("promo_customer_share"),
                     promo_avg.alias("avg_promo_line_revenue"),
                     regular_avg.alias("avg_regular_line_revenue"))
    return out.withColumn("promo_lift", F.try_subtract(
        ratio("avg_promo_line_revenue", "avg_regular_line_revenue"), F.lit(1.0)))


def discount_usage(spark: SparkSession, base: str) -> DataFrame:
    """Per segment: share of discounted lines, total discount, mean rate when discounted."""
    seg = scored_customers(spark, base)
    agg = seg.groupBy("segment").agg(
        F.sum("lines").alias("lines"), F.sum("discounted_lines").alias("discounted"),
        F.sum("discount_amount").cast(DEC).alias("total_discount"),
        F.sum("discount_rate_sum").alias("rate_sum"))
    return agg.select("segment", F.col("lines").cast("long").alias("lines"),
                      ratio("discounted", "lines").alias("discounted_line_share"),
                      "total_discount", ratio("rate_sum", "discounted").alias("avg_discount_rate"))


def discount_dependency(spark: SparkSession, base: str) -> DataFrame:
    """Discount over pre-discount revenue per segment, plus an overall row."""
    seg = scored_customers(spark, base)
    agg = seg.rollup("segment").agg(
        F.grouping("segment").alias("__total"),
        F.sum("discount_amount").cast(DEC).alias("discount_amount"),
        F.sum("gross_sales").cast(DEC).alias("gross_sales"))
    return agg.select("segment", (F.col("__total") == 1).alias("is_total"), "discount_amount",
                      "gross_sales", ratio("discount_amount", "gross_sales").alias("dependency_index"))


def segment_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """One row per segment: size, shares, mean RFM values, promotion and discount ratios."""
    seg = scored_customers(spark, base)
    per = seg.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("monetary").alias("revenue"),
        F.avg(F.col("recency_days").cast("double")).alias("avg_recency_days"),
        F.avg(F.col("frequency").cast("double")).alias("avg_frequency"),
        F.avg(F.col("monetary").cast("double")).alias("avg_monetary"),
        F.sum("promo_sales").alias("promo_sales"),
        F.sum(F.coalesce("promo_sales", F.lit(0)) + F.coalesce("regular_sales", F.lit(0))).alias("line_sales"),
        F.sum("discount_amount").alias("discount_amount"), F.sum("gross_sales").alias("gross_sales"))
    totals = per.agg(F.sum("customers").alias("all_customers"), F.sum("revenue").alias("all_revenue"))
    joined = per.crossJoin(F.broadcast(totals))
    return joined.select(
        "segment", "customers", ratio("customers", "all_customers").alias("customer_share"),
        ratio("revenue", "all_revenue").alias("revenue_share"),
        "avg_recency_days", "avg_frequency", "avg_monetary",
        ratio(F.coalesce("promo_sales", F.lit(0)), "line_sales").alias("promo_revenue_share"),
        ratio("discount_amount", "gross_sales").alias("dependency_index"))


def monetary_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Exact exclusive percentiles of customer revenue at every tenth."""
    m = rfm_metrics(spark, base)
    probs = [k / 10 for k in range(1, 10)]
    pct = exact_percentiles(m, "monetary", probs, clamp=False)
    return pct.select("p", F.col("value").cast("double").alias("value")).orderBy("p")


def approx_rfm_cut_points(spark: SparkSession, base: str, accuracy: int = 100000) -> DataFrame:
    """Approximate quintile cut points of R, F and M (one sketch per measure).

    ``percentile_approx`` keeps a bounded summary per measure and task, so
    the cost is one pass over the customers whatever their number; its rank
    error is at most n / accuracy.
    """
    m = rfm_metrics(spark, base)
    probs = list(rfm.QUINTILES)
    cols = []
    for name in rfm.RFM_MEASURES:
        cols.append(F.percentile_approx(F.col(name).cast("double"), probs, accuracy).alias(name))
    row = m.agg(*cols)
    long = row.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("metric"), F.col(name).alias("values"))
        for name in rfm.RFM_MEASURES])).alias("x"))
    return long.select("x.metric", F.posexplode("x.values").alias("i", "value")) \
        .select("metric", F.element_at(F.array(*[F.lit(p) for p in probs]),
                                       F.col("i") + 1).alias("p"), "value")


def shoppers_clean(spark: SparkSession, base: str, target: str | None = None,
                   age_on: datetime.date = datetime.date(2022, 12, 31)) -> DataFrame:
    """Clean the customer dimension and write it, replacing the previous table."""
    target = target or os.path.join(output_dir(spark), "shoppers_clean")
    cleaned = clean_shoppers(tables.shoppers(spark, base), age_on)
    cleaned.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select(*cleaned.columns)


def demographic_profile(spark: SparkSession, base: str) -> DataFrame:
    """Gender, age band, income band and occupation mix of each segment (long form).

    Ages are taken at the scoring date (the latest order date).
    """
    orders, as_of = _orders(spark, base)
    seg = rfm.score_customers(orders, as_of).select("customer_id", "segment")
    shoppers = tables.shoppers(spark, base)
    joined = seg.join(shoppers, on="customer_id", how="left").crossJoin(F.broadcast(as_of))
    birth = clean_birth_date("birth_date")
    attrs = joined.select(
        "segment",
        normalize_gender("gender").alias("gender"),
        age_band(age_years(birth, F.col("as_of"))).alias("age_band"),
        income_band("income").alias("income_band"),
        F.col("occupation"))
    long = attrs.select("segment", F.explode(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value"))
        for a in ("gender", "age_band", "income_band", "occupation")])).alias("kv")) \
        .select("segment", "kv.attribute", "kv.value")
    counts = long.groupBy("segment", "attribute", "value").agg(F.count(F.lit(1)).alias("customers"))
    sizes = attrs.groupBy("segment").agg(F.count(F.lit(1)).alias("segment_customers"))
    return counts.join(sizes, "segment").select(
        "segment", "attribute", "value", "customers",
        ratio("customers", "segment_customers").alias("share"))


def customer_360(spark: SparkSession, base: str) -> DataFrame:
    """One wide row per CRM customer: profile plus RFM measures, scores and segment."""
    seg = scored_customers(spark, base).select(
        "customer_id", "recency_days", F.col("frequency").alias("_f"),
        F.col("monetary").alias("_m"), "rfm_code", "segment")
    shoppers = tables.shoppers(spark, base)
    joined = shoppers.join(seg, on="customer_id", how="left")
    return joined.select(
        "customer_id", "gender", "birth_date", "income", "occupation", "customer_segment",
        "home_city", "signup_date", "recency_days",
        F.coalesce("_f", F.lit(0).cast("long")).alias("frequency"),
        F.coalesce("_m", F.lit(0).cast(DEC)).alias("monetary"), "rfm_code", "segment")


# Customers are compared between the end of this year and the latest date.
MIGRATION_CUTOFF = datetime.datetime(2022, 1, 1, tzinfo=datetime.timezone.utc)


def rfm_segment_migration(spark: SparkSession, base: str,
                          cutoff: datetime.datetime = MIGRATION_CUTOFF) -> DataFrame:
    """Customers per (segment before the cutoff, segment now) pair.

    Both runs score with their own as-of date and cut points; customers
    without lines before the cutoff come from the NULL segment.
    """
    before = scored_customers(spark, base, cutoff).select(
        "customer_id", F.col("segment").alias("from_segment"))
    now = scored_customers(spark, base).select("customer_id", F.col("segment").alias("to_segment"))
    moved = now.join(before, on="customer_id", how="left")
    return moved.groupBy("from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers"))


# Customers clustered on standardized R, F and M as a learned alternative to rules.
RFM_CLUSTERS = 5


def customer_rfm_kmeans(spark: SparkSession, base: str, k: int = RFM_CLUSTERS,
                        target: str | None = None) -> DataFrame:
    """K-means clusters of buying customers on z-scored recency, frequency, monetary.

    Clusters are numbered by ascending mean monetary z-score. The fitted
    centroids (in z-score units, with the scaling means and deviations) are
    written beside the labels so new customers can be labelled the same way.
    """
    target = target or os.path.join(output_dir(spark), "customer_rfm_clusters")
    metrics = materialize(rfm_metrics(spark, base).select(
        "customer_id", *[F.col(m).cast("double").alias(m) for m in rfm.RFM_MEASURES]))
    z = standardize(metrics, list(rfm.RFM_MEASURES))
    labels, centers, _ = clustering.kmeans_segments(z, "customer_id", list(rfm.RFM_MEASURES), k,
                                                    seeds=(1, 2, 3), order_by="monetary")
    labels.write.mode("overwrite").parquet(os.path.join(target, "labels"))
    scale = metrics.agg(*[F.avg(m).alias(f"{m}_mean") for m in rfm.RFM_MEASURES],
                        *[F.stddev_samp(m).alias(f"{m}_stddev") for m in rfm.RFM_MEASURES])
    centroid_rows = spark.createDataFrame(
        [(i, *map(float, c)) for i, c in enumerate(centers)],
        "cluster int, " + ", ".join(f"{m} double" for m in rfm.RFM_MEASURES))
    centroid_rows.crossJoin(scale).write.mode("overwrite").parquet(os.path.join(target, "centroids"))
    return spark.read.parquet(os.path.join(target, "labels")).select("customer_id", "cluster")


# ---------------------------------------------------------------- customers over time

def _published(table: DataFrame, target: str) -> DataFrame:
    """Write a table in place of its previous version and read it back."""
    table.write.mode("overwrite").parquet(target)
    return table.sparkSession.read.parquet(target).select(*table.columns)


def _customer_months(spark: SparkSession, base: str) -> DataFrame:
    lines = rfm.distinct_lines(tables.order_lines(spark, base).select(
        "order_id", "line_no", "order_ts", "customer_id", "total_sales"))
    return lifecycle.customer_months(lines)


def customer_segment_history(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Which segment each customer was in from month to month, as scored at each month end.

    Past reports can be reproduced from it, and churn followed back to its
    start. The table is replaced on every run.
    """
    target = target or os.path.join(output_dir(spark), "customer_segment_history")
    return _published(lifecycle.segment_periods(materialize(_customer_months(spark, base))), target)


def customer_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """How many customers who first bought in a month keep buying, and for how much, in each later month."""
    return lifecycle.cohort_retention(_customer_months(spark, base))


def customer_dashboard_kpis(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """The dashboard's key figures for every setting of its year, segment and store filters.

    The table is replaced on every run, so the dashboard never reads the lines.
    """
    target = target or os.path.join(output_dir(spark), "customer_dashboard_kpis")
    lines = rfm.distinct_lines(tables.order_lines(spark, base).select(
        "order_id", "line_no", "order_ts", "customer_id", "store_id", "total_sales"))
    kpis = lifecycle.sliced_kpis(materialize(lifecycle.customer_slices(lines)))
    return _published(kpis, target)
