"""Customers over time: monthly activity, cohorts, segment periods and sliced key figures.

Order lines are reduced to one row per customer and month (or year and store)
before anything else happens. Guests stay in these tables under a NULL
customer, so that the latest order date can be read from them too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.functions.calendar import month_range, utc_date
from tillsight.functions.numeric import ratio, total
from tillsight.operators import rfm
from tillsight.operators.measures import months_between_starts
from tillsight.session import materialize

DEC = T.DecimalType(38, 4)


def customer_months(lines: DataFrame) -> DataFrame:
    """Per customer and month with lines: revenue, orders begun, latest date.

    ``lines`` holds each line once, partitioned by order. An order whose lines
    fall in several months counts in the first of them.
    """
    orders = lines.withColumn("date", utc_date("order_ts")).groupBy(
        "customer_id", "order_id", F.trunc("date", "month").alias("month")).agg(
        total("total_sales").alias("revenue"), F.max("date").alias("last_date"))
    first = F.min("month").over(Window.partitionBy("customer_id", "order_id"))
    return orders.withColumn("new", (F.col("month") == first).cast("long")).groupBy("customer_id", "month").agg(
        F.sum("revenue").cast(DEC).alias("revenue"), F.sum("new").alias("orders"), F.max("last_date").alias("last_date"))


def month_end_metrics(months: DataFrame) -> DataFrame:
    """Recency, frequency and revenue of every customer at every month end since their first order.

    Running totals are taken once over each customer's active months; each
    stands until the next one, which also fills months without lines.
    """
    dates = months.groupBy("month").agg(F.max("last_date").alias("as_of"))
    by_month = Window.orderBy("month")  # one row for each month
    following = F.add_months(F.lead("month").over(by_month), -1)
    calendar = dates.withColumn("until", F.coalesce(following, "month")).select(
        F.explode(month_range("month", "until")).alias("month"), "as_of")
    last = dates.agg(F.max("month").alias("last_month"))
    so_far = Window.partitionBy("customer_id").orderBy("month")
    totals = months.filter("customer_id is not null").crossJoin(F.broadcast(last)).select(
        "customer_id", "last_date", F.sum("orders").over(so_far).alias("frequency"),
        F.sum("revenue").over(so_far).cast(DEC).alias("monetary"), "month",
        F.coalesce(F.add_months(F.lead("month").over(so_far), -1), "last_month").alias("until"))
    return totals.withColumn("month", F.explode(month_range("month", "until"))).join(F.broadcast(calendar), "month").select(
        "customer_id", "month", F.datediff("as_of", "last_date").alias("recency_days"), "frequency", "monetary")


def segment_periods(months: DataFrame) -> DataFrame:
    """Each customer's segments as unbroken runs of months, scored anew at every month end."""
    metrics = materialize(month_end_metrics(months))
    scored = rfm.rfm_segments(rfm.rfm_scores(metrics, rfm.rfm_cut_points(metrics, by=["month"]), by=["month"]))
    in_order = Window.partitionBy("customer_id").orderBy("month")
    changed = ~F.col("segment").eqNullSafe(F.lag("segment").over(in_order))
    runs = scored.select("customer_id", "month", "segment", changed.cast("int").alias("changed")) \
        .withColumn("run", F.sum("changed").over(in_order)) \
        .groupBy("customer_id", "run", "segment").agg(
            F.min("month").alias("from_month"), F.max("month").alias("to_month"), F.count(F.lit(1)).cast("int").alias("months"))
    last = metrics.agg(F.max("month").alias("last_month"))
    return runs.crossJoin(F.broadcast(last)).select(
        "customer_id", "from_month", "to_month", "segment", "months", (F.col("to_month") == F.col("last_month")).alias("is_current"))


def cohort_retention(months: DataFrame) -> DataFrame:
    """Per month of first order and months since: customers still buying, and their revenue."""
    active = months.filter("customer_id is not null").select(
        "customer_id", "month", "revenue", F.min("month").over(Window.partitionBy("customer_id")).alias("cohort_month"))
    found = materialize(active.groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").cast(DEC).alias("revenue")))
    last = found.agg(F.max("month").alias("last_month"))
    grid = found.filter("month = cohort_month").crossJoin(F.broadcast(last)).select(
        "cohort_month", F.col("active_customers").alias("cohort_size"), F.explode(month_range("cohort_month", "last_month")).alias("month"))
    zero = F.lit(0)
    return grid.join(found, ["cohort_month", "month"], "left").select(
        "cohort_month", months_between_starts(F.col("month"), F.col("cohort_month")).alias("months_since"), "cohort_size",
        F.coalesce("active_customers", zero).alias("active_customers"),
        ratio(F.coalesce("active_customers", zero), "cohort_size").alias("retention"),
        F.coalesce("revenue", zero.cast(DEC)).alias("revenue"))


def customer_slices(lines: DataFrame) -> DataFrame:
    """Per customer, year and store: revenue, latest date and orders, ready to be summed over years or stores.

    An order can span stores or years. So besides ``orders``, which counts it in
    each, three columns count it only once within its year, its store, or at all.
    """
    dated = lines.withColumn("date", utc_date("order_ts"))
    orders = dated.groupBy("customer_id", "order_id", F.year("date").alias("order_year"), "store_id").agg(
        total("total_sales").alias("revenue"), F.max("date").alias("last_date"))
    in_order = Window.partitionBy("customer_id", "order_id").orderBy("order_year", "store_id")
    earlier = F.collect_set("store_id").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return orders.withColumns({
        "new_in_year": ~F.col("order_year").eqNullSafe(F.lag("order_year").over(in_order)),
        "new_in_store": ~F.array_contains(earlier, F.col("store_id")),
        "new": F.row_number().over(in_order) == 1,
    }).groupBy("customer_id", "order_year", "store_id").agg(
        F.sum("revenue").cast(DEC).alias("revenue"), F.max("last_date").alias("last_date"), F.count(F.lit(1)).alias("orders"),
        *(F.count_if(name).alias(name) for name in ("new_in_year", "new_in_store", "new")))


def sliced_kpis(slices: DataFrame) -> DataFrame:
    """Customer key figures for every choice of year, segment and store, NULL standing for all.

    Distinct customers and their latest dates do not add up over years and
    stores, so each customer is summed within each choice first. They do add up
    over segments, as each customer has one.
    """
    as_of = slices.agg(F.max("last_date").alias("as_of"))
    buyers = slices.filter("customer_id is not null")
    metrics = materialize(buyers.groupBy("customer_id").agg(
        F.max("last_date").alias("last_date"), F.sum("new").alias("frequency"), F.sum("revenue").cast(DEC).alias("monetary"))
        .crossJoin(F.broadcast(as_of)).withColumn("recency_days", F.datediff("as_of", "last_date")))
    segments = rfm.rfm_segments(rfm.rfm_scores(metrics, rfm.rfm_cut_points(metrics))).select("customer_id", "segment")

    def choice(year, store, orders):
        missing = F.lit(None)
        return F.struct((F.col("order_year") if year else missing.cast("int")).alias("order_year"),
                        (F.col("store_id") if store else missing.cast("long")).alias("store_id"), F.col(orders).alias("orders"))

    choices = F.array(choice(True, True, "orders"), choice(True, False, "new_in_year"),
                      choice(False, True, "new_in_store"), choice(False, False, "new"))
    customers = buyers.select("customer_id", "revenue", "last_date", F.explode(choices).alias("choice")).groupBy(
        "customer_id", "choice.order_year", "choice.store_id").agg(
        F.sum("revenue").alias("revenue"), F.max("last_date").alias("last_date"), F.sum("choice.orders").alias("orders"))
    sums = customers.join(segments, "customer_id").crossJoin(F.broadcast(as_of)).groupBy("order_year", "store_id", "segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("revenue").alias("revenue"),
        F.sum(F.datediff("as_of", "last_date")).alias("recency"), F.sum("orders").alias("orders"))
    every = sums.withColumn("segment", F.explode(F.array("segment", F.lit(None).cast("string"))))
    return every.groupBy("order_year", "segment", "store_id").agg(
        F.sum("customers").alias("customers"), F.sum("revenue").cast(DEC).alias("revenue"),
        ratio(F.sum("recency"), F.sum("customers")).alias("avg_recency_days"),
        ratio(F.sum("orders"), F.sum("customers")).alias("avg_frequency"),
        ratio(F.sum("revenue"), F.sum("customers")).alias("avg_monetary"))
