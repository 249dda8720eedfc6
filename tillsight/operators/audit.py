"""Rules that every order line should keep, and the lines that break them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.functions.calendar import utc_date
from tillsight.functions.numeric import ratio, total
from tillsight.operators.dimensions import attach

DEC = T.DecimalType(38, 4)


def _differs(stored: str, computed: Column) -> Column:
    """More than a rounding difference; a missing value never differs."""
    return F.abs(F.col(stored) - computed) >= F.lit("0.0001").cast("decimal(5,4)")


def line_rules() -> dict[str, Column]:
    """Each rule's name with the condition that breaks it, over lines with store, product and shopper attributes."""
    day = utc_date("order_ts")
    header = F.struct("customer_id", "store_id", "order_ts")
    order = Window.partitionBy("order_id")
    return {
        "unknown_store": F.col("store_id").isNotNull() & F.col("store_known").isNull(),
        "unknown_product": F.col("product_id").isNotNull() & F.col("product_known").isNull(),
        "unknown_customer": F.col("customer_id").isNotNull() & F.col("customer_known").isNull(),
        "wrong_gross": _differs("gross_sales", F.col("quantity") * F.col("unit_price")),
        "wrong_discount": _differs("discount_amount", F.col("gross_sales") * F.col("discount_rate")),
        "wrong_total": _differs("total_sales", F.col("gross_sales") - F.col("discount_amount")),
        "wrong_profit": _differs("profit", F.col("total_sales") - F.col("cost")),
        "missing_cost": F.col("cost").isNull(),
        "before_opening": day < F.col("opened_on"),
        "after_closing": day > F.col("closed_on"),
        "before_launch": day < F.col("launched_on"),
        "split_order": F.min(header).over(order) != F.max(header).over(order),
    }


def broken_lines(lines: DataFrame, stores: DataFrame, products: DataFrame, shoppers: DataFrame) -> DataFrame:
    """``lines`` once for each ``rule`` they break. ``lines`` holds each line once, partitioned by order."""
    rules = line_rules()
    known = F.lit(True)
    # An order is looked at as a whole before the joins move its lines.
    checked = lines.withColumn("split_order", rules.pop("split_order"))
    checked = attach(checked, stores.withColumn("store_known", known), "store_id", ["store_known", "opened_on", "closed_on"])
    checked = attach(checked, products.withColumn("product_known", known), "product_id", ["product_known", "launched_on"])
    checked = attach(checked, shoppers.withColumn("customer_known", known), "customer_id", ["customer_known"], spread="order_id")
    broken = [F.when(condition, F.lit(name)) for name, condition in (rules | {"split_order": F.col("split_order")}).items()]
    return checked.select(*lines.columns, F.explode(F.array_compact(F.array(*broken))).alias("rule"))


def audit_report(broken: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per rule: broken lines, their revenue and their share of all ``lines``."""
    names = broken.sparkSession.createDataFrame([(name,) for name in line_rules()], "rule string")
    found = broken.groupBy("rule").agg(F.count(F.lit(1)).alias("lines"), total("total_sales").alias("revenue"))
    every = lines.agg(F.count(F.lit(1)).alias("all_lines"))
    count = F.coalesce("lines", F.lit(0))
    return names.join(found, "rule", "left").crossJoin(F.broadcast(every)).select(
        "rule", count.alias("lines"), F.coalesce("revenue", F.lit(0)).cast(DEC).alias("revenue"),
        ratio(count, "all_lines").alias("line_share"))
