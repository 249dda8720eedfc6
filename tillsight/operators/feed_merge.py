"""Applying point-of-sale feed messages to the order-line table.

Redeliveries share a message id: the earliest received copy counts. Several
messages may address the same (order_id, line_no): the latest received one
wins (ties: larger message id). A winning 'void' deletes the line, a winning
'add' inserts it or replaces it entirely. All three steps are keyed
aggregations (``min_by`` / ``max_by``) that combine map-side, so a hot key
costs one partial row per task, and the merge is an anti join plus a union.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.functions.calendar import utc_month
from tillsight.operators.cleaning import CLEAN_COLUMNS

MONEY = T.DecimalType(18, 4)
LINE_COLUMNS = ("order_id", "line_no", "order_ts", "customer_id", "store_id", "product_id",
                "purchase_type", "payment_method", "quantity", "unit_price", "gross_sales",
                "discount_rate", "discount_amount", "total_sales", "cost", "profit", "is_promo",
                "promo_code")


def first_deliveries(clean: DataFrame) -> DataFrame:
    """One row per message id: its earliest received copy."""
    others = [c for c in CLEAN_COLUMNS if c != "message_id"]
    picked = clean.groupBy("message_id").agg(
        F.min_by(F.struct(*others), F.struct("received_at", *others)).alias("m"))
    return picked.select("message_id", *[F.col(f"m.{c}").alias(c) for c in others]) \
        .select(*CLEAN_COLUMNS)


def winning_messages(messages: DataFrame) -> DataFrame:
    """Per (order_id, line_no) the latest received message (ties: larger message id)."""
    others = [c for c in CLEAN_COLUMNS if c not in ("order_id", "line_no")]
    picked = messages.groupBy("order_id", "line_no").agg(
        F.max_by(F.struct(*others), F.struct("received_at", "message_id")).alias("m"))
    return picked.select("order_id", "line_no", *[F.col(f"m.{c}").alias(c) for c in others]) \
        .select(*CLEAN_COLUMNS)


def feed_lines(winners: DataFrame, products: DataFrame) -> DataFrame:
    """Order-line rows for winning 'add' messages.

    Revenue is quantity x price with no discount; cost is quantity x the
    product's unit cost (NULL when unknown), profit revenue minus cost.
    """
    adds = winners.filter(F.col("action") == "add")
    costs = products.select("product_id", "unit_cost")
    joined = adds.join(costs, "product_id", "left")
    sales = (F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")).cast(MONEY)
    cost = (F.col("quantity").cast("decimal(10,0)") * F.col("unit_cost")).cast(MONEY)
    return joined.select(
        "order_id", "line_no", F.col("event_time").alias("order_ts"), "customer_id", "store_id",
        "product_id", F.col("channel").alias("purchase_type"),
        F.col("payment").alias("payment_method"), "quantity", "unit_price",
        sales.alias("gross_sales"), F.lit(0).cast("decimal(3,2)").alias("discount_rate"),
        F.lit(0).cast(MONEY).alias("discount_amount"), sales.alias("total_sales"),
        cost.alias("cost"), (sales - cost).cast(MONEY).alias("profit"),
        F.lit(False).alias("is_promo"), F.lit(None).cast("string").alias("promo_code"))


def restatements(winners: DataFrame, lines: DataFrame) -> DataFrame:
    """What each winning message changes: the line it finds, and the line it leaves.

    ``lines`` may hold exact copies; they are dropped after the join, when only
    lines that the feed touches are left. A month's revenue after the merge is
    its revenue before, less its ``old_revenue``, plus its ``new_revenue``.
    """
    old = lines.select("order_id", "line_no", F.lit(True).alias("found"), utc_month("order_ts").alias("old_month"),
                       F.col("total_sales").alias("old_sales"))
    joined = winners.join(old, ["order_id", "line_no"], "left").dropDuplicates(["order_id", "line_no"])
    added, found = F.col("action") == "add", F.col("found").isNotNull()
    sales = F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")
    change = F.when(added & found, "replace").when(added, "insert").when(found, "delete").otherwise("none")
    zero = F.lit(0)
    return joined.select(
        "order_id", "line_no", "message_id", change.alias("change"), "old_month",
        F.coalesce("old_sales", zero).cast("decimal(38,4)").alias("old_revenue"),
        F.when(added, utc_month("event_time")).alias("new_month"),
        F.when(added, sales).otherwise(zero).cast("decimal(38,4)").alias("new_revenue"))


def apply_messages(lines: DataFrame, winners: DataFrame, products: DataFrame) -> DataFrame:
    """Lines untouched by the feed, plus the lines of winning adds."""
    touched = winners.select("order_id", "line_no")
    kept = lines.join(touched, ["order_id", "line_no"], "left_anti")
    return kept.select(*LINE_COLUMNS).unionByName(feed_lines(winners, products))
