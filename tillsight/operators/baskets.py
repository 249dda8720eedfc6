"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.numeric import ratio
from tillsight.session import materialize


def pair_counts(lines: DataFrame) -> DataFrame:
    """Orders with each pair of products (a, b), a before b: (a, b, orders).

    A pair of a product with itself counts the orders with that product, and
    the pair (NULL, NULL) all orders. Pairs are formed within each order's
    distinct products and combined before they are shuffled, so the lines are
    never joined with themselves; a product that is in most orders costs one row per task.
    Repeated lines change nothing.
    """
    baskets = lines.groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("products"))
    pairs = F.flatten(F.transform("products", lambda a, i: F.transform(
        F.slice("products", i + 1, F.size("products")), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    order = F.array(F.struct(F.lit(None).cast("long").alias("a"), F.lit(None).cast("long").alias("b")))
    return baskets.select(F.explode(F.concat(order, pairs)).alias("pair")).groupBy("pair.a", "pair.b").agg(
        F.count(F.lit(1)).alias("orders"))


def product_affinity(lines: DataFrame) -> DataFrame:
    """Per pair of products in a common order: counts, confidence both ways, and lift over chance."""
    counts = materialize(pair_counts(lines))
    single = counts.filter("a = b")
    first = single.select(F.col("a").alias("product_a"), F.col("orders").alias("orders_a"))
    second = single.select(F.col("b").alias("product_b"), F.col("orders").alias("orders_b"))
    every = counts.filter("a is null").select(F.col("orders").cast("double").alias("all_orders"))
    pairs = counts.filter("a < b").select(
        F.col("a").alias("product_a"), F.col("b").alias("product_b"), F.col("orders").alias("orders_together"))
    return pairs.join(first, "product_a").join(second, "product_b").crossJoin(F.broadcast(every)).select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        ratio("orders_together", "orders_a").alias("confidence_a_to_b"),
        ratio("orders_together", "orders_b").alias("confidence_b_to_a"),
        (F.col("orders_together") * F.col("all_orders") / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))
