"""Batch jobs over the raw point-of-sale feed: cleaning, quarantine, merge."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.numeric import ratio
from tillsight.operators import cleaning, feed_merge
from tillsight.session import output_dir
from tillsight.sources import tables


def clean_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Typed, validated feed rows; exact repeats of a cleaned row kept once."""
    return cleaning.clean_transactions(tables.pos_feed(spark, base))


def feed_quarantine_report(spark: SparkSession, base: str) -> DataFrame:
    """Rejected feed rows per reason and their share of all feed rows."""
    raw = tables.pos_feed(spark, base)
    rejected = cleaning.quarantine(raw).groupBy("reject_reason").agg(
        F.count(F.lit(1)).alias("rows"))
    total = raw.agg(F.count(F.lit(1)).alias("all_rows"))
    return rejected.crossJoin(F.broadcast(total)).select(
        F.col("reject_reason").alias("reason"), "rows", ratio("rows", "all_rows").alias("share"))


def feed_winners(spark: SparkSession, base: str, feed: DataFrame | None = None) -> DataFrame:
    """The message that counts for each order line the feed speaks of."""
    raw = feed if feed is not None else tables.pos_feed(spark, base)
    clean = cleaning.clean_transactions(raw, dedupe=False)
    return feed_merge.winning_messages(feed_merge.first_deliveries(clean))


def merged_lines(spark: SparkSession, base: str, feed: DataFrame | None = None) -> DataFrame:
    """Distinct order lines with the feed's adds, corrections and voids applied."""
    lines = tables.order_lines(spark, base).dropDuplicates(["order_id", "line_no"])
    return feed_merge.apply_messages(lines, feed_winners(spark, base, feed), tables.products(spark, base))


def pos_feed_ingest(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Validate the feed, quarantine bad rows, merge the rest into the line table.

    Writes the quarantine (raw rows plus reason) and the merged line table,
    each replacing its previous version; the merge is a function of the
    export and the feed, so re-running on the same feed gives the same table.
    Returns the merged table read back.
    """
    root = target or os.path.join(output_dir(spark), "pos_feed_ingest")
    raw = tables.pos_feed(spark, base)
    cleaning.quarantine(raw).write.mode("overwrite").parquet(os.path.join(root, "quarantine"))
    merged = merged_lines(spark, base, raw)
    path = os.path.join(root, "order_lines")
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*feed_merge.LINE_COLUMNS)


def feed_restatement_log(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """What ingesting the feed changes in the line table, so that reported months can be restated.

    The log is a function of the export and the feed: writing it again replaces it.
    """
    target = target or os.path.join(output_dir(spark), "feed_restatement_log")
    log = feed_merge.restatements(feed_winners(spark, base), tables.order_lines(spark, base))
    log.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select(*log.columns)
