"""Structured Streaming jobs over the point-of-sale feed.

The feed folder (or file) is read with ``readStream`` in arrival order; each
micro-batch is processed by a ``foreachBatch`` step whose state lives in
per-batch partitions under the job's root folder (see ``state``), next to
the stream checkpoint, so a stopped job resumes where it stopped without
double counting. The job functions taking (spark, base) run the stream over
everything available and return the job's result table.

Lateness follows arrival order exactly: a message is late when its event time
lies more than the allowed delay before the largest event time of any valid
message received earlier (ties in arrival time broken by message id). Within
a micro-batch that prefix maximum is computed in parallel (``ordering``),
seeded with the maximum carried from earlier batches.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.functions.calendar import utc_date, utc_hour_start
from tillsight.operators import cleaning, feed_merge
from tillsight.operators.ordering import prior_max
from tillsight.session import output_dir
from tillsight.sources import schemas, tables
from tillsight.streaming import state

REVENUE = T.DecimalType(38, 2)
LATE_AFTER_SECONDS = 2 * 3600
SLIDING_HOURS = 24


def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None
                ) -> DataFrame:
    """The raw feed as a stream, read with its declared schema."""
    reader = spark.readStream.schema(schemas.POS_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(state.stream_path(spark, source))


def job_root(spark: SparkSession, job: str, source: str) -> str:
    """State folder of a job for one source: same source, same state (resumable)."""
    place = source if ":/" in source else os.path.abspath(source)
    digest = hashlib.sha1(place.encode()).hexdigest()[:12]
    return os.path.join(output_dir(spark), "streams", job, digest)


def _source(base: str) -> str:
    return tables.table_path(base, "pos_feed")


# ------------------------------------------------------------------ dedupe

RAW_COLUMNS = [f.name for f in schemas.POS_FEED.fields]


def earliest_deliveries(raw: DataFrame) -> DataFrame:
    """One raw row per message id: the earliest received (ties: the smaller row)."""
    others = [c for c in RAW_COLUMNS if c != "message_id"]
    picked = raw.groupBy("message_id").agg(
        F.min_by(F.struct(*others), F.struct("received_at", *others)).alias("m"))
    return picked.select("message_id", *[F.col(f"m.{c}").alias(c) for c in others])


def dedupe_step(root: str):
    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = state.keys_before(spark, root, "unique", batch_id, schemas.POS_FEED,
                                 "message_id", batch)
        fresh = earliest_deliveries(batch).join(seen, "message_id", "left_anti")
        state.write_batch(fresh.select(*RAW_COLUMNS), root, "unique", batch_id)
    return step


def run_dedupe(spark: SparkSession, source: str, root: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    state.run_available(feed_stream(spark, source, max_files_per_trigger), dedupe_step(root),
                        os.path.join(root, "_checkpoint"))
    return state.read_before(spark, root, "unique", None, schemas.POS_FEED)


def feed_dedupe_stream(spark: SparkSession, base: str) -> DataFrame:
    """Each message once (its earliest delivery), raw columns unchanged."""
    source = _source(base)
    return run_dedupe(spark, source, job_root(spark, "feed_dedupe", source))


# ------------------------------------------------------------ live revenue

SEEN = T.StructType([T.StructField("message_id", T.LongType())])
PROGRESS = T.StructType([T.StructField("max_event_time", T.TimestampType())])
LATE = T.StructType([T.StructField("message_id", T.LongType()),
                     T.StructField("received_at", T.TimestampType()),
                     T.StructField("event_time", T.TimestampType()),
                     T.StructField("lateness_seconds", T.LongType())])
HOURLY = T.StructType([T.StructField("store_id", T.LongType()),
                       T.StructField("window_start", T.TimestampType()),
                       T.StructField("revenue", REVENUE),
                       T.StructField("messages", T.LongType())])
CHANNEL_HOURS = T.StructType([T.StructField("channel", T.StringType()),
                              T.StructField("hour", T.TimestampType()),
                              T.StructField("revenue", REVENUE),
                              T.StructField("messages", T.LongType())])


def _new_messages(batch: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Valid messages of the batch not delivered before, earliest copy each."""
    spark = batch.sparkSession
    clean = cleaning.clean_transactions(batch, dedupe=False)
    firsts = feed_merge.first_deliveries(clean)
    seen = state.keys_before(spark, root, "seen", batch_id, SEEN, "message_id", batch)
    return firsts.join(seen, "message_id", "left_anti")


def _line_value() -> F.Column:
    return (F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")).cast(REVENUE)


def _totals(rows: DataFrame, *keys: str) -> DataFrame:
    """Partial revenues and message counts added up per key."""
    return rows.groupBy(*keys).agg(F.sum("revenue").cast(REVENUE).alias("revenue"),
                                   F.sum("messages").alias("messages"))


def live_revenue_step(root: str, delay_seconds: int = LATE_AFTER_SECONDS):
    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = _new_messages(batch, root, batch_id)
        fresh = fresh.persist()
        try:
            state.write_batch(fresh.select("message_id"), root, "seen", batch_id)
            carried = state.read_latest(spark, root, "progress", batch_id, PROGRESS) \
                .agg(F.max("max_event_time").alias("carried"))
            with_carry = fresh.crossJoin(F.broadcast(carried))
            ranked = prior_max(with_carry, ["received_at", "message_id"], "event_time",
                               F.date_trunc("minute", "received_at"), F.col("carried"))
            lag = F.unix_micros("prior_max") - F.unix_micros("event_time")
            late_flag = F.coalesce(lag > F.lit(delay_seconds * 1_000_000), F.lit(False))
            ranked = ranked.withColumn("__late", late_flag).withColumn("__lag", lag).persist()
            late = ranked.filter("__late").select(
                "message_id", "received_at", "event_time",
                F.floor(F.col("__lag") / F.lit(1_000_000)).cast("long").alias("lateness_seconds"))
            state.write_batch(late, root, "late", batch_id)
            progress = ranked.agg(F.max("event_time").alias("newest")).crossJoin(carried) \
                .select(F.greatest("newest", "carried").alias("max_event_time"))
            state.write_batch(progress, root, "progress", batch_id)
            kept = ranked.filter(~F.col("__late") & (F.col("action") == "add"))
            value = kept.withColumns({"revenue": _line_value(), "messages": F.lit(1),
                                      "hour": utc_hour_start("event_time")})
            state.write_batch(_totals(value, "channel", "hour"), root, "channel_hours", batch_id)
            hourly = _totals(value.withColumnRenamed("hour", "window_start"), "store_id", "window_start")
            _settle_windows(spark, root, batch_id, hourly, delay_seconds)
            ranked.unpersist()
        finally:
            fresh.unpersist()
    return step


def _settle_windows(spark: SparkSession, root: str, batch_id: int, hourly: DataFrame,
                    delay_seconds: int) -> None:
    """Add the batch's hourly totals to the open windows and set aside those that are final.

    Once the largest event time seen is ``delay`` past a window's end, every
    later message for that window would be late, so its totals are final: they
    are written once, to ``closed``. Only open windows are carried to the next batch.
    """
    mark = state.read_latest(spark, root, "progress", batch_id + 1, PROGRESS)
    carried = state.read_latest(spark, root, "open", batch_id, HOURLY)
    windows = _totals(carried.unionByName(hourly), "store_id", "window_start") \
        .crossJoin(F.broadcast(mark)).withColumn("final", F.coalesce(
            F.unix_micros("window_start") + F.lit((3600 + delay_seconds) * 1_000_000)
            <= F.unix_micros("max_event_time"), F.lit(False))).persist()
    columns = HOURLY.fieldNames()
    state.write_batch(windows.filter("final").select(*columns), root, "closed", batch_id)
    state.write_batch(windows.filter("not final").select(*columns), root, "open", batch_id)
    windows.unpersist()


def run_live_revenue(spark: SparkSession, source: str, root: str,
                     max_files_per_trigger: int | None = None) -> None:
    state.run_available(feed_stream(spark, source, max_files_per_trigger), live_revenue_step(root),
                        os.path.join(root, "_checkpoint"))


def _live_root(spark: SparkSession, base: str) -> tuple[str, str]:
    source = _source(base)
    return source, job_root(spark, "live_revenue", source)


def store_hourly_result(spark: SparkSession, root: str) -> DataFrame:
    windows = state.read_before(spark, root, "closed", None, HOURLY).unionByName(
        state.read_latest(spark, root, "open", None, HOURLY))
    return windows.select("store_id", "window_start",
                         (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                         "revenue", "messages")


def live_store_hourly_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per store and UTC hour of event time, late messages dropped."""
    source, root = _live_root(spark, base)
    run_live_revenue(spark, source, root)
    return store_hourly_result(spark, root)


def sliding_result(spark: SparkSession, root: str) -> DataFrame:
    hours = _totals(state.read_before(spark, root, "channel_hours", None, CHANNEL_HOURS), "channel", "hour")
    starts = F.sequence(F.col("hour") - F.expr(f"INTERVAL {SLIDING_HOURS - 1} HOURS"), F.col("hour"),
                        F.expr("INTERVAL 1 HOUR"))
    totals = _totals(hours.withColumn("window_start", F.explode(starts)), "channel", "window_start")
    return totals.select("channel", "window_start",
                         (F.col("window_start") + F.expr("INTERVAL 24 HOURS")).alias("window_end"),
                         "revenue", "messages")


def live_channel_sliding_revenue(spark: SparkSession, base: str) -> DataFrame:
    """24-hour revenue per channel, windows starting every hour."""
    source, root = _live_root(spark, base)
    run_live_revenue(spark, source, root)
    return sliding_result(spark, root)


def late_feed_rows(spark: SparkSession, base: str) -> DataFrame:
    """The messages dropped as late, with how many whole seconds late they were."""
    source, root = _live_root(spark, base)
    run_live_revenue(spark, source, root)
    return state.read_before(spark, root, "late", None, LATE)


# ------------------------------------------------------ customer totals

PAIRS = T.StructType([T.StructField("customer_id", T.LongType()),
                      T.StructField("order_id", T.LongType())])
TOTALS = T.StructType([T.StructField("customer_id", T.LongType()),
                       T.StructField("orders", T.LongType()),
                       T.StructField("revenue", REVENUE),
                       T.StructField("last_event_time", T.TimestampType())])


def customer_totals_step(root: str):
    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = _new_messages(batch, root, batch_id).persist()
        try:
            state.write_batch(fresh.select("message_id"), root, "seen", batch_id)
            adds = fresh.filter((F.col("action") == "add") & F.col("customer_id").isNotNull())
            known = state.keys_before(spark, root, "pairs", batch_id, PAIRS, "order_id", adds,
                                      ["customer_id", "order_id"])
            pairs = adds.select("customer_id", "order_id").distinct() \
                .join(known, ["customer_id", "order_id"], "left_anti")
            state.write_batch(pairs, root, "pairs", batch_id)
            # Orders first seen in this batch: the partition just written.
            counts = state.read_latest(spark, root, "pairs", batch_id + 1, PAIRS) \
                .groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
            spend = adds.groupBy("customer_id").agg(
                F.sum(_line_value()).cast(REVENUE).alias("revenue"),
                F.max("event_time").alias("last_event_time"))
            added = spend.join(counts, "customer_id", "left").fillna(0, ["orders"])
            state.write_batch(added.select(*TOTALS.fieldNames()), root, "added", batch_id)
        finally:
            fresh.unpersist()
    return step


def run_customer_totals(spark: SparkSession, source: str, root: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    state.run_available(feed_stream(spark, source, max_files_per_trigger), customer_totals_step(root),
                        os.path.join(root, "_checkpoint"))
    return state.read_before(spark, root, "added", None, TOTALS).groupBy("customer_id").agg(
        F.sum("orders").alias("orders"), F.sum("revenue").cast(REVENUE).alias("revenue"),
        F.max("last_event_time").alias("last_event_time"))


def live_customer_running_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per customer: distinct orders, revenue and last purchase time from add messages."""
    source = _source(base)
    return run_customer_totals(spark, source, job_root(spark, "customer_totals", source))


# ------------------------------------------------------ approximate daily customers

DAILY = T.StructType([T.StructField("event_date", T.DateType()),
                      T.StructField("customers_estimate", T.LongType())])


def run_daily_customers(spark: SparkSession, source: str, root: str, lg_k: int = 16,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming aggregation with a HyperLogLog sketch per day in the state store.

    Redeliveries need no removal: they repeat a customer already counted. A
    sketch with 2**lg_k buckets has a relative standard error of about
    1.04 / 2**(lg_k / 2) (0.4 % at the default) and is exact for small days.
    """
    stream = feed_stream(spark, source, max_files_per_trigger)
    clean = cleaning.clean_transactions(stream, dedupe=False)
    daily = clean.filter((F.col("action") == "add") & F.col("customer_id").isNotNull()) \
        .groupBy(utc_date("event_time").alias("event_date")) \
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).alias("customers_estimate"))
    def publish(batch: DataFrame, batch_id: int) -> None:
        state.write_batch(batch, root, "daily", batch_id)

    query = daily.writeStream.outputMode("complete").foreachBatch(publish) \
        .option("checkpointLocation", os.path.join(root, "_checkpoint")) \
        .trigger(availableNow=True).start()
    query.awaitTermination()
    return state.read_latest(spark, root, "daily", None, DAILY)


def approx_live_daily_customers(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct buying customers per UTC event date."""
    source = _source(base)
    return run_daily_customers(spark, source, job_root(spark, "daily_customers", source))


# ------------------------------------------------------ streaming merge

def ingest_step(root: str):
    def step(batch: DataFrame, batch_id: int) -> None:
        state.write_batch(cleaning.quarantine(batch), root, "quarantine", batch_id)
        fresh = _new_messages(batch, root, batch_id).persist()
        try:
            state.write_batch(fresh.select("message_id"), root, "seen", batch_id)
            state.write_batch(feed_merge.winning_messages(fresh), root, "winners", batch_id)
        finally:
            fresh.unpersist()
    return step


def run_stream_ingest(spark: SparkSession, base: str, source: str, root: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge on read: a micro-batch writes only its own winning message for each line.

    Reading picks the latest of them for each line and applies it to the order
    lines as they are now, so the work of a batch does not grow with the table.
    """
    state.run_available(feed_stream(spark, source, max_files_per_trigger), ingest_step(root),
                        os.path.join(root, "_checkpoint"))
    message = cleaning.clean_transactions(spark.createDataFrame([], schemas.POS_FEED)).schema
    winners = feed_merge.winning_messages(state.read_before(spark, root, "winners", None, message))
    lines = tables.order_lines(spark, base).dropDuplicates(["order_id", "line_no"])
    return feed_merge.apply_messages(lines, winners, tables.products(spark, base))


def pos_feed_stream_ingest(spark: SparkSession, base: str) -> DataFrame:
    """The feed merged into the order lines continuously; same result as the batch ingest."""
    source = _source(base)
    return run_stream_ingest(spark, base, source, job_root(spark, "stream_ingest", source))
