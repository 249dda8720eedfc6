"""Sales before and after an event, for the store concerned and for its neighbours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.functions.numeric import ratio, total

DEC = T.DecimalType(38, 4)


def _sides(measure: str, prefix: str) -> list[Column]:
    """Sums of ``measure`` over the days before the event and over the others."""
    before = F.col("day") < F.col("event_date")
    return [F.coalesce(F.sum(F.when(side, F.col(measure))), F.lit(0)).cast(DEC).alias(f"{prefix}_{name}")
            for name, side in (("before", before), ("after", ~before))]


def before_and_after(daily: DataFrame, stores: DataFrame, events: dict[str, str]) -> DataFrame:
    """Revenue around each store's events, next to that of the other stores in its city.

    ``daily`` has one row per store and day with sales (store_id, day, revenue);
    ``events`` maps event names to date columns of ``stores``. Everything is read from
    daily totals, so work after the first aggregate follows stores and days, not
    sales. A city's neighbours are its total less the store's own sales.
    """
    event = F.explode(F.array(*[F.struct(F.lit(name).alias("event"), F.col(date).alias("event_date"))
                                for name, date in events.items()]))
    keys = ["store_id", "event"]
    happened = stores.select("store_id", "country", "city", event.alias("e")).select(
        "store_id", "country", "city", "e.*").filter("event_date is not null")
    own = happened.join(daily, "store_id").groupBy(*keys).agg(*_sides("revenue", "revenue"))
    by_city = daily.join(stores.filter("city is not null").select("store_id", "country", "city"), "store_id") \
        .groupBy("country", "city", "day").agg(F.sum("revenue").alias("revenue"))
    cities = happened.join(by_city, ["country", "city"]).groupBy(*keys).agg(*_sides("revenue", "city"))
    period = daily.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))

    zero = F.lit(0).cast(DEC)
    days = F.coalesce(F.datediff("last_day", "first_day") + 1, F.lit(0))
    before = F.coalesce(F.greatest(F.lit(0), F.least(days, F.datediff("event_date", "first_day"))), F.lit(0))
    joined = happened.join(own, keys, "left").join(cities, keys, "left").crossJoin(F.broadcast(period)).select(
        "*", before.cast("int").alias("days_before"), (days - before).cast("int").alias("days_after"))
    for side in ("before", "after"):
        joined = joined.withColumn(f"revenue_{side}", F.coalesce(f"revenue_{side}", zero)).withColumn(
            f"others_{side}", F.coalesce(F.col(f"city_{side}") - F.col(f"revenue_{side}"), zero))
    return joined.select(
        "store_id", "event", "event_date", "days_before", "days_after", "revenue_before", "revenue_after",
        *[ratio(f"{measure}_{side}", f"days_{side}").alias(f"{name}_{side}")
          for measure, name in (("revenue", "daily"), ("others", "neighbour_daily")) for side in ("before", "after")])


def daily_revenue(*sales: DataFrame) -> DataFrame:
    """One row per store and day from tables of (store_id, day, total_sales)."""
    parts = [part.groupBy("store_id", "day").agg(F.sum("total_sales").alias("total_sales")) for part in sales]
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    return every.groupBy("store_id", "day").agg(total("total_sales").alias("revenue"))
