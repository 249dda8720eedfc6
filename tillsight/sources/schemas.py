"""Declared schemas of the retail tables.

Money is exact decimal, instants are UTC timestamps, and every column is
nullable: the feeds make no promises the readers could lean on.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
PRICE = T.DecimalType(12, 2)
RATE = T.DecimalType(3, 2)
TOTAL = T.DecimalType(38, 4)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SEASON_LINES = _schema(
    ("transaction_id", T.LongType()),
    ("date", T.DateType()),
    ("time", T.StringType()),
    ("customer_age_range", T.StringType()),
    ("gender", T.StringType()),
    ("country", T.StringType()),
    ("city", T.StringType()),
    ("purchase_type", T.StringType()),
    ("payment_method", T.StringType()),
    ("product_category", T.StringType()),
    ("product_name", T.StringType()),
    ("quantity", T.IntegerType()),
    ("unit_price", PRICE),
    ("total_sales", MONEY),
    ("cost", MONEY),
    ("profit", MONEY),
)

ORDER_LINES = _schema(
    ("order_id", T.LongType()),
    ("line_no", T.IntegerType()),
    ("order_ts", T.TimestampType()),
    ("customer_id", T.LongType()),
    ("store_id", T.LongType()),
    ("product_id", T.LongType()),
    ("purchase_type", T.StringType()),
    ("payment_method", T.StringType()),
    ("quantity", T.IntegerType()),
    ("unit_price", PRICE),
    ("gross_sales", MONEY),
    ("discount_rate", RATE),
    ("discount_amount", MONEY),
    ("total_sales", MONEY),
    ("cost", MONEY),
    ("profit", MONEY),
    ("is_promo", T.BooleanType()),
    ("promo_code", T.StringType()),
)

SHOPPERS = _schema(
    ("customer_id", T.LongType()),
    ("gender", T.StringType()),
    ("birth_date", T.DateType()),
    ("income", PRICE),
    ("occupation", T.StringType()),
    ("customer_segment", T.StringType()),
    ("home_city", T.StringType()),
    ("signup_date", T.DateType()),
)

STORES = _schema(
    ("store_id", T.LongType()),
    ("store_name", T.StringType()),
    ("country", T.StringType()),
    ("city", T.StringType()),
    ("store_type", T.StringType()),
    ("opened_on", T.DateType()),
    ("closed_on", T.DateType()),
)

PRODUCTS = _schema(
    ("product_id", T.LongType()),
    ("product_name", T.StringType()),
    ("product_category", T.StringType()),
    ("list_price", PRICE),
    ("unit_cost", PRICE),
    ("launched_on", T.DateType()),
)

MARKET_INDICATORS = (
    "leased_sqft", "available_sqft", "asking_rent", "occupancy_rate",
    "employment", "unemployment_rate", "job_growth_pct",
)

MARKET_RECORDS = _schema(
    ("record_id", T.LongType()),
    ("city", T.StringType()),
    ("state", T.StringType()),
    ("industry", T.StringType()),
    ("year", T.IntegerType()),
    ("quarter", T.IntegerType()),
    *[(name, T.DoubleType()) for name in MARKET_INDICATORS],
)

POS_FEED = _schema(
    ("message_id", T.LongType()),
    ("received_at", T.TimestampType()),
    ("event_time", T.StringType()),
    ("order_ref", T.StringType()),
    ("line_ref", T.StringType()),
    ("action", T.StringType()),
    ("customer_ref", T.StringType()),
    ("store_ref", T.StringType()),
    ("product_ref", T.StringType()),
    ("qty", T.StringType()),
    ("unit_price", T.StringType()),
    ("channel", T.StringType()),
    ("payment", T.StringType()),
    ("note", T.StringType()),
)

PAST_RECEIPTS = _schema(
    ("receipt_id", T.LongType()),
    ("store_id", T.LongType()),
    ("sold_at", T.TimestampType()),
    ("total_sales", MONEY),
)

TABLES = {
    "season_lines": SEASON_LINES,
    "order_lines": ORDER_LINES,
    "shoppers": SHOPPERS,
    "stores": STORES,
    "products": PRODUCTS,
    "market_records": MARKET_RECORDS,
    "pos_feed": POS_FEED,
    "past_receipts": PAST_RECEIPTS,
}
