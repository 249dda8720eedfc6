"""Parsing and validation of raw point-of-sale feed rows.

Every text field is trimmed (an empty result is NULL) and parsed strictly:
integers are digits with an optional sign, prices allow '.' or ',' as the
decimal separator with at most two decimals, event times are
'yyyy-MM-dd HH:mm:ss' or ISO 8601 with 'T', optional fraction and 'Z', read
as UTC whatever the session time zone. Anything unreadable becomes NULL, and
a row missing a required field is rejected with the first missing field as
its reason. All of it is column expressions: one pass, no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.functions.calendar import col

PRICE = T.DecimalType(12, 2)

# Fields a feed row must carry after parsing, in the order reasons are reported.
REQUIRED = ("order_id", "line_no", "action", "product_id", "quantity", "unit_price", "event_time")

# Canonical spellings of actions and sales channels.
ACTIONS = ("add", "void")
CHANNELS = ("Online", "Store", "Market")

CLEAN_COLUMNS = ("message_id", "received_at", "event_time", "order_id", "line_no", "action",
                 "customer_id", "store_id", "product_id", "quantity", "unit_price", "channel",
                 "payment", "note")

_INTEGER = r"^[+-]?[0-9]+$"
_PRICE = r"^[+-]?[0-9]+([.,][0-9]{1,2})?$"
# A time is 'yyyy-MM-dd HH:mm:ss', or ISO 8601 'yyyy-MM-ddTHH:mm:ss' with an
# optional fraction and 'Z'. Once a value matches, its six numbers are read in order,
# the last one to whole microseconds.
_TIME = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
         r"( [0-9]{2}:[0-9]{2}:[0-5][0-9]|T[0-9]{2}:[0-9]{2}:[0-5][0-9](\.[0-9]+)?Z?)$")
_TIME_NUMBER = r"[0-9]+(\.[0-9]{1,6})?"
_SPACE = " \t\n\u000b\f\r"


def clean_text(c) -> Column:
    """Trim surrounding white space; an empty result is NULL."""
    t = F.btrim(col(c), F.lit(_SPACE))
    return F.when(t != "", t)


def parse_integer(c, dtype: str = "bigint") -> Column:
    """Digits with an optional sign; NULL otherwise or when out of range."""
    t = clean_text(c)
    return F.when(t.rlike(_INTEGER), t.try_cast(dtype))


def parse_price(c) -> Column:
    t = clean_text(c)
    return F.when(t.rlike(_PRICE), F.regexp_replace(t, ",", ".").try_cast(PRICE))


def parse_event_time(c) -> Column:
    """UTC instant from the two accepted layouts; NULL when unreadable."""
    t = clean_text(c)
    n = F.regexp_extract_all(t, F.lit(_TIME_NUMBER), 0)
    return F.when(t.rlike(_TIME), F.try_make_timestamp(
        n[0].cast("int"), n[1].cast("int"), n[2].cast("int"), n[3].cast("int"), n[4].cast("int"),
        n[5].cast("decimal(16,6)"), F.lit("UTC")))


def canonical(c, values) -> Column:
    """Case-insensitive match against ``values``, written in their canonical spelling."""
    t = F.lower(clean_text(c))
    expr = None
    for v in values:
        expr = F.when(t == v.lower(), F.lit(v)) if expr is None else expr.when(t == v.lower(), F.lit(v))
    return expr


def typed_columns() -> dict[str, Column]:
    """Expressions turning a raw feed row into typed fields, by output name."""
    return {
        "message_id": F.col("message_id"),
        "received_at": F.col("received_at"),
        "event_time": parse_event_time("event_time"),
        "order_id": parse_integer("order_ref"),
        "line_no": parse_integer("line_ref", "int"),
        "action": canonical("action", ACTIONS),
        "customer_id": parse_integer("customer_ref"),
        "store_id": parse_integer("store_ref"),
        "product_id": parse_integer("product_ref"),
        "quantity": parse_integer("qty", "int"),
        "unit_price": parse_price("unit_price"),
        "channel": canonical("channel", CHANNELS),
        "payment": clean_text("payment"),
        "note": clean_text("note"),
    }


def _first_missing(fields: dict[str, Column]) -> Column:
    reason = None
    for field in REQUIRED:
        missing = fields[field].isNull()
        reason = F.when(missing, F.lit(field)) if reason is None else reason.when(missing, F.lit(field))
    return reason


def reject_reason() -> Column:
    """The first required field that is missing after parsing, or NULL for a valid row."""
    return _first_missing(typed_columns())


def parse_feed(raw: DataFrame) -> DataFrame:
    """Typed feed rows (every row kept, unreadable values NULL) plus ``reject_reason``.

    The reason is computed from the typed columns in a second projection, so
    each field is parsed once per row rather than once for its value and
    again for the check.
    """
    typed = raw.select(*[expr.alias(name) for name, expr in typed_columns().items()])
    return typed.withColumn("reject_reason", _first_missing({f: F.col(f) for f in REQUIRED}))


def clean_transactions(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """Valid typed feed rows; with ``dedupe`` exact repeats of a cleaned row are kept once."""
    valid = parse_feed(raw).filter(F.col("reject_reason").isNull()).select(*CLEAN_COLUMNS)
    return valid.dropDuplicates() if dedupe else valid


def quarantine(raw: DataFrame) -> DataFrame:
    """Rejected raw rows, unchanged, with the reason (first missing required field)."""
    return raw.select("*", reject_reason().alias("reject_reason")) \
        .filter(F.col("reject_reason").isNotNull())
