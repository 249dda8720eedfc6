"""Readers for the retail tables.

Each table is one Parquet dataset ``<base>/<name>.parquet``. Readers check the
stored schema against the declared one (names and types) and fail loudly on a
mismatch, then hand back a lazy DataFrame so Catalyst can prune columns and
push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.sources import schemas


class SchemaMismatch(ValueError):
    """The stored table does not carry the declared columns and types."""


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def check_schema(df: DataFrame, declared: T.StructType, name: str = "table") -> DataFrame:
    """Fail unless every declared column exists with the declared type.

    Extra columns are allowed and passed through; nullability is ignored.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df


def read_table(spark: SparkSession, base: str, name: str, check: bool = True) -> DataFrame:
    """Read one retail table, checked against its declared schema."""
    df = spark.read.parquet(table_path(base, name))
    declared = schemas.TABLES.get(name)
    if check and declared is not None:
        check_schema(df, declared, name)
        df = df.select(*[F.col(f.name) for f in declared.fields])
    return df


def scan_sales(spark: SparkSession, source: str) -> DataFrame:
    """The seasonal sales extract: a table name in the catalog or a Parquet path."""
    if source.endswith(".parquet") or os.sep in source or "://" in source:
        df = spark.read.parquet(source)
    else:
        df = spark.table(source)
    check_schema(df, schemas.SEASON_LINES, "season_lines")
    return df.select(*[F.col(f.name) for f in schemas.SEASON_LINES.fields])


def season_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "season_lines")


def order_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "order_lines")


def distinct_order_lines(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """Each (order_id, line_no) once.

    The export repeats some lines as exact copies, so keeping any one row per
    key is exact. Only the requested columns travel through the shuffle.
    """
    df = order_lines(spark, base)
    if columns:
        keep = list(dict.fromkeys(["order_id", "line_no", *columns]))
        df = df.select(*keep)
    return df.dropDuplicates(["order_id", "line_no"])


def shoppers(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "shoppers")


def stores(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "stores")


def products(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "products")


def market_records(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "market_records")


def pos_feed(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "pos_feed")


def past_receipts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "past_receipts")
