"""Split a corpus into contiguous shards of nearly equal size in bytes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.common import read_table, running_totals


def balanced_shards(rows: DataFrame, shards: int, order: list[Column], size: Column) -> DataFrame:
    """``rows`` with their ``shard`` (0 to ``shards`` - 1) and ``slot`` in it (from 0, gapless).

    The running size over all rows, in the given order, is cut at equal targets.
    A row goes to the shard that its middle falls into, so each cut misses its
    target by half a row at most. Copies are ordinary rows: a large group of
    equal texts is divided like everything else. A row larger than a whole
    target can leave a neighbouring shard empty. A missing size counts as 0, no
    rows give no rows, and columns called ``shard`` or ``slot`` are replaced.
    """
    placed = running_totals(rows.drop("shard", "slot"), order, F.coalesce(size, F.lit(0))).withColumn(
        "shard", F.expr(f"least({shards} - 1, (2 * size_before + size) * {shards} div greatest(2 * size_total, 1))")
        .cast("int"))
    starts = placed.groupBy("shard").agg(F.min("row_index").alias("start"))
    return placed.join(F.broadcast(starts), "shard").select(
        "row.*", "shard", (F.col("row_index") - F.col("start")).alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of ``documents`` in document order, with a checksum to verify each copied text."""
    text = F.coalesce("text", F.lit(""))
    sized = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return balanced_shards(sized, 16, [F.col("doc_id")], F.col("size")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
