"""Select documents that read like a target corpus, by importance resampling of hashed n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField
from xxhash import xxh3_64_intdigest

from tillsight.llm.common import Memo, add_columns, read_table, running_totals
from tillsight.session import materialize

#: Buckets that words and pairs of words are hashed to.
BUCKETS = 10_000
#: Labelled documents at most that the target model is fitted on.
TARGET_DOCS = 20_000
#: Share of all documents that is selected.
SHARE = 0.85
_PAIR = np.uint64(0x9E3779B97F4A7C15)


def bucket_finder():
    """Maps a text to the buckets of its words and pairs of neighbouring words."""
    word_hash = Memo(xxh3_64_intdigest, 800_000)

    def buckets(text: str | None) -> np.ndarray:
        words = (text or "").lower().split()
        hashes = np.fromiter(map(word_hash.__getitem__, words), np.uint64, len(words))
        pairs = hashes[:-1] * _PAIR + hashes[1:]
        return (np.concatenate([hashes, pairs ^ (pairs >> np.uint64(32))]) % np.uint64(BUCKETS)).astype(np.int64)

    return buckets


def bucket_counts(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """N-grams in each bucket over all rows of (text, is_target), and over the target rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = bucket_finder()
        totals = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for text, target in zip(batch.column("text"), batch.column("is_target").to_pylist()):
                found = np.bincount(buckets(text.as_py()), minlength=BUCKETS)
                totals[0] += found
                if target:
                    totals[1] += found
        used = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(t[used]) for t in totals)], ["bucket", "n", "m"])

    sums = docs.select("text", "is_target").mapInArrow(count, "bucket bigint, n bigint, m bigint").groupBy(
        "bucket").agg(F.sum("n").alias("n"), F.sum("m").alias("m")).toPandas()  # BUCKETS rows at most
    raw, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    raw[sums["bucket"]], target[sums["bucket"]] = sums["n"], sums["m"]
    return raw, target


def log_weights(docs: DataFrame, raw: np.ndarray, target: np.ndarray) -> DataFrame:
    """``docs`` with ``log_weight``: how much likelier the target model makes the whole text than the raw one."""
    ratio = np.log((target + 1) / (target.sum() + BUCKETS)) - np.log((raw + 1) / (raw.sum() + BUCKETS))

    def make():
        buckets = bucket_finder()
        return lambda batch: [pa.array([float(ratio[buckets(text.as_py())].sum()) for text in batch.column("text")],
                                       pa.float64())]

    return add_columns(docs, [StructField("log_weight", DoubleType())], make)


def resample(docs: DataFrame, target_ids: DataFrame, share: float = SHARE, seed: int = 1) -> DataFrame:
    """(doc_id, log_weight, priority, kept) for every row of (doc_id, text).

    Two models of hashed n-grams, of all documents and of those in
    ``target_ids``, give each document an importance weight. Adding Gumbel noise
    to its logarithm and taking the highest ``share`` of all rows draws them
    without replacement with odds in proportion to their weights. The noise
    depends on ``doc_id`` and ``seed`` alone, so a rerun draws the same rows.
    A missing or empty text has weight 1. Ties fall in any order, without
    target rows the draw is uniform but for text lengths, no rows give no rows.
    """
    chosen = target_ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(TARGET_DOCS)
    marked = docs.select("doc_id", "text").join(
        F.broadcast(chosen.withColumn("is_target", F.lit(True))), "doc_id", "left")
    raw, target = bucket_counts(marked)
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    weighed = materialize(
        log_weights(docs.select("doc_id", "text"), raw, target).drop("text")
        .withColumn("priority", F.col("log_weight") - F.log(-F.log(uniform))))
    wanted = round(share * weighed.count())
    return running_totals(weighed, [-F.col("priority"), F.col("doc_id")], F.lit(1)).select(
        "row.*", (F.col("row_index") < wanted).alias("kept"))


def document_selection(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that read most like those labelled as good and harmless."""
    good = read_table(spark, folder, "labels").where("quality = 1 and toxic = 0")
    return resample(read_table(spark, folder, "documents"), good)
