"""From raw documents to packed training sequences, one written table for each stage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import language, mixing, near_duplicates, packing, quality_rules
from tillsight.llm.common import join_sorted, read_table
from tillsight.session import checkpoint_dir, materialize


#: Shares of all words after mixing; the quality rules have removed the noise before.
TARGETS = {"plain": 0.95, "toxic": 0.05}


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language: without letters, or with words of which no language explains most.

    If no document names its language, none is known to compare with, and only those without letters are dropped.
    """
    model = language.train(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = language.predict(docs, model)
    return judged.where(f"lang_pred <> '{language.UNKNOWN}' and score >= 0.5").select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return quality_rules.judge(docs).where("kept").select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates (five words, 80 %).

    Rows are told apart by a number of their own, so one row of a group stays even if ids repeat or are missing.
    """
    numbered = materialize(docs.withColumn("_row", F.monotonically_increasing_id()))
    groups = near_duplicates.near_duplicates(numbered.select(F.col("_row").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("_row"), "component_id")
    kept = join_sorted(numbered.select("_row", "doc_id"), groups, ["_row"]).groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("first")).select("first._row")
    return join_sorted(numbered, kept, ["_row"], "left_semi").select(docs.columns)


def to_target_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Use each document as often as the target shares of the domains ask for; some come twice, some never."""
    domains = mixing.label_domains(read_table(spark, sf_dir, "labels"))
    return mixing.draw(mixing.mixed(docs, domains, TARGETS)).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every piece of every document in a training sequence."""
    return packing.pack_documents(docs, packing.tokenizer_path())


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", without_near_duplicates),
    ("mixing", to_target_mix),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read by the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
