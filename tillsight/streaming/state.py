"""Micro-batch state kept as per-batch Parquet partitions.

Each ``foreachBatch`` step writes what it learned into ``<root>/<table>/
batch_id=<n>`` (overwriting only its own partition) and reads earlier state
by filtering ``batch_id < n``. A batch that is replayed after a failure
therefore rewrites exactly its own output and sees exactly the state it saw
the first time: nothing is applied twice or lost across restarts. The
stream's own checkpoint (under ``<root>/_checkpoint``) records which batches
are done.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isFile())


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts.

    The source watches folders; a single file is given as a glob that
    matches only that file.
    """
    if is_file(spark, path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def batch_ids(spark: SparkSession, root: str, table: str) -> list[int]:
    """Committed batch partitions of a state table (those with a success marker)."""
    path = os.path.join(root, table)
    if not exists(spark, path):
        return []
    fs, jpath = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    out = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch_id="):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def write_batch(df: DataFrame, root: str, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(root, table, f"batch_id={batch_id}"))


def read_before(spark: SparkSession, root: str, table: str, batch_id: int | None,
                schema: T.StructType) -> DataFrame:
    """Union of the table's partitions with batch_id < ``batch_id`` (all if None)."""
    ids = [b for b in batch_ids(spark, root, table) if batch_id is None or b < batch_id]
    if not ids:
        return spark.createDataFrame([], schema)
    paths = [os.path.join(root, table, f"batch_id={b}") for b in ids]
    return spark.read.schema(schema).parquet(*paths)


def keys_before(spark: SparkSession, root: str, table: str, batch_id: int,
                schema: T.StructType, key: str, batch: DataFrame,
                columns: list[str] | None = None) -> DataFrame:
    """Earlier rows (``columns``, by default just ``key``) whose ``key`` could
    match a key of ``batch``.

    The history is filtered to the batch's key range (one small aggregate of
    the batch). The range reaches the Parquet scan, so files of earlier
    batches whose key statistics lie outside it are skipped unread: when keys
    grow over time, as message ids do, a batch reads recent state instead of
    the whole history. Keys outside the range cannot match, so the result of
    a join or anti join with the batch is unchanged.
    """
    seen = read_before(spark, root, table, batch_id, schema).select(*(columns or [key]))
    lo, hi = batch.agg(F.min(key), F.max(key)).first()
    if lo is None:
        return seen.filter(F.lit(False))
    return seen.filter(F.col(key).between(lo, hi))


def read_latest(spark: SparkSession, root: str, table: str, batch_id: int | None,
                schema: T.StructType) -> DataFrame:
    """The newest partition with batch_id < ``batch_id`` (a snapshot); no rows if there is none."""
    ids = [b for b in batch_ids(spark, root, table) if batch_id is None or b < batch_id]
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(os.path.join(root, table, f"batch_id={ids[-1]}"))


def run_available(stream: DataFrame, step, checkpoint: str, trigger_once: bool = True):
    """Run ``step(batch_df, batch_id)`` over everything available, then stop."""
    writer = stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
