"""Session helpers: a sensible local session and the shared folders jobs write to."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "tillsight.output.dir"


def build_session(master: str = "local[*]", app_name: str = "tillsight",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session tuned for analytics on columnar files.

    Adaptive execution re-plans joins and partition counts at run time, the
    session clock is UTC, and the web UI is off.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    When the setting is absent in local mode (a laptop or a test run) a fresh
    private folder is created and registered. On a cluster that is an error:
    executors could not read each other's files.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="tillsight-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def output_dir(spark: SparkSession) -> str:
    """Root folder for tables the jobs publish.

    ``tillsight.output.dir`` wins; otherwise a ``tillsight`` folder under the
    checkpoint folder is used, which on a cluster is shared storage.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return os.path.join(checkpoint_dir(spark).rstrip("/"), "tillsight-tables")


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and return it with its lineage cut.

    Iterative jobs (such as K-means) read the result many times; reading a
    reliable checkpoint avoids recomputing the upstream plan each time and
    survives the loss of executors.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df):
    """Write ``df`` to a new folder below the shared checkpoint folder and return it read from there.

    Spark takes the size of a checkpoint from the plan that made it, and the size of a
    join as the product of its sides. In a loop that joins its own results, that number
    soon has millions of digits and fills the driver. Files are taken at their true size.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/stored-{uuid.uuid4()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
