"""Building blocks that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillsight.session import materialize, stored

#: ASCII white space.
SPACE_CLASS = r"[\x20\x09-\x0D]"
#: A key is frequent if more than one in this many rows hold it, and more than FEW rows.
FREQUENT, FEW = 1_000, 100
#: Tasks that share the nodes of one component while it is renamed.
SHARES = 32


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


class Memo(dict):
    """A cache of ``compute(key)`` for short keys that holds about ``limit`` of them.

    Once half full, it sets its keys aside; those asked for again come back, and
    the rest are dropped the next time. So frequent keys stay.
    """

    def __init__(self, compute: Callable, limit: int = 400_000):
        super().__init__()
        self.compute, self.limit = compute, limit
        self.aside: dict = {}

    def __missing__(self, key):
        value = self.aside.get(key)
        if value is None:
            value = self.compute(key)
        if len(key) <= 64:
            if len(self) >= self.limit // 2:
                self.aside = dict(self)
                self.clear()
            self[key] = value
        return value


def add_columns(rows: DataFrame, fields: list[StructField],
                make: Callable[[], Callable[[pa.RecordBatch], list[pa.Array]]]) -> DataFrame:
    """``rows`` with columns that Python computes batch by batch.

    ``make`` runs once in each task and returns the function that turns a batch
    into one array for each of ``fields``. All other columns pass through as
    they are; columns of ``rows`` named like a new field are replaced.
    """
    names = {field.name for field in fields}
    kept = [i for i, field in enumerate(rows.schema.fields) if field.name not in names]
    schema = StructType([rows.schema.fields[i] for i in kept] + fields)
    labels = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch.column(i) for i in kept] + compute(batch), labels)

    return rows.mapInArrow(run, schema)


def running_totals(rows: DataFrame, order: list[Column], size: Column) -> DataFrame:
    """Number all rows in ``order`` and sum ``size`` over the rows before each.

    Returns (row, size, row_index, size_before, size_total), where ``row`` is a
    struct of the given columns. Rows are cut into ranges of the order; each range is
    summed on its own, and only one total per range is gathered to shift them.
    Rows that tie in ``order`` follow each other in any sequence.
    """
    keys = [f"k{i}" for i in range(len(order))]
    ranged = materialize(
        rows.select(F.struct("*").alias("row"), size.cast("long").alias("size"),
                    *(key.alias(name) for key, name in zip(order, keys)))
        .repartitionByRange(*keys)
        .withColumn("range", F.spark_partition_id()))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    ranges = (
        ranged.groupBy("range").agg(F.count("*").alias("n"), F.sum("size").alias("total"))
        .select("range",
                F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("rows_before_range"),
                F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("size_before_range"),
                F.sum("total").over(everything).alias("size_total")))
    before = Window.partitionBy("range").orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumn("n", F.count("*").over(before))
        .withColumn("s", F.coalesce(F.sum("size").over(before), F.lit(0)))
        .join(F.broadcast(ranges), "range")  # one row for each shuffle partition
        .select("row", "size", (F.col("rows_before_range") + F.col("n")).alias("row_index"),
                (F.col("size_before_range") + F.col("s")).alias("size_before"), "size_total"))


def join_sorted(rows: DataFrame, other: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """The join of two tables that grow with the corpus, by sorting both.

    Left to itself, Spark sends a side that is small enough for a broadcast through
    the driver. A job of many such joins would hold many of them there at once.
    """
    return rows.join(other.hint("merge"), keys, how)


def join_counted(rows: DataFrame, found: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join of ``rows`` with ``found``, which has one row for each key and in ``n`` how many rows hold it.

    A key held by more than one in ``FREQUENT`` rows would overload the task it is
    shuffled to. There are fewer than ``FREQUENT`` such keys, so they are broadcast.
    """
    found = materialize(found)
    return join_split(rows, found, keys, frequent_from(found))


def frequent_from(found: DataFrame) -> float | None:
    """The number of rows above which a key of ``found`` is frequent; None if no key is."""
    most, total = found.agg(F.max("n"), F.sum("n")).first()
    least = max((total or 0) / FREQUENT, FEW)
    return least if (most or 0) > least else None


def join_split(rows: DataFrame, found: DataFrame, keys: list[str], least: float | None) -> DataFrame:
    """The join of ``join_counted`` for a stored ``found`` whose keys are frequent from ``least`` on."""
    if least is None:
        return join_sorted(rows, found.drop("n"), keys)
    frequent = F.broadcast(found.where(F.col("n") > least).drop("n"))
    return rows.join(frequent, keys).unionByName(
        join_sorted(rows.join(frequent.select(keys), keys, "left_anti"), found.where(F.col("n") <= least).drop("n"), keys))


def components(links: DataFrame) -> DataFrame:
    """Connected components of the undirected graph with edges (a, b).

    Returns (node, component) for every node that has an edge to another node;
    a component is named by its smallest node. Each pass merges every node into
    a neighbour, until no edge is left: in turns into the smallest one, which
    settles stars at once, and into the first in a pseudo-random order drawn
    anew, which shrinks chains of any order by a constant factor. Nodes with many
    edges, and components with many nodes, do not gather their rows in one task.
    """
    edges = stored(
        links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    named = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("name", F.col("node"))
    step = 0
    while not edges.isEmpty():
        rank = (lambda node: F.xxhash64(F.lit(step), node)) if step % 2 else F.col
        both = edges.select(F.explode(F.array(
            F.struct(F.col("a").alias("name"), F.col("b").alias("other")),
            F.struct(F.col("b").alias("name"), F.col("a").alias("other")))).alias("edge")).select("edge.*")
        first = stored(
            both.groupBy("name").agg(F.min(F.struct(rank("other").alias("rank"), "other")).alias("best"),
                                     F.count("*").alias("n"))
            .select("name", F.when(rank("name") <= F.col("best.rank"), F.col("name"))
                    .otherwise(F.col("best.other")).alias("new"), "n"))
        # Every node starts with a name of its own; later a name may have many nodes, which are dealt to SHARES tasks.
        share = F.pmod(F.hash("node"), F.lit(SHARES if step else 1))
        renamed = first.where("name <> new").select(
            "name", "new", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1 if step else 0))).alias("share"))
        named = stored(join_sorted(named.withColumn("share", share), renamed, ["name", "share"], "left").select(
            "node", F.coalesce("new", "name").alias("name")))
        least = frequent_from(first)
        merged = join_split(edges, first.select(F.col("name").alias("a"), F.col("new").alias("x"), "n"), ["a"], least)
        edges = stored(
            join_split(merged, first.select(F.col("name").alias("b"), F.col("new").alias("y"), "n"), ["b"], least)
            .where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
        step += 1
    smallest = named.groupBy("name").agg(F.min("node").alias("component"), F.count("*").alias("n"))
    return join_counted(named, smallest, ["name"]).select("node", "component")
