"""Near-duplicate embeddings: every pair of one label above a cosine, compared in tiles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.common import components, join_counted, read_table, running_totals
from tillsight.session import materialize

#: Vectors in a block; a tile compares two blocks.
BLOCK = 2_048
#: Vectors that the order of dimensions is learned from. It affects speed only, never a link.
SAMPLE = 5_000
#: Leading dimensions summed before pairs are ruled out, as shares of all.
STAGES = (0.125, 0.25, 0.5)
#: Pairs whose vectors are gathered at once.
PAIRS = 65_536


def principal_axes(vectors: np.ndarray) -> np.ndarray:
    """An orthogonal basis, as columns, in which leading coordinates of unit vectors hold most of their length."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.linalg.eigh(unit.T @ unit)[1][:, ::-1]


def linked_pairs(x: np.ndarray, y: np.ndarray, axes: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows (i, j) with a cosine of at least ``least`` between x[i] and y[j].

    In the principal basis the products of the leading dimensions are summed
    first. What the rest can add is at most the product of the two remaining
    lengths, so a pair whose bound stays below ``least`` is settled early.
    """
    norm_x, norm_y = np.linalg.norm(x, axis=1), np.linalg.norm(y, axis=1)
    u, v = x / norm_x[:, None] @ axes, y / norm_y[:, None] @ axes
    total = np.zeros((len(x), len(y)))
    done = 0
    for share in STAGES:
        upto = max(done, round(share * x.shape[1]))
        total += u[:, done:upto] @ v[:, done:upto].T
        done = upto
        rest = np.linalg.norm(u[:, done:], axis=1)[:, None] * np.linalg.norm(v[:, done:], axis=1)
        possible = total + rest >= least - 1e-9
        if possible.sum() * 32 <= possible.size:
            i, j = np.nonzero(possible)
            found = np.concatenate([np.zeros(0, bool), *(
                np.einsum("nd,nd->n", x[i[k:k + PAIRS]], y[j[k:k + PAIRS]])
                / (norm_x[i[k:k + PAIRS]] * norm_y[j[k:k + PAIRS]]) >= least for k in range(0, len(i), PAIRS))])
            return i[found], j[found]
    return np.nonzero((x @ y.T) / (norm_x[:, None] * norm_y) >= least)


def clusters(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """The smallest member of each row's component under links (i, j)."""
    name = np.arange(n)
    while True:
        least = np.minimum(name[i], name[j])
        new = name.copy()
        np.minimum.at(new, i, least)
        np.minimum.at(new, j, least)
        new = new[new]
        if (new == name).all():
            return name
        name = new


def embedding_duplicates(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """(vec_id, n_links, component_id) for every row of (vec_id, embedding, label).

    Two vectors of the same label and dimension are linked if their cosine, in
    double precision, is at least ``least``. ``n_links`` counts the other
    vectors linked directly; a component is named by its smallest vec_id. A
    vector without label, of length zero, missing, or with a missing or
    non-finite component is linked with nothing. Equal vectors are compared
    once and counted as often as they occur. No rows give no rows.
    """
    vectors = vectors.select("vec_id", "label", "embedding", F.coalesce(F.expr(
        "label is not null and embedding is not null and exists(embedding, x -> x <> 0)"
        " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"),
        F.lit(False)).alias("usable"))
    usable = vectors.where("usable")
    classes = materialize(
        usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("same"), F.count("*").alias("n"))
        .withColumn("size", F.size("embedding")))
    sampled = classes.sample(min(1.0, SAMPLE / max(1, classes.count())), seed=1).select("size", "embedding").limit(
        2 * SAMPLE).toPandas()
    axes = {int(size): principal_axes(np.stack(rows.to_numpy()).astype(np.float64))
            for size, rows in sampled.groupby("size")["embedding"]}

    def axes_of(size: int) -> np.ndarray:
        return axes[size] if size in axes else np.eye(size)

    # Unit vectors with a cosine of c differ by sqrt(2 - 2 c), and so by no more in their first coordinate.
    reach = float(np.sqrt(max(0.0, 2 - 2 * least))) + 1e-6
    leading = F.lit(0.0)
    for size, basis in axes.items():
        first = F.array(*(F.lit(float(a)) for a in basis[:, 0]))
        along = F.aggregate(F.zip_with("embedding", first, lambda x, a: x * a), F.lit(0.0), lambda s, x: s + x)
        length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
        leading = F.when(F.col("size") == size, along / length).otherwise(leading)
    placed = materialize(
        running_totals(classes.withColumn("leading", leading),
                       [F.col("label"), F.col("size"), F.col("leading"), F.col("same")], F.lit(1))
        .select("row.*", F.expr(f"row_index div {BLOCK}").alias("block")))
    spans = placed.groupBy("label", "size", "block").agg(F.min("leading").alias("low"), F.max("leading").alias("high"))
    later = spans.select("label", "size", F.col("block").alias("second"), F.col("low").alias("second_low"))
    pairs = spans.withColumnRenamed("block", "first").join(later, ["label", "size"]).where(
        f"first <= second and second_low - high <= {reach}")
    units = pairs.select("label", "size", "first", "second", F.explode(F.array_distinct(F.array("first", "second"))).alias("block"))
    tiles = placed.join(units, ["label", "size", "block"]).select(
        "label", "size", "first", "second", "block", "same", "n", "embedding")

    def compare(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, first, second = (k.as_py() for k in key[1:])
        table = pa.Table.from_batches(list(batches)).sort_by("same")
        ids, copies = table.column("same").to_numpy(), table.column("n").to_numpy()
        flat = table.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        rows = flat.astype(np.float64).reshape(-1, size)
        left = np.flatnonzero(table.column("block").to_numpy() == first)
        right = np.flatnonzero(table.column("block").to_numpy() == second)
        i, j = linked_pairs(rows[left], rows[right], axes_of(size), least)
        i, j = left[i], right[j]
        if first == second:
            i, j = i[i < j], j[i < j]
        links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        told = np.flatnonzero(links)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[told]), pa.array(ids[clusters(i, j, len(ids))[told]]), pa.array(links[told].astype(np.int64))],
            ["a", "b", "links"])

    found = materialize(tiles.groupBy("label", "size", "first", "second").applyInArrow(
        compare, "a bigint, b bigint, links bigint"))
    linked = (
        classes.select("label", "embedding", "same", "n", F.col("n").alias("copies"))
        .join(found.groupBy(F.col("a").alias("same")).agg(F.sum("links").alias("links")), "same", "left")
        .join(components(found).select(F.col("node").alias("same"), "component"), "same", "left"))
    found_links = join_counted(usable, linked, ["label", "embedding"]).select(
        "vec_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).cast("long").alias("n_links"),
        F.coalesce("component", "same").alias("component_id"))
    return found_links.unionByName(vectors.where("not usable").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))


def vector_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of nearly equal ``embeddings`` within each label; the smallest id of each is kept."""
    return embedding_duplicates(read_table(spark, folder, "embeddings")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))
