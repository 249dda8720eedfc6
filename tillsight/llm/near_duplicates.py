"""Near-duplicate documents by MinHash with tensored bands, confirmed on full shingle sets."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType
from xxhash import xxh3_64_intdigest

from tillsight.llm.common import Memo, add_columns, components, join_counted, join_sorted, read_table, running_totals
from tillsight.session import materialize

#: Two collections of b band keys, each of ROWS minhashes, give b * b tables of keys of 2 * ROWS minhashes
#: for 2 * b * ROWS minhashes.
ROWS = 5
#: Probability, at most, that a pair exactly at the threshold shares no table.
MISSED = 0.001
#: Shingles, and documents, that one block of the comparison holds.
BLOCK_SHINGLES, BLOCK_DOCS = 400_000, 2_000
#: Later blocks whose copies of a group's opening block are made in one task.
PARTNERS = 32
_MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly, one to one."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[1]
    x = (x ^ (x >> np.uint64(27))) * _MIX[2]
    return x ^ (x >> np.uint64(31))


def shingle_hasher(width: int):
    """Maps a text to the sorted 64-bit hashes of its distinct runs of ``width`` words.

    Words are split at ASCII white space and compared without the case of A-Z.
    A text with fewer words is a single shingle; one without words has none.
    """
    word_hash = Memo(xxh3_64_intdigest, 800_000)

    def shingles(text: str | None) -> np.ndarray:
        words = (text or "").encode().lower().split()
        if not words:
            return np.empty(0, np.uint64)
        hashes = np.fromiter(map(word_hash.__getitem__, words), np.uint64, len(words))
        count = max(1, len(words) - width + 1)
        out = np.full(count, min(width, len(words)), np.uint64)
        for k in range(min(width, len(words))):
            out = mix(out * _MIX[0] + hashes[k:k + count])
        return np.unique(out)

    return shingles


def bands_for(percent: int) -> int:
    """The fewest bands of each collection that keep to ``MISSED``; a shared table needs a match in both collections."""
    alike = (percent / 100) ** ROWS
    return 1 if alike >= 1 else math.ceil(math.log(1 - math.sqrt(1 - MISSED)) / math.log1p(-alike))


def sketch(docs: DataFrame, width: int, bands: int, rows: int = ROWS) -> DataFrame:
    """(doc_id, n_shingles, digest, keys) of each text: set size, hash of the set, and band keys of both collections."""
    factors = np.random.default_rng(1).integers(0, 2 ** 63, 2 * bands * rows, np.uint64) * np.uint64(2) + np.uint64(1)

    def make():
        shingles = shingle_hasher(width)
        place = np.arange(1, rows + 1, dtype=np.uint64) * _MIX[0] | np.uint64(1)

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            sizes, digests, keys = [], [], []
            for text in batch.column("text"):
                found = shingles(text.as_py())
                sizes.append(len(found))
                digests.append(int(mix(found + _MIX[0]).sum(dtype=np.uint64).view(np.int64)))
                if len(found):
                    least = np.full(len(factors), np.iinfo(np.uint64).max)
                    for at in range(0, len(found), 1024):  # keeps the products small enough for the cache
                        np.minimum(least, (found[at:at + 1024, None] * factors).min(0), out=least)
                    keys.append(mix((mix(least).reshape(-1, rows) * place).sum(1, dtype=np.uint64)).view(np.int64))
                else:
                    keys.append(np.empty(0, np.int64))
            offsets = np.r_[0, np.cumsum([len(k) for k in keys])]
            return [pa.array(sizes, pa.int64()), pa.array(digests, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(keys)))]

        return compute

    return add_columns(docs.select("doc_id", "text"), [
        StructField("n_shingles", LongType()), StructField("digest", LongType()),
        StructField("keys", ArrayType(LongType()))], make).drop("text")


def candidates(sketches: DataFrame, bands: int) -> DataFrame:
    """Links (a, b) that join all documents sharing a table key, one for each document and key at most.

    A table key pairs a band of the first collection with one of the second. A
    band that no other document has cannot form a shared pair, so these are
    dropped first, before the pairs are formed.
    """
    single = materialize(
        sketches.select("doc_id", F.posexplode("keys").alias("band", "key")))
    shared = single.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1")
    halves = materialize(join_counted(single, shared, ["band", "key"]).groupBy("doc_id").agg(
        F.collect_list(F.struct("band", "key")).alias("found")))  # 2 * bands entries at most
    first = F.filter("found", lambda k: k["band"] < bands)
    second = F.filter("found", lambda k: k["band"] >= bands)
    tables = halves.select("doc_id", F.explode(F.flatten(F.transform(first, lambda a: F.transform(
        second, lambda b: F.xxhash64(a["band"], b["band"], a["key"], b["key"]))))).alias("table"))
    centers = tables.groupBy("table").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    return join_counted(tables, centers, ["table"]).where("doc_id <> b").select(
        F.col("doc_id").alias("a"), "b").distinct()


def blocked(groups: DataFrame, order: list[str]) -> DataFrame:
    """``groups`` with the number of a ``block`` of bounded work, cut in the given order."""
    weight = F.greatest(F.col("n_shingles") / BLOCK_SHINGLES, F.lit(1 / BLOCK_DOCS)) * 1_000_000
    return materialize(running_totals(groups, [F.col(name) for name in order], weight).select(
        "row.*", F.floor(F.col("size_before") / 1_000_000).alias("block")))


def confirmed(groups: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) within each group of (doc_id, name, n_shingles) whose full sets are similar enough.

    Documents are cut into blocks by group and set size. Each block is compared
    in itself and with the first block of its group, which joins a large group
    of copies with work in proportion to its size. Only what is still apart from
    the largest cluster of its group is then compared with the rest of the group,
    so no link between clusters is lost. A cluster is returned as links to its
    smallest ids, not as all pairs.
    """
    blocks = blocked(groups, ["name", "n_shingles", "doc_id"])
    opening = blocks.groupBy("name").agg(
        F.min("block").alias("opening"), F.max("block").alias("closing"), F.count("*").alias("n"))
    found = compared(blocks, opening, docs, width, percent, "first = second or first = opening")
    long = opening.where("closing - opening > 1").select("name", "n")
    if long.isEmpty():
        return found
    found = materialize(found)
    clusters = components(found).select(F.col("node").alias("doc_id"), "component")
    apart = materialize(
        join_counted(blocks.drop("block"), long, ["name"]).join(clusters, "doc_id", "left")
        .withColumn("component", F.coalesce("component", "doc_id")))
    largest = apart.groupBy("name", "component").agg(F.count("*").alias("n")).groupBy("name").agg(
        F.max_by("component", F.struct("n", "component")).alias("largest"), F.sum("n").alias("n"))
    ordered = blocked(
        join_counted(apart, largest, ["name"]).select("doc_id", "name", "n_shingles", (F.col("component") != F.col("largest")).alias("apart")),
        ["name", "apart", "n_shingles", "doc_id"])
    reaching = ordered.groupBy("name").agg(F.min(F.when(F.col("apart"), F.col("block"))).alias("opening"))
    return found.unionByName(compared(ordered, reaching, docs, width, percent, "second >= opening"))


def compared(blocks: DataFrame, opening: DataFrame, docs: DataFrame, width: int, percent: int,
             wanted: str) -> DataFrame:
    """Links (a, b) of the pairs of blocks (first, second) of a group that ``wanted`` selects.

    ``opening`` gives each group (name) the block that ``wanted`` may refer to.
    Blocks whose set sizes rule out every link are left out.
    """
    spans = blocks.groupBy("name", "block").agg(
        F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most")).join(
        opening.select("name", "opening"), "name")
    later = spans.select("name", F.col("block").alias("second"), F.col("least").alias("other_least"),
                         F.col("most").alias("other_most"))
    pairs = spans.withColumnRenamed("block", "first").join(later, "name").where(
        f"first <= second and ({wanted}) and 100 * most >= {percent} * other_least"
        f" and 100 * other_most >= {percent} * least")
    units = pairs.select("name", "first", "second", F.explode(F.array_distinct(F.array("first", "second"))).alias("block"),
                         F.expr(f"second div {PARTNERS}").alias("part"))
    parts = units.select("name", "block", "part").distinct()
    placed = (
        blocks.join(parts, ["name", "block"]).join(units, ["name", "block", "part"])
        .join(docs.select("doc_id", "text"), "doc_id")
        .select("first", "second", "block", "name", "doc_id", "text"))

    def compare(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = shingle_hasher(width)
        ids, names, sides, sets = [], [], [], []
        for batch in batches:
            ids += batch.column("doc_id").to_pylist()
            names += batch.column("name").to_pylist()
            sides += batch.column("block").to_pylist()
            sets += [shingles(text.as_py()) for text in batch.column("text")]
        by_name: dict[int, list[int]] = {}
        for k, name in enumerate(names):
            by_name.setdefault(name, []).append(k)
        across = key[0].as_py() != key[1].as_py()
        links = []
        for members in by_name.values():
            links += similar([sets[k] for k in members], [sides[k] for k in members] if across else None, percent,
                             [ids[k] for k in members])
        yield pa.RecordBatch.from_arrays(
            [pa.array([a for a, _ in links], pa.int64()), pa.array([b for _, b in links], pa.int64())], ["a", "b"])

    return placed.groupBy("first", "second").applyInArrow(
        compare, StructType([StructField("a", LongType()), StructField("b", LongType())]))


def similar(sets: list[np.ndarray], sides: list[int] | None, percent: int, ids: list[int]) -> list[tuple[int, int]]:
    """Links between ids that join exactly the clusters of similar sets; with ``sides``, only across sides."""
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    ends = np.cumsum(sizes)
    starts = ends - sizes
    side = np.array(sides) if sides is not None else None
    cluster = np.arange(len(sets))
    marked = np.zeros(codes.max() + 1, bool)
    for k in range(len(sets) - 1):
        own = codes[starts[k]:ends[k]]
        marked[own] = True
        common = np.add.reduceat(marked[codes[starts[k + 1]:]], starts[k + 1:] - starts[k + 1], dtype=np.int64)
        marked[own] = False
        near = 100 * common >= percent * (sizes[k] + sizes[k + 1:] - common)
        near &= cluster[k + 1:] != cluster[k]
        if side is not None:
            near &= side[k + 1:] != side[k]
        for j in np.flatnonzero(near) + k + 1:
            if cluster[j] != cluster[k]:
                cluster[cluster == cluster[j]] = cluster[k]
    least: dict[int, int] = {}
    for name, doc in zip(cluster.tolist(), ids):
        least[name] = min(doc, least.get(name, doc))
    return [(doc, least[name]) for name, doc in zip(cluster.tolist(), ids) if doc != least[name]]


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of (doc_id, text).

    Documents are linked if their sets of ``width``-word shingles overlap by at
    least ``percent`` of their union; a component is named by its smallest
    doc_id. Documents with equal sets are compared once. A missing text or one
    without words is linked with nothing. Repeated rows give repeated rows, a
    row without doc_id has no component_id, and no rows give no rows.
    """
    bands = bands_for(percent)
    sketches = materialize(sketch(docs, width, bands))
    classes = materialize(sketches.groupBy("n_shingles", "digest").agg(
        F.min(F.when(F.col("n_shingles") > 0, F.col("doc_id"))).alias("same"), F.count("*").alias("n")))
    distinct = join_sorted(sketches, classes.select(F.col("same").alias("doc_id")), ["doc_id"], "left_semi")
    groups = components(candidates(distinct, bands)).select(F.col("node").alias("doc_id"), F.col("component").alias("name"))
    sized = join_sorted(groups, distinct.select("doc_id", "n_shingles"), ["doc_id"])
    found = components(confirmed(sized, docs, width, percent))
    named = join_sorted(classes, found.select(F.col("node").alias("same"), "component"), ["same"], "left").select(
        "n_shingles", "digest", "n", F.coalesce("component", "same").alias("component"))
    return join_counted(sketches.drop("keys"), named, ["n_shingles", "digest"]).select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles; the smallest id of each is kept."""
    return near_duplicates(read_table(spark, folder, "documents"), width=3, percent=85).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))
