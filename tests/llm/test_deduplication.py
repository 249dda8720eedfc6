"""Near-duplicate texts and vectors against brute force."""

import random

import numpy as np
from pyspark.sql import functions as F

from tillsight.llm import embeddings, near_duplicates
from tillsight.llm.common import components, join_counted


def test_components_of_stars_and_chains(spark):
    links = [(9, k) for k in range(10, 30)] + [(k, k + 1) for k in range(100, 140)] + [(5, 5)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 9 for k in range(9, 30)}, **{k: 100 for k in range(100, 141)}}


def test_expected_size_of_components_does_not_grow_with_the_passes(spark):
    nodes = list(range(120))
    random.Random(4).shuffle(nodes)  # a chain in random order takes several passes
    found = components(spark.createDataFrame(list(zip(nodes, nodes[1:])), "a long, b long"))
    assert {tuple(r) for r in found.collect()} == {(k, 0) for k in nodes}
    assert found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().bit_length() < 500


def test_join_of_frequent_and_rare_keys(spark):
    keys = [1] * 300 + [2, 2, 3, None]
    rows = spark.createDataFrame(list(enumerate(keys)), "id long, key long")
    found = spark.createDataFrame([(1, "a", 300), (2, "b", 2), (4, "c", 1)], "key long, name string, n long")
    joined = {(r["id"], r["name"]) for r in join_counted(rows, found, ["key"]).select("id", "name").collect()}
    assert joined == {(i, "a") for i in range(300)} | {(300, "b"), (301, "b")}


def test_rows_of_a_frequent_key_stay_spread(spark):
    rows = spark.range(0, 8_000, numPartitions=8).withColumn("key", F.when(F.col("id") % 4 > 0, -1).otherwise(F.col("id")))
    found = rows.groupBy("key").agg(F.count("*").alias("n"), F.min("id").alias("least"))
    sizes = [r["count"] for r in join_counted(rows, found, ["key"]).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 8_000 and max(sizes) <= 2_000


def test_components_of_a_large_star_with_tails(spark):
    links = spark.range(1, 4_000).selectExpr("0L as a", "id as b").union(
        spark.range(1, 400).selectExpr("id as a", "id + 10000 as b")).union(
        spark.range(0, 300).selectExpr("50000L as a", "50001 + id as b"))
    found = components(links).groupBy("component").agg(F.count("*").alias("n"), F.countDistinct("node").alias("nodes"))
    assert {tuple(r) for r in found.collect()} == {(0, 4_399, 4_399), (50_000, 301, 301)}


def brute_force(rows, width, percent):
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    name = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                old, new = max(name[i], name[j]), min(name[i], name[j])
                name = {k: new if v == old else v for k, v in name.items()}
    return {i: (len(sets[i]), name[i]) for i in sets}


def test_near_duplicates_match_brute_force(docs, monkeypatch):
    draw = random.Random(1)
    word = lambda: "w%d" % draw.randrange(10 ** 6)
    rows = [(900, None), (901, ""), (902, " \n"), (903, "Two words"), (904, "two  WORDS"), (905, "É b c"), (906, "é b c")]
    for group in range(6):
        base = [word() for _ in range(120)]
        for _ in range(12):
            text = list(base)
            for _ in range(draw.randrange(8)):
                text[draw.randrange(len(text))] = word()
            rows.append((len(rows), " ".join(text)))
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 9)  # groups span blocks
    found = near_duplicates.near_duplicates(docs(*rows), width=3, percent=85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == brute_force(rows, 3, 85)
    assert near_duplicates.near_duplicates(docs()).count() == 0


def test_bands_find_pairs_at_the_threshold():
    for percent in (70, 80, 85, 95, 100):
        alike = (percent / 100) ** near_duplicates.ROWS
        found = 1 - (1 - alike) ** near_duplicates.bands_for(percent)  # in one of the two collections
        assert 1 - found ** 2 <= 0.001


def test_large_groups_keep_links_far_from_their_first_block(docs, monkeypatch):
    draw = random.Random(3)
    text = ["w%d" % draw.randrange(10 ** 6) for _ in range(150)]
    rows = []
    for step in range(60):  # neighbours are alike, the ends are not; now and then a step too far
        for _ in range(9 if step % 20 == 19 else 3):
            text[draw.randrange(len(text))] = "w%d" % draw.randrange(10 ** 6)
        rows.append(" ".join(text + ["more"] * (step % 3)))
    draw.shuffle(rows)
    rows = list(enumerate(rows))
    expected = brute_force(rows, 3, 85)
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 4)
    found = near_duplicates.near_duplicates(docs(*rows), width=3, percent=85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == expected
    assert 1 < len({name for _, name in expected.values()}) < 30


def test_embeddings_match_brute_force(spark, monkeypatch):
    draw = np.random.default_rng(2)
    centers = draw.normal(size=(8, 16))
    rows = []
    for i in range(160):
        vector = (centers[i % 8] + draw.normal(size=16) * 0.12).astype(np.float32).tolist()
        rows.append((i, rows[-1][1] if i % 9 == 8 else vector, i % 2 if i % 9 != 8 else rows[-1][2]))
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, rows[0][1], None)]
    monkeypatch.setattr(embeddings, "BLOCK", 17)
    found = embeddings.embedding_duplicates(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int"), 0.95).collect()
    unit = np.array([r[1] for r in rows], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    near = (unit @ unit.T >= 0.95) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    names = embeddings.clusters(*np.nonzero(near), len(rows))
    expected = {i: (int(near[i].sum()), int(names[i])) for i in range(len(rows))} | {r[0]: (0, r[0]) for r in odd}
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == expected
    assert near.sum() > 100
