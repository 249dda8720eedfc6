"""Stages of the corpus pipeline on documents without a language or an id of their own."""

import corpus_pipeline

PROSE = "The quick brown fox jumps over the lazy dog while seven tired sailors watch from a distant grey shore."


def test_documents_without_any_language_stay(spark):
    docs = spark.createDataFrame([(1, PROSE, None), (2, "12 !", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, "").collect()] == [1]


def test_one_row_of_each_group_stays(spark):
    other = " ".join(f"word{k}" for k in range(30))
    rows = [(7, PROSE), (7, PROSE), (None, PROSE), (None, other), (None, other), (7, "another text under an id in use"), (9, PROSE)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = corpus_pipeline.without_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, found), key=str) == sorted([rows[0], rows[3], rows[5]], key=str)


def test_near_duplicates_are_dropped_without_a_broadcast(spark, docs):
    texts = [" ".join(f"w{k}x{i // 2}" for k in range(40)) for i in range(20)]
    found = corpus_pipeline.without_near_duplicates(spark, docs(*enumerate(texts)), "")
    assert sorted(r["doc_id"] for r in found.collect()) == list(range(0, 20, 2))
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()
