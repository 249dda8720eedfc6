"""The digest index and exact duplicates against plain dictionaries."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from tillsight.llm import exact_duplicates as exact
from tillsight.llm.common import read_table


def digest(text) -> bytes:
    return hashlib.sha256(str(text).encode()).digest()


def check(spark, docs):
    groups: dict[bytes, list] = {}
    rows = docs.select("doc_id", "text").collect()
    for doc_id, text in rows:
        groups.setdefault((text or "").encode().lower(), []).append(doc_id)
    expected = []
    for doc_id, text in rows:
        ids = groups[(text or "").encode().lower()]
        expected.append((doc_id, max((i for i in ids if i is not None), default=None), len(ids),
                         hashlib.sha256((text or "").encode().lower()).digest()))
    got = [(r["doc_id"], r["keep_id"], r["group_size"], bytes(r["digest"])) for r in exact.exact_duplicates(docs).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_filter_follows_additions_and_removals():
    found, live = exact.DigestFilter(), {}
    draw = random.Random(1)
    for step in range(20_000):
        key = draw.randrange(4_000)
        if draw.random() < 0.3:
            found.discard(digest(key))
            live.pop(key, None)
        else:
            found.add(digest(key), step, 1)
            live[key] = (step, live.get(key, (0, 0))[1] + 1)
    for key in range(4_000):
        place = found.find(digest(key))
        assert (place >= 0) == (key in live)
        if key in live:
            entry = found.entries[place]
            assert (found.newest[entry], found.copies[entry]) == live[key]
    again = exact.DigestFilter(*found.state())
    assert all((again.find(digest(key)) >= 0) == (key in live) for key in range(4_000))


def test_equal_marks_are_told_apart_by_the_digest():
    first = bytes(32)
    others = [bytes(8) + bytes([k]) * 24 for k in range(1, 8)]  # made up: same mark and bucket, other digest
    found = exact.DigestFilter()
    for k, key in enumerate([first, *others]):
        found.add(key, k, 1)
    assert [found.newest[found.entries[found.find(key)]] for key in (first, *others)] == list(range(8))
    found.discard(first)
    assert found.find(first) == -1 and all(found.find(key) >= 0 for key in others)


def test_odd_rows(spark, docs):
    long = "Ä b " * 200_000
    check(spark, docs((5, "Same Text"), (9, "same text"), (7, "same text "), (1, None), (2, ""), (3, "ÄB"), (4, "äb"), (4, "äb"),
                      (None, "SAME TEXT"), (None, "alone"), (6, long), (8, long.upper().replace("Ä", "Ä"))))


def test_no_rows(spark, docs):
    assert exact.exact_duplicates(docs((1, "a")).where("false")).count() == 0


def test_sample_documents(spark, sf001):
    check(spark, read_table(spark, sf001, "documents"))


def test_index_over_several_loads(spark, docs, monkeypatch):
    monkeypatch.setattr(exact, "PART", 10)  # so that the second load deals the digests to more parts
    first = exact.with_digest(docs(*((i, f"text {i % 40}") for i in range(80))))
    second = exact.with_digest(docs(*((i, f"text {i % 100}") for i in range(100, 300))))
    gone = exact.with_digest(docs((0, "text 3"), (0, "text 999")))
    index = exact.updated(exact.updated(None, first), second, gone)
    assert index.count() > 8
    got = {bytes(r["digest"]): (r["newest"], r["copies"]) for r in exact.stored(index).collect()}
    name = {k: hashlib.sha256(f"text {k}".encode()).digest() for k in range(100)}
    assert got == {name[k]: (200 + k, 2 + 2 * (k < 40 and k != 3)) for k in range(100)}
    index = exact.updated(index, first.where(F.lit(False)), gone)  # into the same parts
    assert exact.stored(index).count() == 99
