"""Source divergence against a version on dictionaries of strings."""

from __future__ import annotations

import gc
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tillsight.llm import divergence
from tillsight.llm.common import read_table

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows):
    counts, with_term = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = Counter(TERM.findall((text or "").translate(LOWER)))
        counts[lang or "", source or ""].update(found)
        with_term[lang or ""].update(found.keys())
    out = []
    for lang, docs in with_term.items():
        kept = [term for term, n in docs.items() if n >= 3]
        groups = {source: words for (other, source), words in counts.items() if other == lang}
        groups[None] = sum(groups.values(), Counter())
        shares = {}
        for source, words in groups.items():
            total = sum(words[term] for term in kept) + len(kept)
            shares[source] = {term: 1 + 1_000_000_000 * (words[term] + 1) // total for term in kept}
        for source in groups.keys() - {None}:
            p = shares[source]
            far = {other: sum((p[t] - q[t]) ** 2 // q[t] for t in kept) for other, q in shares.items() if other not in (None, source)}
            every = shares[None]
            terms = {t: (p[t] - every[t]) ** 2 // every[t] for t in kept if groups[source][t] and p[t] > every[t]}
            for part, values, most in (("pair", far, None), ("term", terms, 200)):
                ranked = sorted(values.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:most]
                out += [(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)]
    return out


def check(docs, **options):
    expected = brute_force(docs.select("text", "lang", "source").collect())
    assert sorted(map(tuple, divergence.source_divergence(docs, **options).collect())) == sorted(expected)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_sample_documents(spark, request, folder):
    check(read_table(spark, request.getfixturevalue(folder), "documents"))


def test_terms_that_share_a_digest_are_counted_apart(spark, sf0001):
    check(read_table(spark, sf0001, "documents"), bits=7)


def test_odd_rows(spark):
    rows = [("The THE the", "en", "a"), ("the cat", "en", "b"), ("the cat Ä ä", "en", None), (None, "en", "empty"), ("x y", None, "a"),
            ("", None, None), ("x", "one", "a"), ("x x", "one", "a"), ("x\u0085x É1é", "one", "b"), ("x", "one", "b")] * 2
    many = [(f"tied{'x' * (k // 26)}{chr(97 + k % 26)} common", "ties", source) for k in range(300) for source in ("p", "p", "p", "q")]
    long = [("word " * 300_000, "long", s) for s in "abc"]
    docs = spark.createDataFrame(rows + many + long, "text string, lang string, source string")
    check(docs.selectExpr("*", "'x' digest", "1 n", "2 exact"))
    assert divergence.source_divergence(docs.where("false")).count() == 0


def test_shares_are_exact_for_large_counts():
    n = np.array([1, 7_999_999_999_999_999, 8_000_000_000_000_000, 123_456_789_012_345])
    total = 8_000_000_000_000_000
    assert divergence.share(n, total).tolist() == [1 + 10 ** 9 * int(k) // total for k in n]


def test_terms_are_freed_with_their_batch():
    class Documents:
        mapInArrow = staticmethod(lambda run, schema: run)

    run = divergence.term_counts(Documents, {("en", "a"): (0, 0)}, {0}, 64)
    batch = pa.RecordBatch.from_pylist([{"text": "one two two", "lang": "en", "source": "a"}])
    list(run([batch]))
    gc.collect()
    gc.disable()
    try:
        assert [sum(out.column("n").to_pylist()) for out in run([batch] * 5)] == [3] * 5
        assert gc.collect() == 0
    finally:
        gc.enable()


def test_batches_are_cut_by_bytes_of_text(monkeypatch):
    monkeypatch.setattr(divergence, "PIECE", 10)
    texts = ["", "abcd", "é" * 3, "x" * 35, "", "y", "z" * 9]
    batches = [pa.RecordBatch.from_pydict({"text": pa.array(rows, pa.string())}) for rows in (texts, [])]
    cut = [piece.column("text").to_pylist() for piece in divergence.pieces(batches)]
    assert sum(cut, []) == texts and len(cut) > 2
    assert all(sum(len(text.encode()) for text in piece[1:]) < 10 for piece in cut)
