"""Rearranged documents against a version for one text, and the round trip back."""

from __future__ import annotations

import hashlib
import re

import pytest

from tillsight.llm import infilling
from tillsight.llm.common import read_table


def rearranged(doc_id, text):
    """(n, form, prefix_chars, middle_chars, output), written out for a single text."""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text or "")
    name = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(name[k:k + 8], 16) for k in range(0, 32, 8))
    low, high = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return len(units), "plain", None, None, text or ""
    if h4 % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def check(docs):
    expected = [(doc_id, *rearranged(doc_id, text), text or "") for doc_id, text in docs.select("doc_id", "text").collect()]
    found = infilling.fill_in_middle(docs)
    back = infilling.restored(found["output"], found["form"])
    got = [tuple(r) for r in found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output", back).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


ODD = ["", None, "a", "<P> in the text", "a<M>b", "<", "<<P", "ÄÖ ü€ 日本語 x\u0085y\x00z", "one two\n\nthree", "S>", "<P", "\\0 \\1 $1", "😀😀"]


def test_odd_texts(docs):
    check(docs(*((i, text) for i, text in enumerate(ODD * 20)), (None, "no id here"), (3, "again"), (3, "again")))


def test_long_and_many_short_texts(docs, monkeypatch):
    monkeypatch.setattr(infilling, "SLICE", 50)
    check(docs(*((i, "ab, é" * (i % 7)) for i in range(200)), (999, "long text, é. " * 20_000)))


def test_no_rows_and_clashing_names(docs):
    given = docs((1, "a b")).withColumnRenamed("kept", "form")
    assert infilling.fill_in_middle(given).columns == ["doc_id", "text", "n", "form", "prefix_chars", "middle_chars", "output"]
    assert infilling.fill_in_middle(given.where("false")).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_sample_documents(spark, request, folder):
    check(read_table(spark, request.getfixturevalue(folder), "documents"))
