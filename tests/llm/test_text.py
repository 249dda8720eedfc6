"""Statistics, rules, page text, language, packing, sharding, selection, mixing and archive records."""

import gzip
import itertools
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillsight.llm import html_text, language, mixing, packing, quality_rules, resampling, sharding, warc

PROSE = "The quick brown fox jumps over the lazy dog while seven tired sailors watch from a distant grey shore."


def test_statistics_match_brute_force(docs):
    draw = random.Random(3)
    rows = [(0, None), (1, ""), (2, "a b c d e a b c d e"), (3, "a\n\na\n b \v|#\n"), (4, "x " * 30)]
    rows += [(k, "".join(draw.choice(["a ", "b ", "c\n", "é ", "%% "]) for _ in range(60))) for k in range(5, 25)]
    for row in quality_rules.judge(docs(*rows)).collect():
        text = row["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        covered = {k + j for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_rules_keep_prose_and_drop_noise(docs):
    # Noise made up for the test.
    noise = ["WIN!! NOW!! " * 2 + " ".join(f"W{k}!!" for k in range(20)), " | ".join(f"cell{k}" for k in range(30)), "short"]
    found = quality_rules.judge(docs((0, PROSE), *enumerate(noise, 1))).select("doc_id", "kept").collect()
    assert dict(found) == {0: True, 1: False, 2: False, 3: False}
    assert quality_rules.judge(docs()).count() == 0


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<p>a &amp; b<br> c", "a & b c"),
    ("<body><nav><a>Home</a></nav><div class='cookie-notice'>We use cookies</div><article><h1>Title</h1>"
     f"<p>{PROSE}<p>Yes.</article><section id=comments><p>{PROSE} Nice!</section><footer>me</footer>",
     f"Title\n{PROSE}\nYes."),
])
def test_main_text(html, text):
    assert html_text.main_text(html) == text


@pytest.mark.parametrize("wrapper", ["layout-with-sidebar", "no-sidebar", "page comments-open"])
@pytest.mark.parametrize("inner", ["article", "main", "div"])
def test_marked_wrapper_of_the_article(wrapper, inner):
    page = (f"<body><div>Home</div><div class='{wrapper}'><{inner}><h1>Title</h1><p>{PROSE}</p></{inner}>"
            f"<div class=comments><article class=comment><p>{PROSE} Nice!</article></div></div><div>Imprint</div>")
    text = html_text.main_text(page)
    assert f"Title\n{PROSE}" in text and "Nice" not in text


@pytest.mark.parametrize("page", [
    f"<div><h1>Title</h1><div>{PROSE * 20}</div><div>last paragraph</div></div>",
    f"<main><h1>Title</h1><article>{PROSE * 20}</article><div>last paragraph</div></main>",
])
def test_text_beside_the_longest_region_stays(page):
    assert html_text.main_text(page) == f"Title\n{PROSE * 20}\nlast paragraph"


@pytest.mark.parametrize("page, text", [
    (f"<body><form><div class=menu>Home</div><article><h1>Title</h1><p>{PROSE}</article></form>", f"Title\n{PROSE}"),
    (f"<body><form id=page><p>{PROSE}</p><p>{PROSE}</p></form>", f"{PROSE}\n{PROSE}"),
    (f"<body><nav><a href=/>Home</a><article><p>{PROSE}</article>", PROSE),  # a menu that is never closed
    (f"<article><p>{PROSE}</p><section id=related-work><p>{PROSE}</section><p class=share-price>Up.</article>", f"{PROSE}\n{PROSE}\nUp."),
    (f"<article><p>{PROSE}</p><div class=relatedPosts><p>{PROSE} More!</div><div class='ad-slot'>Buy!</div></article>", PROSE),
    (f"<article><p>{PROSE}</p><ul class=share-this><li><a>Mail</a><li><a>Post</a></ul></article>", PROSE),
    ("<nav><a>Home</a></nav><form>Search our site <input></form><footer>Imprint</footer>", ""),
])
def test_what_belongs_to_the_article(page, text):
    assert html_text.main_text(page) == text


@pytest.mark.parametrize("opening", ["<div>", "<div>line ", "<div class=ad>", "<b>x</i>", "<form>"])
def test_unclosed_elements_take_linear_work(opening):
    def peak(n):
        tracemalloc.start()
        html_text.main_text(opening * n + f"<p>{PROSE}")
        size = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return size

    assert peak(20_000) < 20 * peak(2_000) and peak(20_000) < 40_000_000


def test_pages_as_a_table(spark):
    pages = spark.createDataFrame(
        [(1, f"<article>{PROSE}</article>", "x"), (1, f"<article>{PROSE}</article>", "x"), (2, None, None), (None, "", "y"),
         (3, f"<article>{'long text ' * 100_000}</article>", "z")], "page_id long, html string, text string")
    found = html_text.extract_text(pages)
    assert found.columns == ["page_id", "html", "text"]
    assert sorted((r["page_id"] or 0, len(r["text"])) for r in found.collect()) == [
        (0, 0), (1, len(PROSE)), (1, len(PROSE)), (2, 0), (3, 999_999)]
    assert html_text.extract_text(pages.where("false")).count() == 0


def test_language_field_sums_over_all_paths(monkeypatch):
    monkeypatch.setattr(language, "BLOCK", 3)
    draw = np.random.default_rng(4)
    scores, changes, first = draw.normal(size=(7, 3)), draw.normal(size=(3, 3)), draw.normal(size=3)
    starts = np.array([k in (0, 4) for k in range(7)])
    shares, pairs = np.zeros((7, 3)), np.zeros((3, 3))
    for path in itertools.product(range(3), repeat=7):
        weight = np.exp(sum(scores[t, y] + (first[y] if starts[t] else changes[path[t - 1], y]) for t, y in enumerate(path)))
        for t, y in enumerate(path):
            shares[t, y] += weight
            if not starts[t]:
                pairs[path[t - 1], y] += weight
    total = shares[0].sum()
    found, expected = language.forward_backward(scores, starts, changes, first, changes=True)
    assert np.allclose(found, shares / total) and np.allclose(expected, pairs / total)


def test_language_of_held_out_documents(spark, sf001):
    found = language.document_languages(spark, sf001).where("held_out").join(
        spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_language_of_odd_texts(docs):
    model = language.fit([("en", PROSE), ("de", "Der schnelle braune Fuchs springt über den faulen Hund am grauen Ufer.")])
    found = language.predict(docs((0, None), (1, "12 !"), (2, "über den Hund"), (3, "½ ² Ⅷ"), (4, "½über² Ⅷ")), model).collect()
    assert [r["lang_pred"] for r in found] == ["und", "und", "de", "und", "de"]
    assert language.predict(docs((0, PROSE)), None).first()["lang_pred"] == "und"


def test_packing_round_trip(docs):
    tokenizer = Tokenizer.from_file(packing.tokenizer_path())
    texts = [None, "", PROSE * 130, "It's Ünïted. ΑΣ, J̌ x<|endoftext|>y.", "TARİHİ. İ, İa!"] + [PROSE * k for k in range(1, 40)]
    found = packing.pack_documents(docs(*enumerate(texts)), packing.tokenizer_path()).collect()
    by_sequence = {}
    for row in found:
        ids = np.array(tokenizer.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids + [0], "<u4")
        piece = ids[row["start"]:row["start"] + row["length"]]
        assert row["ids_crc32"] == zlib.crc32(piece.tobytes()) and len(piece) == row["length"]
        by_sequence.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for places in by_sequence.values():
        assert [a for a, _ in sorted(places)] == [0, *np.cumsum([n for _, n in sorted(places)])[:-1]]
        assert sum(n for _, n in places) <= 2048
    assert packing.pack_documents(docs(), packing.tokenizer_path()).count() == 0


def test_local_search_empties_bins():
    lengths = np.array([6, 4, 6, 4, 5, 5])
    bins = packing.empty_bins(lengths, np.array([0, 1, 2, 3, 0 + 4, 5]), 10)
    assert len(set(bins)) == 3 and np.bincount(bins, lengths).max() <= 10


def test_shards_are_contiguous_and_even(docs):
    rows = docs(*((k, "x" * (k % 50)) for k in range(1000)))
    found = sharding.balanced_shards(rows, 4, [F.col("doc_id")], F.octet_length("text") + 1).orderBy("doc_id").collect()
    shards = [r["shard"] for r in found]
    assert shards == sorted(shards)
    sizes = [sum(len(r["text"]) + 1 for r in found if r["shard"] == k) for k in range(4)]
    assert max(sizes) - min(sizes) <= 100
    for k in range(4):
        assert [r["slot"] for r in found if r["shard"] == k] == list(range(shards.count(k)))


def test_resampling_prefers_the_target(docs, spark):
    # Two made-up vocabularies.
    draw = random.Random(5)
    rows = [(k, " ".join(("good%d" if k % 2 else "bad%d") % draw.randrange(50) for _ in range(80))) for k in range(200)]
    found = resampling.resample(docs(*rows), spark.range(1, 100, 2).toDF("doc_id"), share=0.5).collect()
    assert sum(r["kept"] for r in found) == 100 and all(r["doc_id"] % 2 for r in found if r["kept"])


def test_mixing_meets_targets(docs, spark):
    # Made-up domains that share some words.
    draw = random.Random(6)
    rows = [(k, " ".join(draw.choice(["a%d", "b%d"][k % 4 == 0:][:1] + ["c%d"]) % draw.randrange(30) for _ in range(60)))
            for k in range(400)]
    labels = spark.createDataFrame([(k, "b" if k % 4 == 0 else "a") for k in range(0, 400, 2)], "doc_id long, domain string")
    found = mixing.mixed(docs(*rows), labels, {"a": 0.5, "b": 0.5})
    share = found.select(F.sum(F.col("n_words") * F.col("rate") * F.col("posteriors.b")) / F.sum("n_words")).first()[0]
    assert abs(share - 0.5) < 1e-5 and found.where("rate < 0").count() == 0
    assert mixing.draw(found.withColumn("rate", F.lit(2.0))).count() == 800


def test_mixing_knows_every_telling_token(docs, spark):
    # Made-up noise: each document has one of 80 signs of it, written in a way that no other document has.
    sign = lambda k: "zz" + chr(97 + k % 80 // 10) + chr(97 + k % 10)
    rows = [(k, f"{PROSE} {k}{sign(k).upper() if k % 3 else sign(k)}{k}") for k in range(800)]
    rows += [(k, f"{PROSE} {k}") for k in range(800, 1600)]
    labels = spark.createDataFrame([(k, "noise" if k < 800 else "plain") for k in range(1600)], "doc_id long, domain string")
    found = mixing.mixed(docs(*rows), labels, {"plain": 0.5, "noise": 0.5})
    assert found.where((F.col("posteriors.noise") > 0.9) != (F.col("doc_id") < 800)).count() == 0


def test_archive_records_refer_to_their_response():
    payload = f"<article><p>{PROSE}</article>".encode()
    http = b"HTTP/1.1 200 OK\r\nServer: made-up\r\n\r\n" + payload
    response = warc.serialize([("WARC-Type", "response"), ("WARC-Record-ID", "<urn:uuid:1>"),
                               ("WARC-Target-URI", "http://example.org/")], http)
    rows = warc.derive(response)
    for row in rows:
        version, fields = warc.parse_headers(warc.split_head(row["record"])[0])
        block = warc.split_head(row["record"])[1][:int(warc.field(fields, "Content-Length"))]
        assert version == "WARC/1.1" and warc.field(fields, "WARC-Refers-To") == "<urn:uuid:1>"
        assert warc.field(fields, "WARC-Block-Digest") == warc.sha1(block)
    assert rows[1]["text"] == PROSE and rows[0]["concurrent_to"] == rows[1]["record_id"]
    assert b"http-header-server: made-up" in rows[0]["record"] and warc.sha1(payload).encode() in rows[0]["record"]
    assert warc.derive(None) == warc.derive(b"damaged") == []


def chunked(data: bytes) -> bytes:
    return b"".join(b"%x\r\n%s\r\n" % (len(data[k:k + 40]), data[k:k + 40]) for k in range(0, len(data), 40)) + b"0\r\n\r\n"


PAGE = f"<article><p>{PROSE}</article>".encode()


@pytest.mark.parametrize("headers, payload, text", [
    ("Content-Encoding: gzip", gzip.compress(PAGE), PROSE),
    ("Content-Encoding: deflate", zlib.compress(PAGE), PROSE),
    ("Content-Encoding: gzip", PAGE, PROSE),  # stored unpacked under the old header
    ("Transfer-Encoding: chunked", chunked(PAGE), PROSE),
    ("Transfer-Encoding: chunked\r\nContent-Encoding: gzip", chunked(gzip.compress(PAGE)), PROSE),
    ("Transfer-Encoding: chunked", PAGE, PROSE),
    ("Content-Encoding: br", b"\x1b\x03", None),
    ("Content-Type: image/png", b"\x89PNG", None), ("Content-Type: application/json", b"{}", None),
    ("Content-Type: text/plain; charset=latin-1", "a <b> é".encode("latin-1"), "a <b> é"),
])
def test_archive_records_of_packed_and_other_responses(headers, payload, text):
    response = warc.serialize([("WARC-Type", "response"), ("WARC-Record-ID", "<urn:uuid:1>")],
                              f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + payload)
    rows = warc.derive(response)
    assert [row["text"] for row in rows] == ([None] if text is None else [None, text])
    assert rows[0]["concurrent_to"] == (None if text is None else rows[1]["record_id"])


def test_archive_records_as_a_table(spark):
    response = warc.serialize([("WARC-Type", "response"), ("WARC-Record-ID", "<urn:uuid:1>")], b"HTTP/1.1 200 OK\r\n\r\n" + PAGE)
    records = spark.createDataFrame([(bytearray(response), "x"), (bytearray(response), "x"), (None, "y"), (bytearray(b""), "z")],
                                    "record binary, text string")
    assert sorted(str(r["text"]) for r in warc.derivatives(records).collect()) == ["None", "None", PROSE, PROSE]
    assert warc.derivatives(records.where("false")).count() == 0


def test_domains_of_held_out_documents(spark, sf01):
    """A classifier fitted on half of the labels finds most noise and toxic texts of the other half, and few others."""
    labels = mixing.label_domains(spark.read.parquet(f"{sf01}/labels.parquet")).withColumn("half", F.xxhash64("doc_id") % 2 == 0)
    docs = spark.read.parquet(f"{sf01}/documents.parquet").join(labels.where("not half").select("doc_id"), "doc_id", "left_semi")
    known = spark.read.parquet(f"{sf01}/documents.parquet").join(labels.where("half").select("doc_id"), "doc_id", "left_semi")
    found = mixing.scored(docs.unionByName(known), labels.where("half"), ["plain", "noise", "toxic"]).join(
        labels.where("not half"), "doc_id").select("domain", *(F.get("posteriors", F.lit(k)).alias(f"p{k}") for k in range(3)))
    shares = {r["domain"]: r for r in found.groupBy("domain").agg(
        *(F.avg((F.col(f"p{k}") > 0.5).cast("int")).alias(f"s{k}") for k in range(3)), F.countDistinct("p0").alias("values")).collect()}
    assert shares["noise"]["s1"] > 0.85 and shares["toxic"]["s2"] > 0.8 and shares["plain"]["s0"] > 0.98
    assert shares["plain"]["values"] > 100
