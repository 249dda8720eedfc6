"""Rule-based document quality: text statistics and a cost-ordered cascade of rules."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.common import SPACE_CLASS, read_table
from tillsight.session import materialize

#: Words in a window that counts as repeated when it comes twice in a text.
WINDOW = 5
#: Characters that mark up text rather than spell it.
SYMBOLS = "[#*$%&|<>]"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Rows on which the rules are timed before the cascade is put in order.
SAMPLE_ROWS = 2_000


def occurrences(text: Column, pattern: str) -> Column:
    """How often ``pattern`` matches in ``text``."""
    return F.size(F.split(text, pattern)) - 1


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of ``WINDOW`` words found twice or more, the first included.

    Windows are compared by a 64-bit hash. Most texts repeat nothing: counting
    distinct hashes settles them, and only the others are sorted.
    """
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW)
    hashes = F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW))))

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = F.transform(F.array(placed), lambda s: F.transform(
            F.filter(F.transform(s, lambda w, k: F.struct(
                w["i"].alias("i"),
                (w["h"].eqNullSafe(F.get(s, k - 1)["h"]) | w["h"].eqNullSafe(F.get(s, k + 1)["h"])).alias("twice"))),
                lambda w: w["twice"]),
            lambda w: w["i"]))[0]
        return F.aggregate(
            F.sort_array(twice), F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
            lambda seen, i: F.struct(i.alias("last"), (seen["n"] + F.least(F.lit(WINDOW), i - seen["last"])).alias("n")),
            lambda seen: seen["n"])

    counted = F.transform(F.array(hashes), lambda windows: F.when(
        F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(covered(windows)))[0]
    return F.when(F.size(words) <= WINDOW, 0).otherwise(counted)


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of the whole ``text``.

    A missing text counts as empty and gives zeros. Columns of these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.drop(*STATISTICS).withColumns({
        "_words": F.array_remove(F.split(text, f"{SPACE_CLASS}+"), ""), "_lines": lines})
    found = dict(zip(STATISTICS, (
        F.size("_words"), F.length(F.array_join("_words", "")), occurrences(text, SYMBOLS),
        F.size("_lines") - F.size(F.array_distinct("_lines")), repeated_words(F.col("_words")))))
    # As the output of a generator, the statistics are computed once, however often later filters use them.
    return split.select("*", F.inline(F.array(F.struct(
        *(value.cast("long").alias(name) for name, value in found.items()))))).drop("_words", "_lines")


def base_failed() -> Column:
    """Too short to judge, or mostly repetition."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def rules() -> dict[str, Column]:
    """Conditions over a text and its statistics that reject a document."""
    text = F.coalesce("text", F.lit(""))
    return {
        "symbols": 10 * F.col("n_symbols") > F.col("n_words"),
        "odd word length": (F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 15 * F.col("n_words")),
        "repeated lines": 2 * F.col("n_dup_lines") > occurrences(text, "\n") + 1,
        "shouting": 2 * occurrences(text, r"\p{Lu}") > F.col("word_chars"),
        "exclamations": 5 * occurrences(text, "!") > F.col("n_words"),
    }


def order_rules(sample: DataFrame, found: dict[str, Column]) -> dict[str, Column]:
    """``found`` with the rules that reject most rows per second first, as measured on ``sample``."""
    sample = materialize(sample)
    gains = {}
    for name, rejects in found.items():
        runs = []
        for _ in range(2):  # the first run also compiles the rule
            start = time.perf_counter()
            rejected = sample.agg(F.coalesce(F.sum(rejects.cast("int")), F.lit(0))).first()[0]
            runs.append(time.perf_counter() - start)
        gains[name] = rejected / min(runs)
    return dict(sorted(found.items(), key=lambda rule: -gains[rule[0]]))


def judge(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``docs`` with text statistics, ``base_failed``, ``rejected_by`` and ``kept``.

    Rules run as one short-circuit cascade: a document that an earlier rule
    rejects never reaches the later ones. A sample of about ``sample_rows`` rows
    sets their order, which decides the speed and, where several rules match,
    which one ``rejected_by`` names; it never changes ``kept``. A missing or
    empty text has too few words and is not kept; an empty table gives no rows.
    """
    measured = text_statistics(docs).withColumn("base_failed", base_failed())
    share = min(1.0, sample_rows / max(1, docs.count()))
    cascade = order_rules(text_statistics(docs.sample(share, seed=1)), rules())
    verdict = F.when(F.col("base_failed"), "base")
    for name, rejects in cascade.items():
        verdict = verdict.when(rejects, name)
    return measured.withColumn("rejected_by", verdict).withColumn("kept", F.col("rejected_by").isNull())


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict for every document, to see what a quality filter would remove."""
    return judge(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
