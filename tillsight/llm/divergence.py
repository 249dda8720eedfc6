"""Which words set a source apart from the rest of its language, and how far sources differ."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillsight.llm.common import Memo, read_table
from tillsight.session import materialize

#: Shares are whole numbers of billionths.
UNIT = 1_000_000_000
#: Documents of a language that must have a term.
LEAST_DOCS = 3
#: Terms reported for a source.
TOP = 200
#: Upper case A-Z to lower case, and all other ASCII characters that are not letters to a space.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))
#: Counts, of so many terms in all sources, that a task compares at once.
CELLS = 500_000
#: Bytes of text whose terms a task holds at once; the counts take about 30 times as much.
PIECE = 5_000_000


def digester(bits: int) -> Memo:
    """Maps a term to a number of ``bits`` bits."""
    return Memo(lambda term: (xxh3_64_intdigest(term) >> 64 - bits) - (1 << bits - 1))


def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in pieces of about ``PIECE`` bytes of text; a longer text stays whole."""
    for batch in batches:
        piece = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(), dtype=np.int64) // PIECE
        start = 0
        for end in np.flatnonzero(np.diff(piece, append=-1)) + 1:
            yield batch.slice(start, end - start)
            start = end


def term_names(docs: DataFrame, bits: int) -> DataFrame:
    """(digest, term, last): the smallest and the largest term of each digest."""
    layout = pa.schema([("digest", pa.int64()), ("term", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest_of = digester(bits)
        for batch in pieces(batches):
            terms: set[bytes] = set()
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                terms.update(text.translate(LETTERS).split())
            terms = {term for term in terms if term not in digest_of}  # the others were sent before
            yield pa.RecordBatch.from_arrays([pa.array([digest_of[term] for term in terms], pa.int64()),
                                              pa.array(terms, pa.binary()).cast(pa.string())], schema=layout)

    return docs.select("text").mapInArrow(run, "digest bigint, term string").groupBy("digest").agg(
        F.min("term").alias("term"), F.max("term").alias("last"))


def term_counts(docs: DataFrame, groups: dict[tuple[str, str], tuple[int, int]], shared: set[int], bits: int) -> DataFrame:
    """(lang, source, digest, exact, n, docs): occurrences of each term and documents with it, for each batch of rows.

    ``groups`` numbers the languages and their sources. ``exact`` is the term
    itself where its digest is ``shared`` with another, and empty elsewhere.
    """
    layout = pa.schema([("lang", pa.int32()), ("source", pa.int32()), ("digest", pa.int64()), ("n", pa.int64()),
                        ("docs", pa.int64())] + [("exact", pa.string())] * bool(shared))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest_of = digester(bits)
        numbers = np.array([*groups.values()], np.int32).reshape(-1, 2)
        order = {group: k for k, group in enumerate(groups)}
        for batch in pieces(batches):
            codes: defaultdict[bytes, int] = defaultdict(count().__next__)  # numbers the terms, and is freed with them
            found, sizes = [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                words = text.translate(LETTERS).split()
                once, n = np.unique(np.fromiter(map(codes.__getitem__, words), np.int64, len(words)), return_counts=True)
                found.append((once, n))
                sizes.append(len(once))
            of_row = [order[group] for group in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())]
            once, n = (np.concatenate(column) for column in zip(*found))
            key, at = np.unique(np.repeat(of_row, sizes) * (len(codes) + 1) + once, return_inverse=True)
            group, code = np.divmod(key, len(codes) + 1)
            digests = np.array([digest_of[term] for term in codes], np.int64)
            columns = [numbers[group, 0], numbers[group, 1], digests[code], np.bincount(at, n, len(key)).astype(np.int64),
                       np.bincount(at, minlength=len(key))]
            if shared:
                exact = [term if digest in shared else b"" for term, digest in zip(codes, digests.tolist())]
                columns.append(pa.array(exact, pa.binary()).cast(pa.string()).take(pa.array(code)))
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], schema=layout)

    counts = docs.mapInArrow(run, "lang int, source int, digest bigint, n bigint, docs bigint" + ", exact string" * bool(shared))
    return counts if shared else counts.withColumn("exact", F.lit(""))


def share(n: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """1 + floor(UNIT * n / total), exactly, for n up to ``total`` and ``total`` below 9e15."""
    out, rest = n // total, n % total
    for _ in range(3):  # a step for each three digits of UNIT, so that nothing exceeds 64 bits
        out, rest = out * 1000 + rest * 1000 // total, rest * 1000 % total
    return out + 1


def compared(vocabulary: DataFrame, sizes: list[tuple[int, list[int]]]) -> DataFrame:
    """How each source departs from its language in single terms, and from each other source in all terms of a task.

    ``vocabulary`` has (lang, digest, exact, n, sources, counts), the last two
    as arrays; ``sizes`` gives for each language the number of its terms and the
    words of its sources. Returns (lang, source, other, digest, exact, value):
    ``other`` is set for a pair of sources, ``digest`` for a term more frequent
    than in the language. Terms that cannot be among the ``TOP`` are left out.
    """
    layout = pa.schema([("lang", pa.int32()), ("source", pa.int32()), ("other", pa.int32()), ("digest", pa.int64()),
                        ("exact", pa.string()), ("value", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apart: dict[int, np.ndarray] = {}
        least: dict[tuple[int, int], int] = defaultdict(int)  # the TOP-th value of a source so far
        for batch in batches:
            for lang in pc.unique(batch.column("lang")).to_pylist():
                terms, words = sizes[lang]
                totals = np.array(words) + terms
                of_lang = batch.filter(pc.equal(batch.column("lang"), lang))
                step = -(-CELLS // len(words))
                sums = apart.setdefault(lang, np.zeros((len(words), len(words)), np.int64))
                for rows in (of_lang.slice(at, step) for at in range(0, of_lang.num_rows, step)):
                    counts = np.zeros((rows.num_rows, len(words)), np.int64)
                    counts[pc.list_parent_indices(rows.column("sources")).to_numpy(),
                           pc.list_flatten(rows.column("sources")).to_numpy()] = pc.list_flatten(rows.column("counts")).to_numpy()
                    own = share(counts + 1, totals)
                    every = share(rows.column("n").to_numpy() + 1, sum(words) + terms)
                    for source in range(len(words)):
                        gap = own - own[:, [source]]
                        sums[:, source] += (gap * gap // own[:, [source]]).sum(0)
                        more = own[:, source] - every
                        value = more * more // every
                        above = np.flatnonzero((counts[:, source] > 0) & (more > 0) & (value >= least[lang, source]))
                        if len(above) > TOP:
                            least[lang, source] = int(np.partition(value[above], -TOP)[-TOP])
                            above = above[value[above] >= least[lang, source]]
                        at = pa.array(above)
                        yield pa.RecordBatch.from_arrays([
                            pa.array(np.full(len(at), lang, np.int32)), pa.array(np.full(len(at), source, np.int32)),
                            pa.nulls(len(at), pa.int32()), rows.column("digest").take(at), rows.column("exact").take(at),
                            pa.array(value[above])], schema=layout)
        for lang, sums in apart.items():
            source, other = np.nonzero(~np.eye(len(sums), dtype=bool))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(source), lang, np.int32)), pa.array(source.astype(np.int32)), pa.array(other.astype(np.int32)),
                pa.nulls(len(source), pa.int64()), pa.nulls(len(source), pa.string()), pa.array(sums[source, other])], schema=layout)

    return vocabulary.mapInArrow(run, "lang int, source int, other int, digest bigint, exact string, value bigint")


def source_divergence(docs: DataFrame, bits: int = 64) -> DataFrame:
    """How the words of each source differ from its language and from the other sources: (lang, source, part, item, value, rank).

    Terms are runs of characters other than ASCII non-letters, with A-Z as a-z;
    a language keeps those in at least ``LEAST_DOCS`` of its documents. With
    smoothed shares p and q of a term, its divergence is (p - q)² / q. Part ``pair``
    ranks the other sources by the sum over all kept terms, part ``term`` the
    ``TOP`` terms that are more frequent in the source than in the language.
    A missing text, lang or source counts as empty. Repeated rows count each
    time, other columns are ignored, and no rows give no rows.

    Terms are counted by digests of ``bits`` bits. The smallest and the largest
    term of each digest show where two share one; these are counted by their
    text, and 64 bits leave hardly any. Otherwise a term's text is looked up only
    if it is reported. The sources pass through the driver, as the result has a
    row for each pair of them.
    """
    docs = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("text", "lang", "source")))
    sources: dict[str, list[str]] = {}
    for lang, source in docs.select("lang", "source").distinct().collect():
        sources.setdefault(lang, []).append(source)
    groups = {(lang, source): (k, j) for k, lang in enumerate(sources) for j, source in enumerate(sources[lang])}

    names = materialize(term_names(docs, bits))
    shared = {digest for digest, in names.where("term <> last").select("digest").collect()}
    vocabulary = materialize(
        term_counts(docs, groups, shared, bits)
        .groupBy("lang", "digest", "exact", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .groupBy("lang", "digest", "exact").agg(
            F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("found"))
        .where(f"docs >= {LEAST_DOCS}").select(
            "lang", "digest", "exact", "n", F.col("found.source").alias("sources"), F.col("found.n").alias("counts")))
    sizes = [(0, [0] * len(members)) for members in sources.values()]
    for lang, n in vocabulary.groupBy("lang").count().collect():
        sizes[lang] = (n, sizes[lang][1])
    words = vocabulary.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("found")).groupBy(
        "lang", "found.sources").agg(F.sum("found.counts"))
    for lang, source, n in words.collect():
        sizes[lang][1][source] = n

    found = materialize(compared(vocabulary, sizes))
    spark = docs.sparkSession
    named = spark.createDataFrame([(k, j, lang, name) for (lang, name), (k, j) in groups.items()],
                                  "lang int, source int, lang_name string, name string")
    other = named.select("lang", F.col("source").alias("other"), F.col("name").alias("item"))
    sums = found.where("other is not null").groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
    pairs = named.join(other, "lang").where("source <> other").join(sums, ["lang", "source", "other"], "left").select(
        "lang_name", "name", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    # Terms that tie with the last one come along until their texts decide.
    leading = found.where("other is null").withColumn("place", F.rank().over(
        Window.partitionBy("lang", "source").orderBy(F.desc("value")))).where(f"place <= {TOP}")
    terms = leading.join(names.select("digest", "term"), "digest").join(named, ["lang", "source"]).select(
        "lang_name", "name", F.lit("term").alias("part"),
        F.when(F.col("exact") == "", F.col("term")).otherwise(F.col("exact")).alias("item"), "value")
    order = Window.partitionBy("lang_name", "name", "part").orderBy(F.desc("value"), "item")
    return pairs.unionByName(terms).withColumn("rank", F.row_number().over(order)).where(
        f"part = 'pair' or rank <= {TOP}").select(F.col("lang_name").alias("lang"), F.col("name").alias("source"),
                                                 "part", "item", "value", "rank")


def document_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Telling terms and distances of the sources of ``documents``, within each language."""
    return source_divergence(read_table(spark, folder, "documents"))
