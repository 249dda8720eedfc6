"""Mix a corpus so that its domains reach target shares, with domains known only in probability."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.common import SPACE_CLASS, read_table
from tillsight.session import materialize

#: Labelled documents at most that the classifier is fitted on.
LABELLED_DOCS = 4_000
#: Documents of a domain that must have a feature to make it telling, and standard deviations above what chance gives.
LEAST_DOCS, SURE = 5, 3.0
#: How many times more frequent than elsewhere it must be there.
LIFT = 3.0
#: Shares of all words that the domains are to have.
TARGETS = {"plain": 0.88, "noise": 0.06, "toxic": 0.06}
#: Share of all words by which a target may be missed.
TOLERANCE = 1e-6


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed only once for each row."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def features(text: Column) -> Column:
    """What a text has: its runs of letters, in lower case, its runs of other characters, and how varied they are in tenths."""
    tokens = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\p{L}+|[^\p{L}\s]+"), F.lit(0))
    return bind(tokens, lambda every: bind(F.array_distinct(every), lambda once: F.array_append(once, F.concat(
        F.lit("variety "), F.floor(10 * F.size(once) / F.greatest(F.size(every), F.lit(1))).cast("string")))))


@dataclass
class Classifier:
    """Naive Bayes over telling features: what each adds to the logarithm of each domain's odds.

    ``weights`` has a row for each domain but the first, which the others are
    compared with: what a text without any has, then one for each feature.
    """

    telling: list[str]
    weights: np.ndarray
    prior: np.ndarray

    def sums(self, found: Column) -> Column:
        """An array with the sum of the weights for each domain but the first."""
        telling = F.split(F.lit("\n".join(self.telling)), "\n")

        def total(at: Column, row: np.ndarray) -> Column:
            weights = F.split(F.lit(" ".join(f"{x:.4g}" for x in row)), " ").cast("array<double>")
            return F.aggregate(at, F.lit(float(row[0])), lambda so_far, k: so_far + F.get(weights, k))

        places = F.transform(F.array_intersect(found, telling), lambda token: F.array_position(telling, token).cast("int"))
        return bind(places, lambda at: F.array(*(total(at, row) for row in self.weights)))

    def posteriors(self, sums: Column) -> Column:
        """An array with the probability of each domain."""
        prior = F.array(*(F.lit(float(x)) for x in np.log(self.prior)))
        odds = F.zip_with(F.concat(F.array(F.lit(0.0)), sums), prior, lambda x, y: x + y)
        shares = bind(odds, lambda x: F.transform(x, lambda y: F.exp(y - F.array_max(x))))
        return bind(shares, lambda x: F.transform(x, lambda y: y / F.aggregate(x, F.lit(0.0), lambda a, z: a + z)))


def classify(labelled: DataFrame, domains: list[str]) -> Classifier:
    """Fit the classifier: count in how many documents of (features, domain) each feature turns up.

    A feature is telling if a domain has it far more often than chance would
    give. The many others would only drown the few that are.
    """
    labelled = materialize(labelled)
    sizes = dict(labelled.groupBy("domain").count().collect())
    n = np.array([sizes.get(domain, 0) for domain in domains], float)
    counts = labelled.select("domain", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.count("*").alias("n"), *(F.count_if(F.col("domain") == domain).alias(f"n{k}") for k, domain in enumerate(domains)))
    above = F.lit(False)
    for k, share in enumerate(n / max(1.0, n.sum())):
        inside, chance = F.col(f"n{k}"), F.col("n") * float(share)
        above |= (inside >= LEAST_DOCS) & (inside - chance > SURE * F.sqrt(chance * float(1 - share))) & (
            inside * float(1 - share) > LIFT * (F.col("n") - inside) * float(share))
    rows = counts.where(above).orderBy("feature").collect()  # some of what LABELLED_DOCS documents have
    found = np.array([row[2:] for row in rows], float).reshape(-1, len(domains)).T
    shares = (found + 0.1) / (n[:, None] + 0.2)
    odds, without = np.log(shares / (1 - shares)), np.log(1 - shares).sum(1)  # what is missing tells something too
    weights = np.column_stack([without[1:] - without[0], odds[1:] - odds[0]])
    weights[n[1:] == 0] = 0  # nothing is known of a domain without labelled documents
    return Classifier([row["feature"] for row in rows], weights if n[0] else 0 * weights, (n + 1) / (n + 1).sum())


def rate(posteriors: Column, steps: list[list[float]]) -> Column:
    """The rate of a document after the given gradient steps, each clipped at 0; 1 before the first."""
    if not steps:
        return F.lit(1.0)
    moves = F.array(*(F.array(*map(F.lit, step)) for step in steps))
    return F.aggregate(moves, F.lit(1.0), lambda r, step: F.greatest(F.lit(0.0), r + F.aggregate(
        F.zip_with(posteriors, step, lambda p, s: p * s), F.lit(0.0), lambda a, x: a + x)))


def fit_rates(docs: DataFrame, targets: list[float]) -> list[list[float]]:
    """Gradient steps that bring the expected words of each domain to its target share.

    ``docs`` has (n_words, posteriors). Projected gradient descent on the
    squared miss, scaled by how the domains overlap among the documents still in
    use, changes the rates no more than the targets need. Each step is one distributed sum; all
    that is kept of it is one number for each domain. It ends when every target
    is met within ``TOLERANCE``, or, where none can meet them all, at the least miss.
    """
    k = range(len(targets))
    p = [F.get("posteriors", F.lit(i)) for i in k]
    wanted = np.array(targets) / sum(targets)
    steps: list[list[float]] = []
    last = np.inf
    while True:
        used = F.col("n_words") * (F.col("rate") > 0).cast("int")
        total, *sums = docs.select("n_words", "posteriors", rate(F.col("posteriors"), steps).alias("rate")).agg(
            F.sum("n_words"), *(F.sum(F.col("n_words") * F.col("rate") * p[i]) for i in k),
            *(F.sum(used * p[i] * p[j]) for i in k for j in k)).first()
        if not total:
            return []
        shares = np.array(sums, float) / total
        miss = wanted - shares[:len(k)]
        cost = float(miss @ miss)
        if cost >= 0.999 * last:
            return steps[:-1]
        if np.abs(miss).max() < TOLERANCE:
            return steps
        last = cost
        steps.append([float(x) for x in np.linalg.pinv(shares[len(k):].reshape(len(k), -1), rcond=1e-9) @ miss])


def scored(docs: DataFrame, labelled: DataFrame, domains: list[str]) -> DataFrame:
    """``docs`` with ``n_words`` and ``posteriors``, an array with the probability of each domain.

    ``labelled`` gives the domain of some documents as (doc_id, domain); at most
    ``LABELLED_DOCS`` of them train the classifier.
    """
    chosen = labelled.where(F.col("domain").isin(domains)).select("doc_id", "domain").dropDuplicates(
        ["doc_id"]).orderBy(F.xxhash64("doc_id")).limit(LABELLED_DOCS)
    model = classify(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        features(F.col("text")).alias("features"), "domain"), domains)
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), f"{SPACE_CLASS}+"), "")
    return docs.withColumns({"n_words": F.size(words).cast("long"),
                             "posteriors": model.posteriors(model.sums(features(F.col("text"))))})


def rated(docs: DataFrame, targets: dict[str, float]) -> DataFrame:
    """Stored ``docs`` with the ``rate`` that meets the targets, and ``posteriors`` as a struct by domain."""
    steps = fit_rates(docs, list(targets.values()))
    return docs.withColumn("rate", rate(F.col("posteriors"), steps)).withColumn(
        "posteriors", F.struct(*(F.get("posteriors", F.lit(i)).alias(d) for i, d in enumerate(targets))))


def mixed(docs: DataFrame, labelled: DataFrame, targets: dict[str, float]) -> DataFrame:
    """``docs`` with ``n_words``, ``posteriors`` (a struct by domain) and ``rate``.

    ``labelled`` gives the domain of some documents. ``rate`` is how often to use
    a document, 0 or more, so that the expected words of each domain have the
    shares in ``targets``. A missing or empty text has no words and the rate of
    its posteriors. Repeated rows get equal rates. Columns of these names are
    replaced; no rows give no rows.
    """
    return rated(materialize(scored(docs, labelled, list(targets))), targets)


def draw(docs: DataFrame) -> DataFrame:
    """Each row as often as its ``rate`` says: the whole part for certain, the rest by chance that doc_id decides."""
    chance = F.pmod(F.xxhash64(F.lit("draw"), "doc_id"), F.lit(1 << 52)) / float(1 << 52)
    copies = F.floor(F.col("rate") + chance).cast("int")
    return docs.withColumn("rate", F.explode(F.array_repeat(F.col("rate"), copies)))


def label_domains(labels: DataFrame) -> DataFrame:
    """(doc_id, domain) of the labelled documents: toxic, otherwise plain or noise by quality."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "plain").when(
        F.col("quality") == 0, "noise").alias("domain"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often to train on each document for a corpus that is nearly all plain text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    known = scored(docs, label_domains(read_table(spark, folder, "labels")), list(TARGETS))
    return rated(materialize(known.drop("text")), TARGETS)
