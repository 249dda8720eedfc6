"""Language of documents by a linear-chain conditional random field over their words."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from tillsight.llm.common import Memo, add_columns, read_table

UNKNOWN = "und"
#: Labelled documents of each language that a model is fitted on, and words taken of them.
SAMPLE_DOCS, SAMPLE_WORDS = 200, 25_000
#: Words in a stretch of one language within the mixed sequences that teach the transitions.
STRETCH = (3, 60)
#: Words that are decoded at once, in blocks of this many.
DECODED, BLOCK = 200_000, 256
#: Steps between two rescalings, and the largest difference of two scores, so that products stay within doubles.
RESCALE, FLOOR = 16, 40.0
_NO_LETTER = re.compile(r"[\W\d_]+")


def letters(word: str) -> str:
    """The letters of the word in lower case, without digits, fractions and punctuation."""
    if not word.isalpha():
        word = _NO_LETTER.sub("", word)
        if not word.isalpha():  # numbers that are no digits are left
            word = "".join(filter(str.isalpha, word))
    return word.lower()


def word_features(word: str) -> list[str]:
    """The word itself, its beginnings and endings, and its triples of letters."""
    n = len(word)
    found = ["=" + word] if n <= 20 else []
    found += ["<" + word[:k] for k in (1, 2, 3) if k <= n]
    found += [">" + word[-k:] for k in (1, 2, 3) if k <= n]
    found += [word[i:i + 3] for i in range(n - 2)]
    return found


@dataclass
class Model:
    """A fitted field: score of each feature (numbered from 1), of each change of language, and of each first one."""

    languages: list[str]
    features: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray
    first: np.ndarray

    def scores(self, word: str) -> np.ndarray:
        known = list(filter(None, map(self.features.get, word_features(word))))
        return self.weights[known].sum(0) if known else np.zeros(len(self.languages), np.float32)


def forward_backward(scores: np.ndarray, starts: np.ndarray, transitions: np.ndarray, first: np.ndarray,
                     changes: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Probability of each label at each word; with ``changes``, also the expected number of each change of label.

    All texts form one chain, in which the first word of a text (``starts``)
    ignores what came before it. The chain is cut into blocks: the product of a
    block's transition matrices carries the state across it, so all blocks
    advance together however long a text is.
    """
    n, labels = scores.shape
    size = min(BLOCK, n)
    blocks = -(-n // size)
    emit = np.ones((blocks * size, labels))
    emit[:n] = np.exp(np.maximum(scores - scores.max(1, keepdims=True), -FLOOR))
    fresh = np.ones(blocks * size, bool)
    fresh[:n] = starts
    emit = np.ascontiguousarray(emit.reshape(blocks, size, labels).transpose(1, 0, 2))
    fresh = fresh.reshape(blocks, size).T
    change, begin = np.exp(transitions), np.exp(first)

    def advance(state: np.ndarray, t: int) -> np.ndarray:
        moved = state @ change
        new = fresh[t]
        if new.any():
            moved[new] = state[new].sum(-1, keepdims=True) * begin
        moved *= emit[t] if state.ndim == 2 else emit[t][:, None, :]
        return moved / moved.max(tuple(range(1, moved.ndim)), keepdims=True) if t % RESCALE == 0 else moved

    across = np.tile(np.eye(labels), (blocks, 1, 1))
    for t in range(size):
        across = advance(across, t)
    enter, leave = np.empty((blocks, labels)), np.empty((blocks, labels))
    state = np.ones(labels)
    for b in range(blocks):
        enter[b] = state
        state = state @ across[b]
        state /= state.max()
    state = np.ones(labels)
    for b in range(blocks - 1, -1, -1):
        leave[b] = state
        state = across[b] @ state
        state /= state.max()

    ahead, behind = np.empty((size + 1, blocks, labels)), np.empty((size, blocks, labels))
    ahead[0] = enter
    for t in range(size):
        ahead[t + 1] = advance(ahead[t], t)
    state = leave
    for t in range(size - 1, -1, -1):
        behind[t] = state
        weighed = state * emit[t]
        state = weighed @ change.T
        new = fresh[t]
        if new.any():
            state[new] = (weighed[new] @ begin)[:, None]
        if t % RESCALE == 0:
            state /= state.max(1, keepdims=True)
    shares = ahead[1:] * behind
    shares /= shares.sum(2, keepdims=True)
    shares = shares.transpose(1, 0, 2).reshape(-1, labels)[:n]
    if not changes:
        return shares, None
    pairs = ahead[:-1, :, :, None] * change * (emit * behind)[:, :, None, :]
    pairs /= pairs.sum((2, 3), keepdims=True)
    return shares, pairs[~fresh].sum(0)


def fit(texts: list[tuple[str, str]], passes: int = 8, rate: float = 0.5, seed: int = 1) -> Model | None:
    """Fit a field to (language, text) rows; None without a labelled word.

    Stretches of single-language text are joined into sequences that switch
    language, from which the field learns how rarely neighbours differ.
    """
    draw = np.random.default_rng(seed)
    by_language: dict[str, list[str]] = {}
    for language, text in texts:
        by_language.setdefault(language, []).extend(w for w in map(letters, text.split()) if w)
    by_language = {language: words for language, words in sorted(by_language.items()) if words}
    if not by_language:
        return None
    languages = list(by_language)
    stretches = []
    for label, words in enumerate(by_language.values()):
        at = int(draw.integers(0, max(1, len(words) - SAMPLE_WORDS + 1)))
        words = words[at:at + SAMPLE_WORDS]
        while words:
            size = int(draw.integers(*STRETCH))
            stretches.append((label, words[:size]))
            words = words[size:]
    draw.shuffle(stretches := np.array(stretches, dtype=object))
    gold = np.concatenate([np.full(len(words), label) for label, words in stretches])
    chain = [word for _, words in stretches for word in words]
    vocabulary, word_at = np.unique(np.array(chain, dtype=object), return_inverse=True)

    counts = Counter(f for word in vocabulary for f in word_features(word))
    features = {f: k for k, f in enumerate((f for f, n in counts.items() if n > 1), 1)}
    owner, found = [], []
    for k, word in enumerate(vocabulary):
        known = [features[f] for f in word_features(word) if f in features]
        owner += [k] * len(known)
        found += known
    owner, found = np.array(owner, int), np.array(found, int)

    labels = len(languages)
    weights = np.zeros((len(features) + 1, labels))
    transitions = np.zeros((labels, labels))
    squares, squares_t = np.full_like(weights, 1e-6), np.full_like(transitions, 1e-6)
    per_text = 200
    starts_all = np.arange(len(chain)) % per_text == 0
    first = np.full(labels, -np.log(labels))
    batches = np.array_split(np.arange(len(chain)), max(1, len(chain) // 25_000))

    def total(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
        return np.stack([np.bincount(rows, values[:, k], n) for k in range(labels)], 1)

    for _ in range(passes):
        for batch in batches:
            starts = starts_all[batch].copy()
            starts[0] = True
            words = word_at[batch]
            scores = total(owner, weights[found], len(vocabulary))[words]
            shares, changes = forward_backward(scores, starts, transitions, first, changes=True)
            wrong = np.eye(labels)[gold[batch]] - shares
            per_word = total(words, wrong, len(vocabulary))
            slope = total(found, per_word[owner], len(weights)) - 0.01 * weights
            inner = ~starts[1:]
            seen = np.zeros((labels, labels))
            np.add.at(seen, (gold[batch][:-1][inner], gold[batch][1:][inner]), 1)
            slope_t = seen - changes - 0.01 * transitions
            squares += slope ** 2
            squares_t += slope_t ** 2
            weights += rate * slope / np.sqrt(squares)
            transitions += rate * slope_t / np.sqrt(squares_t)
    return Model(languages, features, weights.astype(np.float32), transitions, first)


def train(labelled: DataFrame) -> Model | None:
    """Fit a field to at most about ``SAMPLE_DOCS`` random rows of each language of (lang, text)."""
    labelled = labelled.where("lang is not null and text is not null").select("lang", "text")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    shares = {language: min(1.0, SAMPLE_DOCS / n) for language, n in sizes.items()}
    if not shares:
        return None
    return fit([tuple(row) for row in labelled.sampleBy("lang", shares, seed=1).toLocalIterator()])


def predict(docs: DataFrame, model: Model | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, from the whole ``text`` alone.

    Each word gets a probability for each language, given its neighbours; the
    language with the highest mean wins, and the mean is the score. A text that
    is missing or has no letter is ``und`` with score 0, as is everything if
    there is no model. Columns of these names are replaced.
    """

    def make():
        def encode(word: str) -> bytes:
            plain = letters(word)
            if plain != word:
                return known[plain] if plain else blank
            return model.scores(word).tobytes() + one

        known = Memo(encode)
        width = len(model.languages) + 1
        blank, one = np.zeros(width, np.float32).tobytes(), np.float32(1).tobytes()

        def decode(texts: list[list[str]]) -> list[tuple[str, float]]:
            sizes = np.array([len(words) for words in texts])
            rows = np.frombuffer(b"".join(known[word] for words in texts for word in words), np.float32).reshape(-1, width)
            spelled = rows[:, -1] > 0
            of_text = np.repeat(np.arange(len(texts)), sizes)[spelled]
            if not len(of_text):
                return [(UNKNOWN, 0.0)] * len(texts)
            starts = np.r_[True, of_text[1:] != of_text[:-1]]
            shares, _ = forward_backward(rows[spelled, :-1], starts, model.transitions, model.first)
            words = np.bincount(of_text, minlength=len(texts))
            means = np.stack([np.bincount(of_text, shares[:, k], len(texts)) for k in range(width - 1)], 1)
            means /= np.maximum(words, 1)[:, None]
            best = means.argmax(1)
            return [(model.languages[k], min(1.0, float(means[i, k]))) if words[i] else (UNKNOWN, 0.0)
                    for i, k in enumerate(best)]

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            found: list[tuple[str, float]] = []
            waiting: list[list[str]] = []
            held = 0
            for text in batch.column("text"):
                words = (text.as_py() or "").split()
                if held + len(words) > DECODED and waiting:
                    found += decode(waiting)
                    waiting, held = [], 0
                waiting.append(words)
                held += len(words)
            found += decode(waiting)
            return [pa.array([language for language, _ in found], pa.string()),
                    pa.array([score for _, score in found], pa.float64())]

        return compute

    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    return add_columns(docs, fields, make)


def held_out(doc_id: Column) -> Column:
    """The third of all documents that no model is fitted on, to measure it."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, with the held-out third marked."""
    docs = read_table(spark, folder, "documents")
    model = train(docs.where(~held_out(F.col("doc_id"))))
    return predict(docs.select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out")), model).select(
        "doc_id", "held_out", "lang_pred", "score")
