"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the hashed n-grams of a bounded sample per language and keeps
their smoothed log-probabilities as one matrix of fixed size, which is
broadcast.  Scoring hashes all characters of a batch at once in numpy and
sums the matrix entries of each text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitscope.llm.common import bounded_sample, map_texts

ORDERS = (1, 2, 3)
BUCKETS = 1 << 15
# Labelled texts per language that training reads; all of them where there are fewer.
TEXTS_PER_LANGUAGE = 4000
SMOOTHING = 0.5
# Characters hashed at a time; longer texts are cut into overlapping pieces.
PIECE = 1 << 18
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    log_probability: np.ndarray  # languages x (orders * buckets), float32


def _pieces(texts: list[str]):
    """(index of text, code points) in order; each n-gram lies in exactly one piece."""
    overlap = max(ORDERS) - 1
    for i, text in enumerate(texts):
        low = text.lower()
        for at in range(0, max(len(low), 1), PIECE):
            part = low[at:at + PIECE + overlap]
            yield i, np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32), at + PIECE < len(low)


def _grams(texts: list[str]):
    """Yields (text indices, first positions, bucket numbers) for groups of pieces.

    An n-gram that would run over the end of a text is counted with zeros
    in place of the missing characters, so a text's n-grams do not depend
    on its neighbours.
    """
    overlap = max(ORDERS) - 1
    group, owners, total = [], [], 0

    def hashed():
        starts = np.cumsum([0] + [len(g) for g in group[:-1]])
        codes = np.concatenate(group)
        n = len(codes)
        padded = np.concatenate([codes, np.zeros(overlap, np.uint32)])
        value = np.zeros(n, np.uint32)
        buckets = []
        for k in range(max(ORDERS)):
            value = (value ^ padded[k:k + n]) * np.uint32(2654435761)
            value ^= value >> np.uint32(15)
            if k + 1 in ORDERS:
                buckets.append((value % np.uint32(BUCKETS)).astype(np.intp) + ORDERS.index(k + 1) * BUCKETS)
        return np.array(owners), starts, buckets

    for i, codes, cut in _pieces(texts):
        if not len(codes):
            continue
        # a cut piece carries the characters that its last n-grams need
        group.append(codes[:PIECE] if cut else np.concatenate([codes, np.zeros(overlap, np.uint32)]))
        owners.append(i)
        total += len(group[-1])
        if total >= PIECE:
            yield hashed()
            group, owners, total = [], [], 0
    if group:
        yield hashed()


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
          per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Fit on about `per_language` texts of each non-null language of `labelled`.

    Without any labelled text the model has no languages and predicts `und`.
    """
    sample = bounded_sample(labelled.where(F.col(text).isNotNull()), key, lang, per_language)
    languages = sorted(r[0] for r in sample.select(lang).distinct().collect())
    size = len(ORDERS) * BUCKETS
    known = {name: i for i, name in enumerate(languages)}

    def count(batches):
        counts = np.zeros((len(languages), size), np.int64)
        for batch in batches:
            names, texts = batch.column("lang").to_pylist(), batch.column("text").to_pylist()
            for owners, starts, buckets in _grams(texts):
                rows = np.array([known[names[i]] for i in owners])
                lengths = np.diff(np.append(starts, len(buckets[0])))
                of = np.repeat(rows, lengths) * size
                for b in buckets:
                    counts += np.bincount(of + b, minlength=counts.size).reshape(counts.shape)
        yield pa.RecordBatch.from_arrays([pa.array([counts.tobytes()])], names=["counts"])

    totals = np.zeros((len(languages), size))
    if languages:
        # the sample is of bounded size, so a fixed number of tasks and partial counts is enough
        parts = sample.select(F.col(lang).alias("lang"), F.col(text).alias("text")).repartition(6) \
            .mapInArrow(count, "counts binary")
        for row in parts.toLocalIterator():
            totals += np.frombuffer(row[0], np.int64).reshape(totals.shape)
    totals += SMOOTHING
    for k in range(len(ORDERS)):
        part = totals[:, k * BUCKETS:(k + 1) * BUCKETS]
        part /= part.sum(axis=1, keepdims=True)
    return LanguageModel(languages, np.log(totals).astype(np.float32))


def log_likelihoods(model: LanguageModel, texts: list[str]) -> np.ndarray:
    """Log-likelihood of each text under each language, up to a term per text."""
    scores = np.zeros((len(texts), len(model.languages)))
    for owners, starts, buckets in _grams(texts):
        for b in buckets:
            for k, row in enumerate(model.log_probability):
                np.add.at(scores[:, k], owners, np.add.reduceat(row[b], starts, dtype=np.float64))
    return scores


def posteriors(scores: np.ndarray) -> np.ndarray:
    odds = np.exp(scores - scores.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def predict(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """`docs` without its text and with `lang_pred` and `score`, the posterior of that language.

    Texts that are null or have no letter get `und` and score 0.  On equal
    scores the language that sorts first wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        model = shared.value

        def work(texts):
            lettered = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
            names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
            if lettered and model.languages:
                odds = posteriors(log_likelihoods(model, [texts[i] for i in lettered]))
                for i, best, row in zip(lettered, odds.argmax(axis=1), odds):
                    names[i], scores[i] = model.languages[best], float(row[best])
            return names, scores
        return work

    keep = [c for c in docs.columns if c not in (text, "lang_pred", "score")]
    return map_texts(docs, text, keep, "lang_pred string, score double", make)
