"""Quality classifier: regularised quadratic discriminant on document statistics.

Each class is a normal distribution of transformed text statistics, with its
covariance shrunk towards the pooled variances.  A score is the difference of
the classes' log-densities; the Mahalanobis distances use the Cholesky
factors computed once when the model is fitted.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitscope.llm.common import bounded_sample, map_texts

# Labelled texts per class that fitting reads; all of them where there are fewer.
TEXTS_PER_CLASS = 5000
SHRINKAGE = 0.1
# Kinds of bytes: 0 lower case and non-ASCII, 1 upper case, 2 digit, 3 white space, 4 sentence mark, 5 other sign.
KIND = np.zeros(256, np.uint8)
KIND[:128] = [1 if chr(b).isupper() else 2 if chr(b).isdigit() else 3 if chr(b).isspace()
              else 4 if chr(b) in ".,;:'\"()?-" else 0 if chr(b).isalpha() else 5 for b in range(128)]
STATISTICS = ("words", "word length", "distinct words", "most frequent word", "capitals", "digits",
              "sentence marks", "signs", "repeated lines", "words in a line")


def statistics(text: str | None) -> list[float]:
    """Transformed statistics of a text; ratios are smoothed, so empty texts are fine."""
    text = text or ""
    words = Counter(text.split())
    n = words.total()
    kinds = np.bincount(KIND[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)], minlength=6)
    lines = [x for x in text.split("\n") if x.strip()]
    solid = int(kinds.sum() - kinds[3])

    def share(part: float, whole: float) -> float:
        return math.log((part + 0.5) / (whole - part + 0.5))

    return [math.log1p(n), math.log((solid + 5) / (n + 1)), math.log((len(words) + 1) / (n + 1)),
            share(max(words.values(), default=0), n), share(kinds[1], solid), share(kinds[2], solid),
            share(kinds[4], solid), share(kinds[5], solid), share(len(lines) - len(set(lines)), len(lines)),
            math.log((n + 1) / (len(lines) + 1))]


@dataclass
class Discriminant:
    """Per class: prior log-probability, mean, inverse Cholesky factor and log-determinant of the covariance."""

    prior: np.ndarray
    mean: np.ndarray
    whiten: np.ndarray
    log_det: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of class 1 for each row of `x`."""
        density = []
        for prior, mean, whiten, log_det in zip(self.prior, self.mean, self.whiten, self.log_det, strict=True):
            distance = (((x - mean) @ whiten.T) ** 2).sum(axis=1)
            density.append(prior - 0.5 * (distance + log_det))
        return density[1] - density[0]


def fit_discriminant(x: np.ndarray, y: np.ndarray, shrinkage: float = SHRINKAGE) -> Discriminant:
    """Fit class means and shrunk covariances; a class without rows gets the pooled ones."""
    x = x if len(x) else np.zeros((1, len(STATISTICS)))
    y = y if len(y) else np.zeros(1)
    spread = np.diag(x.var(axis=0) + 1e-3)
    prior, mean, whiten, log_det = [], [], [], []
    for label in (0, 1):
        own = x[y == label]
        prior.append(math.log((len(own) + 1) / (len(x) + 2)))
        mean.append((own.sum(axis=0) + x.mean(axis=0)) / (len(own) + 1))
        around = own - mean[-1]
        strength = shrinkage + (1 - shrinkage) * 10 / (10 + len(own))
        covariance = (1 - strength) * around.T @ around / max(len(own), 1) + strength * spread
        factor = np.linalg.cholesky(covariance)
        whiten.append(np.linalg.inv(factor))
        log_det.append(2 * np.log(np.diag(factor)).sum())
    return Discriminant(np.array(prior), np.array(mean), np.array(whiten), np.array(log_det))


def _with_statistics(docs: DataFrame, text: str, keep: list[str]) -> DataFrame:
    return map_texts(docs, text, keep, "stats array<double>", lambda: lambda texts: [[statistics(t) for t in texts]])


def train(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality",
          per_class: int = TEXTS_PER_CLASS) -> Discriminant:
    """Fit on about `per_class` labelled documents of either class (0 and 1)."""
    given = labels.select(F.col(key).alias("key"), F.col(label).alias("label"))
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    sample = texts.join(F.broadcast(bounded_sample(given, "key", "label", per_class)), "key")
    rows = _with_statistics(sample, "text", ["label"]).collect()
    return fit_discriminant(np.array([r.stats for r in rows]), np.array([r[0] for r in rows]))


def score(docs: DataFrame, model: Discriminant, text: str = "text", name: str = "score") -> DataFrame:
    """`docs` without its text and with `name`, the probability of class 1; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        def work(texts):
            odds = shared.value.log_odds(np.array([statistics(t) for t in texts]))
            return [1 / (1 + np.exp(-np.clip(odds, -500, 500)))]
        return work

    return map_texts(docs, text, [c for c in docs.columns if c not in (text, name)], f"{name} double", make)
