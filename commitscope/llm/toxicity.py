"""Toxicity scores from weak supervision.

Many weak voters look at a text: one per lexicon term, where a term is a word
or the beginning of words, and some for patterns of abuse.  A generative
label model estimates how often each voter fires on toxic and on clean texts
and how strongly voters agree beyond that, and turns the votes on a text into
a probability.  A linear classifier over a wider set of terms is trained on
these probabilities and scores the corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitscope.llm.common import bounded_sample, map_texts

# Labelled texts per class that training reads; all of them where there are fewer.
TEXTS_PER_CLASS = 4000
TERMS = 600
VOTERS = 200
STEMS = (4, 5, 6)
WORD = re.compile(r"[^\W\d_]+")
PATTERNS = [re.compile(p) for p in (
    r"!{3,}", r"(\w)\1{4,}", r"\b[Yy]ou(?:'re| are) (?:a|an|such)\b", r"\b(?:hate|kill|shut up)\b")]
KNOWN_WORDS = 400_000


def terms_of(word: str) -> list[str]:
    """The lower-case word itself, ended by a space, and its beginnings."""
    return [word + " "] + [word[:n] for n in STEMS if len(word) >= n]


@dataclass
class ToxicityModel:
    terms: dict[str, int]
    weights: np.ndarray  # per term, then per pattern
    bias: float


def fit_label_model(votes: np.ndarray, known: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Probability of being toxic for each row of the 0/1 matrix `votes`.

    Expectation maximisation over each voter's firing rates in both classes.
    `known` (1, 0, or -1 for none) starts the estimate, and where it is given
    it weighs four times as much as the votes.  Voters that agree within a class beyond chance
    share their weight, so a group of near copies counts about once.
    """
    seen = known >= 0
    belief = np.where(seen, known, 0.1).astype(float)
    for _ in range(rounds):
        logit = 0.0
        on, off = 0.0, 0.0
        shared = np.zeros((votes.shape[1],) * 2)
        for side, weight in ((1, belief), (-1, 1 - belief)):
            total = weight.sum() + 1e-9
            rate = (weight @ votes + 0.05) / (total + 1)
            around = (votes - rate) * np.sqrt(weight)[:, None]
            covariance = around.T @ around / total
            scale = np.sqrt(np.diag(covariance)) + 1e-6
            agreement = covariance / np.outer(scale, scale)
            agreement[agreement < 4 / np.sqrt(total + 1)] = 0  # no more than chance
            shared += np.minimum(agreement, 1) * total / len(votes)
            on, off = on + side * np.log(rate), off + side * np.log1p(-rate)
            logit += side * np.log(total)
        independent = 1 / np.maximum(shared.sum(axis=1), 1)
        logit = logit + votes @ (on * independent) + (1 - votes) @ (off * independent)
        belief = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
        belief[seen] = (belief[seen] + 4 * known[seen]) / 5
    return belief


def fit_linear(x: np.ndarray, target: np.ndarray, penalty: float = 1e-4, steps: int = 500) -> tuple[np.ndarray, float]:
    """Sparse logistic regression on soft labels by accelerated proximal gradient steps."""
    weights, bias = np.zeros(x.shape[1]), 0.0
    ahead, ahead_bias, momentum = weights, bias, 1.0
    balance = np.where(target > 0.5, 0.5 / max(target.mean(), 1e-3), 1.0)
    rate = 4 / (np.linalg.norm(x * np.sqrt(balance)[:, None], 2) ** 2 / len(x) + balance.mean())
    for _ in range(steps):
        error = balance * (1 / (1 + np.exp(-np.clip(x @ ahead + ahead_bias, -30, 30))) - target) / len(x)
        moved = ahead - rate * (x.T @ error)
        moved = np.sign(moved) * np.maximum(np.abs(moved) - rate * penalty, 0)
        moved_bias = ahead_bias - rate * error.sum()
        following = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        ahead = moved + (momentum - 1) / following * (moved - weights)
        ahead_bias = moved_bias + (momentum - 1) / following * (moved_bias - bias)
        weights, bias, momentum = moved, moved_bias, following
    return weights, float(bias)


def _term_counts(sample: DataFrame, terms: set[str] | None = None) -> DataFrame:
    """Number of texts with each term, of all or of the given terms, counted per task first."""
    def run(batches):
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                found = {t for w in set(WORD.findall((text or "").lower())) for t in terms_of(w)}
                counts.update(found if terms is None else found & terms)
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())],
                                         names=["term", "n"])

    return sample.select("text").mapInArrow(run, "term string, n bigint").groupBy("term").agg(F.sum("n").alias("n"))


def distinct_terms(ranked: list[str], often: dict[str, int], limit: int = TERMS) -> dict[str, int]:
    """The first `limit` terms of `ranked` with their positions, without those
    that start alike and are as frequent as an earlier one, which say the same."""
    chosen: dict[str, int] = {}
    said: set[tuple[str, int]] = set()
    for term in ranked:
        same = (term[:min(STEMS)], often[term])
        if same not in said and len(chosen) < limit:
            said.add(same)
            chosen[term] = len(chosen)
    return chosen


def _reader(terms: dict[str, int]):
    """A function from a text to the positions of the terms and patterns that it has."""
    known: dict[str, tuple[int, ...]] = {}

    def positions(text: str | None) -> set[int]:
        text = text or ""
        found: set[int] = set()
        for word in set(WORD.findall(text.lower())):
            hit = known.get(word)
            if hit is None:
                if len(known) > KNOWN_WORDS:
                    known.clear()
                hit = known[word] = tuple(terms[t] for t in terms_of(word) if t in terms)
            if hit:
                found.update(hit)
        found.update(len(terms) + i for i, p in enumerate(PATTERNS) if p.search(text))
        return found

    return positions


def train(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "toxic",
          per_class: int = TEXTS_PER_CLASS) -> ToxicityModel:
    """Fit on about `per_class` labelled documents of either class (0 and 1).

    Without labelled toxic texts there are no terms, and every text scores low.
    """
    given = labels.select(F.col(key).alias("key"), F.col(label).alias("label"))
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    sample = texts.join(F.broadcast(bounded_sample(given, "key", "label", per_class)), "key").select("text", "label").persist()
    try:
        sizes = dict(sample.groupBy("label").count().collect())
        toxic = sizes.get(1, 0)
        least = max(2, toxic // 200)
        # terms that toxic texts have in common; the most frequent of them are the candidates
        often = {r.term: r.n for r in _term_counts(sample.where("label = 1")).where(F.col("n") >= least)
                 .orderBy(F.desc("n"), "term").limit(20 * TERMS).collect()}
        clean = dict(_term_counts(sample.where("label = 0"), set(often)).collect())
        odds = {t: np.log((n + 0.1) / (toxic + 1)) - np.log((clean.get(t, 0) + 0.1) / (sizes.get(0, 0) + 1))
                for t, n in often.items()}
        # a term's worth: how far it shifts the odds, times the toxic texts that it covers
        ranked = sorted((t for t in odds if odds[t] > 1), key=lambda t: (-odds[t] * often[t], t))
        terms = distinct_terms(ranked, often)

        def make():
            reader = _reader(terms)
            return lambda texts: [[sorted(reader(t)) for t in texts]]

        rows = map_texts(sample, "text", ["label"], "found array<int>", make).collect()
    finally:
        sample.unpersist()
    width = len(terms) + len(PATTERNS)
    x = np.zeros((max(len(rows), 1), width))
    known = np.zeros(len(x))
    for i, row in enumerate(rows):
        x[i, row.found] = 1
        known[i] = row.label
    voters = list(range(min(VOTERS, len(terms)))) + list(range(len(terms), width))
    belief = fit_label_model(x[:, voters], known)
    weights, bias = fit_linear(x, belief)
    return ToxicityModel(terms, weights, bias)


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", name: str = "score") -> DataFrame:
    """`docs` without its text and with `name`, the probability of being toxic; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        model = shared.value
        reader = _reader(model.terms)
        weights = model.weights.tolist()

        def work(texts):
            odds = [model.bias + sum(weights[i] for i in sorted(reader(t))) for t in texts]
            return [1 / (1 + np.exp(-np.clip(odds, -500, 500)))]
        return work

    return map_texts(docs, text, [c for c in docs.columns if c not in (text, name)], f"{name} double", make)
