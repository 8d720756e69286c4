"""Mix a corpus to target weights of domains that documents belong to in part.

A classifier trained on labelled documents gives each document a probability
per domain.  Every document gets a nonnegative rate, the expected number of
its copies in the mixture, such that the expected tokens of each domain match
the targets in the least-squares sense.  Projected gradient steps find the
rates.  A step moves all rates by the same few numbers, one per domain, so
only these and the domains' totals pass between tasks and driver.
"""

from __future__ import annotations

import warnings

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitscope.llm.common import map_texts
from commitscope.llm.language_id import LanguageModel, log_likelihoods, posteriors
from commitscope.session import checkpoint_root

# A text's evidence counts as that of at most so many characters, so that
# passages of another domain keep a text's membership soft.
EVIDENCE = 40
STEPS = 200
STEPS_HELD = 5
TOLERANCE = 1e-4
# Part of the mixture's tokens from which on a missed target is reported.
REPORTED = 0.01


def memberships(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its `key`, `tokens` (words) and `shares`, its probability of each of the model's domains.

    Null, empty and letterless texts belong to all domains alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        def work(texts):
            texts = [t or "" for t in texts]
            sizes = np.array([max(len(t), 1) for t in texts])
            odds = log_likelihoods(shared.value, texts) * np.minimum(1, EVIDENCE / sizes)[:, None]
            return [[len(t.split()) for t in texts], list(posteriors(odds))]
        return work

    return map_texts(docs.select(key, text), text, [key], "tokens bigint, shares array<double>", make)


def smoothed_targets(totals: list[float], power: float = 0.7) -> list[float]:
    """Weights that lift small domains: natural shares to a power below 1."""
    raised = np.power(np.maximum(totals, 0.0), power)
    return list(raised / max(raised.sum(), 1e-300))


def domain_totals(members: DataFrame, domains: int, rate: Column | float = 1.0) -> np.ndarray:
    """Expected tokens of each domain when every document comes `rate` times."""
    rate = F.lit(rate) if isinstance(rate, (int, float)) else rate
    sums = [F.coalesce(F.sum(rate * F.col("tokens") * F.get("shares", F.lit(k))), F.lit(0.0)) for k in range(domains)]
    return np.array(members.agg(*sums).first(), float) if domains else np.zeros(0)


def fit_rates(members: DataFrame, targets: list[float], tokens: float | None = None, least: float = 0.0) -> DataFrame:
    """The rows of `memberships` with the `rate` of each.

    `targets` are weights per domain, `tokens` the mixture's expected size and
    `least` the smallest rate allowed.  Without `tokens` the mixture is as
    large as it must be for no domain to shrink.  The least squares weigh each
    domain by its size, which makes a full step safe.  Steps end when the
    targets are met or the totals no longer move; a warning then tells which
    share of a domain is still missing or too much.
    """
    natural = domain_totals(members, len(targets))
    weights = np.array(targets, float) / max(sum(targets), 1e-300)
    there = (natural > 0) & (weights > 0)
    if tokens is None:
        tokens = float((natural[there] / weights[there]).max()) if there.any() else 0.0
    wanted = weights * tokens
    state, now = members.withColumn("rate", F.lit(1.0)), natural
    for step in range(1, STEPS + 1):
        gap = np.where(natural > 0, (wanted - now) / np.maximum(natural, 1e-300), 0.0)
        if np.abs(gap).max(initial=0.0) <= TOLERANCE:
            return state
        move = sum((F.get("shares", F.lit(k)) * float(g) for k, g in enumerate(gap)), F.lit(0.0))
        state = state.withColumn("rate", F.greatest(F.lit(float(least)), F.col("rate") + move))
        if step % STEPS_HELD == 0:  # else each step's plan would hold all steps before it
            state = state.checkpoint()
        before, now = now, domain_totals(state, len(targets), F.col("rate"))
        if (np.abs(now - before) <= TOLERANCE / 10 * natural).all():
            break
    off = np.abs(wanted - now).max(initial=0.0) / max(tokens, 1e-300)
    if off > REPORTED:
        warnings.warn(f"the mixture misses its targets by up to {off:.1%} of its tokens: wanted {wanted.round()}, got {now.round()}", stacklevel=2)
    return state


def with_rates(docs: DataFrame, model: LanguageModel, targets: list[float] | None = None, key: str = "doc_id",
               text: str = "text", tokens: float | None = None, least: float = 0.0) -> DataFrame:
    """Per document `key`, tokens, domain (the likeliest), rate and copies.

    `copies` is the rate rounded up or down by a hash of the key, so that its
    mean over documents is the rate.  `targets` follow the order of the
    model's domains and default to `smoothed_targets`.
    """
    checkpoint_root(docs.sparkSession)
    members = memberships(docs, model, key, text).checkpoint()
    if targets is None:
        targets = smoothed_targets(list(domain_totals(members, len(model.languages))))
    draw = F.pmod(F.xxhash64(F.lit("copies"), F.col(key)), F.lit(1 << 30)) / float(1 << 30)
    likeliest = F.array_position("shares", F.array_max("shares")).cast("int")
    names = F.array(*map(F.lit, model.languages)) if model.languages else F.array().cast("array<string>")
    return fit_rates(members, targets, tokens, least).select(key, "tokens", F.get(names, likeliest - 1).alias("domain"), "rate") \
        .withColumn("copies", F.floor(F.col("rate") + draw).cast("int"))


def mix(docs: DataFrame, rates: DataFrame, key: str = "doc_id") -> DataFrame:
    """`docs` with each row repeated as often as `copies` of its key says; rows without a rate come once."""
    per_key = rates.groupBy(key).agg(F.max("copies").alias("_copies")).withColumnRenamed(key, "_key")
    times = F.coalesce("_copies", F.lit(1))
    return docs.join(per_key, docs[key] == F.col("_key"), "left") \
        .select(*docs.columns, F.explode(F.array_repeat(F.lit(1), times)).alias("_copy")).drop("_copy")
