"""Circulant MinHash classes against a comparison of all pairs.  All texts are made up."""

import random

import numpy as np
import pytest

from commitscope.llm import circulant_minhash

ODD = [None, "", " \n\t", "one", "ONE", "a b c d", "a b c d e", " x y", "naïve 日本語 😀", "x" * 30_000, "la " * 20_000]


def plain_classes(texts, threshold=85):
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    label = list(range(len(texts)))
    for _ in texts:
        before = list(label)
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= threshold * len(a | b):
                    label[i] = min(label[i], label[j])
        if label == before:
            return sets, label


@pytest.mark.parametrize("task_shingles", [circulant_minhash.TASK_SHINGLES, 200])
def test_classes_equal_a_comparison_of_all_pairs(spark, task_shingles):
    draw = random.Random(5)
    texts = list(ODD)
    for _ in range(8):
        words = [str(draw.randrange(10_000)) for _ in range(draw.choice([5, 40, 90]))]
        for changes in (0, 0, 1, 1, 2, 3):
            copy = list(words)
            for _ in range(changes):
                copy[draw.randrange(len(copy))] = "new" + str(draw.random())
            texts.append(" ".join(copy).upper() if changes == 1 else " ".join(copy))
    # a chain: each text is near the next, its ends are far apart
    chain = [str(i) for i in range(200)]
    texts += [" ".join(chain[3 * k:3 * k + 100]) for k in range(20)]
    sets, label = plain_classes(texts)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(3, "one", "x"), (None, "one", "x")],
                                 "doc_id bigint, text string, key string")
    got = circulant_minhash.near_duplicates(docs, task_shingles=task_shingles).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(i, len(s), n, i == n) for i, (s, n) in enumerate(zip(sets, label))]


def test_coordinates_agree_as_often_as_sets_overlap():
    draw = np.random.default_rng(1)
    pool = draw.integers(0, 1 << 63, 1200).astype(np.uint64)
    same = [np.mean(circulant_minhash.signature(pool[i:i + 800], 512) == circulant_minhash.signature(pool[i + 100:i + 900], 512))
            for i in range(0, 300, 20)]
    assert abs(np.mean(same) - 700 / 900) < 0.02


def test_no_documents(spark):
    assert circulant_minhash.near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
