"""Spelling variants against a comparison of all words.  All texts are made up."""

import random
import re
import zlib
from collections import Counter

import pytest

from commitscope.llm import spelling


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if a == b or len(a) - len(b) > 1:
        return False
    i = 0
    while i < len(b) and a[i] == b[i]:
        i += 1
    return a[i + 1:] == b[i + (len(a) == len(b)):]


def plain_variants(counts):
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return rows


@pytest.mark.parametrize("longest", [spelling.LONGEST, 5])
def test_variants_equal_a_comparison_of_all_words(spark, longest):
    draw = random.Random(3)
    counts = {"aaaaaaa": 5, "aaaaaaaa": 900, "aaaaaaaaa": 90, "x" * 3000: 2, "x" * 3001: 30, "x" * 2999 + "y": 4, "été": 3, "ete": 40, "a": 1}
    for _ in range(250):
        counts["".join(draw.choices("abé", k=draw.choice([3, 5, 6, 7])))] = draw.choice([2, 3, 25, 300, 4000, 50_000])
    words = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    got = spelling.variants(words, longest=longest).collect()
    assert len(got) == len(counts) and {tuple(r) for r in got} == plain_variants(counts)


def test_words_of_texts_are_counted_with_their_damage(spark):
    draw = random.Random(4)
    vocabulary = ["wordlike", "Wordlikes", "ÉTÉétéé", "straße", "naïvement", "short", "x" * 20_000, "under_score", "日本aaaaaaaa"]
    texts = [None, "", "  "] + [" ".join(draw.choices(vocabulary, k=30)) for _ in range(80)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, n int")
    counts = Counter()
    for i, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{i}:{word}".encode())
            if h % 31 == 0:
                word = word[:h % len(word)] + word[h % len(word) + 1:]
            counts[word] += len(word) >= 7
    want = {w: n for w, n in counts.items() if n >= 2}
    got = spelling.spelling_variants(docs).collect()
    assert {r.word: r.n for r in got} == want and {tuple(r) for r in got} == plain_variants(want)
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
