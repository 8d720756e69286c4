"""Each operator against a plain computation on small rows, odd ones included.

All texts, names, numbers and labels are made up for the tests.
"""

import hashlib
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from commitscope.llm import (
    byte_bpe, language_id, metric_tree, mixing, pii, quality_classifier, quality_rules, shingle_join, toxicity, warc,
)
from commitscope.llm.jobs import vocabulary_path

DOCS = "doc_id bigint, text string, score string, key int"  # the last two clash with names used inside
ODD = [None, "", " \n\t", "one", "a b c d", "a b c d e", " x y", "naïve 日本語 😀", "x" * 30_000, "la " * 20_000]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "s", i) for i, t in enumerate(texts)], DOCS)


def test_rules_count_whole_texts(spark):
    texts = [*ODD, "a b c x a b c\nq # $\nq # $\n\n", "w " * 60]
    rows = {r.doc_id: r for r in quality_rules.quality_verdicts(frame(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        windows = list(zip(words, words[1:], words[2:]))
        covered = {k + d for k, w in enumerate(windows) if len(words) < 500 and windows.count(w) > 1 for d in range(3)}
        assert rows[i].n_words == len(words)
        assert rows[i].n_repeat_words == (len(covered) if len(words) < 500 else len(words))
    assert (rows[10].n_dup_lines, rows[10].n_symbols, rows[11].kept) == (1, 4, False)
    assert quality_rules.quality_verdicts(frame(spark, texts).limit(0)).count() == 0


def test_rules_that_reject_most_for_their_time_come_first(spark):
    docs = spark.range(300).select("id", F.lit(1).alias("_pass"))
    dear = F.aggregate(F.sequence(F.lit(0), F.lit(3000)), F.col("id"), lambda s, x: (s * 31 + x) % 1009) >= 0
    rules = [quality_rules.Rule("never", F.col("id") < 0), quality_rules.Rule("dear", dear),
             quality_rules.Rule("cheap", F.col("id") >= 0), quality_rules.Rule("null", F.lit(None).cast("boolean"))]
    assert [r.name for r in quality_rules.rule_order(docs, rules)] == ["cheap", "dear", "never", "null"]
    assert quality_rules.rule_order(docs.limit(0), rules) == rules


def test_encoding_equals_the_public_encoder_and_decodes_to_the_text(spark):
    with open(vocabulary_path(), "rb") as file:
        coder = byte_bpe.codec(file.read())
    ranks = {t: r for r, t in coder.token_bytes.items()}
    known = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(3)
    texts = [t or "" for t in ODD] + ["".join(draw.choices("aab the éß日\n 01=-", k=40)) for _ in range(500)]
    assert all(coder.encode(t) == known.encode_ordinary(t) and coder.decode(coder.encode(t)) == t for t in texts)
    rows = byte_bpe.digests(frame(spark, ODD), vocabulary_path()).collect()
    assert [r.decoded_sha256 for r in rows] == [hashlib.sha256((t or "").encode()).hexdigest() for t in ODD]


def test_entities_get_distinct_and_stable_surrogates(spark):
    texts = ["Mail ann@site.org or ANN@SITE.ORG, not bob@site.org.", "Frau Eva Klein, 10.1.2.3, +49 (030) 555-1234",
             "ann@site.org 4111111111111111", "version 1.2 of 2024", None, ""]
    rows = {r.doc_id: r for r in pii.replace_entities(frame(spark, texts), "secret").collect()}
    assert [rows[i].text for i in (3, 4, 5)] == texts[3:] and rows[0].key == 0
    ann, upper, bob = rows[0].text.split()[1], rows[0].text.split()[3].strip(","), rows[0].text.split()[5].strip(".")
    assert upper == ann.upper() and ann != bob and rows[2].text.startswith(ann + " ")
    assert rows[1].text.startswith("Frau ") and "Eva" not in rows[1].text and "10.1.2.3" not in rows[1].text
    many = spark.range(3000).select(F.concat_ws(".", F.lit("10.0"), (F.col("id") / 250).cast("int"), F.col("id") % 250).alias("entity"))
    assert pii.assign_surrogates(many, "k").select("surrogate").distinct().count() == 3000


def test_each_kind_is_found_in_a_text_with_nothing_else(spark):
    titles = "Mr Herr Monsieur Señor Sr Господин Mrs Ms Miss Frau Madame Mme Señora Sra Госпожа".split()
    texts = [f"so {title} Dupont da" for title in titles] + ["key " + "abcdef" * 6]  # a made-up key without digits
    rows = pii.replace_entities(frame(spark, texts), "secret").collect()
    assert len(rows) == len(texts) and not [r.text for r in rows if "Dupont" in r.text or "abcdef" * 6 in r.text]


def test_each_written_form_is_found_whole(spark):
    # made-up numbers, keys and names
    found = ["(555) 123-4567", "555-123-4567", "030 12345678", "+49 (0)30 12345678", "+33 1 23 45 67 89", "01 23 45 67 89",
             "0049 30 12345678", "3782 822463 10005", "4111-1111-1111-1111", "ab12" * 64, "Mr. McDonald", "Mr. O'Brien",
             "Mr. J. Smith", "Frau Müller-Lüdenscheid", "Frau von der Leyen", "Herr Dr. Klein", "Señor Juan Carlos García"]
    plain = ["01.02.2024 12:30", "2024-01-02 10:11:12", "3.0123456789", "978-3-16-148410-0", "100 000 000"]
    rows = frame(spark, [f"so {t}, da" for t in found + plain]) \
        .select("doc_id", F.regexp_extract_all("text", F.lit(pii.ANY), F.lit(0)).alias("found")).collect()
    assert {r.doc_id: r.found for r in rows} == dict(enumerate([[t] for t in found] + [[] for _ in plain]))
    kept = pii.replace_entities(frame(spark, [f"so {t}, da" for t in found]), "secret").collect()
    assert len(kept) == len(found) and not [r.text for r in kept if found[r.doc_id].split()[-1] in r.text]


def test_endless_repetitions_are_read_without_a_deep_stack(spark):
    n = 100_000  # made-up names, addresses and numbers
    texts = ["Mail a@" + "x." * n + "org", "Herr " + "A. " * n + "Klein", "Herr Eva" + "-Eva" * n, "Herr" + " Klein" * n, "Herr " + "A." * n + " Klein",
             "Herr " + "Dr. " * n + "Klein", "Herr " + "von " * n + "Klein", "a@" + "x1." * n, "1." * n, "12 " * n, "0 / 1" * n, "DE12 " * n, "(030) " * n]
    rows = {r.doc_id: r.text for r in pii.replace_entities(frame(spark, texts), "secret").collect()}
    assert len(rows) == len(texts) and not [i for i in range(1, 7) if "Klein" in rows[i] or "Eva" in rows[i]]


def test_capitals_long_names_and_mixed_case_keys(spark):
    key = "aB12" * 10  # a made-up key
    texts = ["MR. SMITH said", "FRAU KLEIN da", "Señora Ana Berta Carla Dora Elsa Flor da", f"so {key} da", "a@x.com.1b.5", "MS Word"]
    rows = {r.doc_id: r.text for r in pii.replace_entities(frame(spark, texts), "secret").collect()}
    assert "SMITH" not in rows[0] and "KLEIN" not in rows[1] and not re.search("Berta|Elsa|Flor", rows[2]) and rows[5] == texts[5]
    shape = lambda t: re.sub("[A-F]", "X", re.sub("[a-f]", "x", re.sub(r"\d", "9", t[3:43])))
    assert rows[3] != texts[3] and shape(rows[3]) == shape(texts[3]) and "x.com" not in rows[4]


def test_mentions_of_one_entity_agree_in_their_own_format(spark):
    # made-up people and numbers
    texts = ["Frau Eva Klein|Frau Klein|Frau Anna Klein|Herr Dr. Klein|Mr. J. KLEIN|Frau Eva Groß",
             "4111 1111 1111 1111|4111111111111111|4111-1111-1111-1111",
             "+49 (0)30 12345678|+49 30 1234-5678|0049 30 12345678|+493012345678",
             "(555) 123-4567|555-123-4567|+1 555 123 4567", "DE89 3704 0044 0532 0130 00|DE89370400440532013000"]
    rows = {r.doc_id: r.text.split("|") for r in pii.replace_entities(frame(spark, texts), "secret").collect()}
    eva, short, anna, doctor, capitals, other = (t.split() for t in rows[0])
    assert eva[2] == short[1] == anna[2] == doctor[2] == capitals[2].capitalize() != other[2] and capitals[2].isupper()
    assert eva[1] == other[1] != anna[1] and doctor[:2] == ["Herr", "Dr."] and capitals[1] != "J."
    for i in range(1, 5):
        before = texts[i].split("|")
        shape = [["".join("9" if c.isdigit() else c for c in t) for t in row] for row in (before, rows[i])]
        assert shape[0] == shape[1]
        signs = [re.sub(r"\(0\)|\W", "", t) for t in rows[i]]
        assert len({t[-10:] for t in signs}) == 1 and signs[0] != re.sub(r"\(0\)|\W", "", before[0])
    assert rows[2][0].startswith("+49 (0)") and rows[2][2].startswith("0049 ") and rows[3][2].startswith("+1 ")


def test_shingle_classes_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(5)
    texts = list(ODD)
    for _ in range(12):
        words = [str(draw.randrange(10_000)) for _ in range(draw.choice([5, 30, 80]))]
        for changes in (0, 0, 1, 2, 4):
            copy = list(words)
            for _ in range(changes):
                copy[draw.randrange(len(copy))] = "new" + str(draw.random())
            texts.append(" ".join(copy).upper() if changes == 1 else " ".join(copy))
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    label[i] = min(label[i], label[j])
    got = shingle_join.near_duplicates(frame(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in got] == [(len(s), n) for s, n in zip(sets, label)]
    assert shingle_join.near_duplicates(frame(spark, texts).limit(0)).count() == 0


def test_large_families_are_compared_in_blocks(spark):
    texts = [" ".join(f"w{k}" if k != i else f"other{i}" for k in range(60)) for i in range(30)]
    sets = frame(spark, texts).select("doc_id", "text")
    found = shingle_join.near_duplicates(sets).select("component_id").distinct().collect()
    assert [r[0] for r in found] == [0]


def test_nearest_vectors_equal_a_full_comparison(spark):
    draw = np.random.default_rng(1)
    vectors = draw.integers(-9, 9, (400, 6))
    vectors[50:60] = vectors[0]
    df = spark.createDataFrame([(i, [int(x) / 256 for x in v]) for i, v in enumerate(vectors)]
                               + [(1000, None), (1050, [float("nan")] * 6)], "vec_id bigint, e array<double>")
    got = metric_tree.top_k(df.withColumn("v", metric_tree.quantise("e")), "vec_id", "v", F.col("vec_id") % 50 == 0,
                            tree_size=90, query_block=3).collect()
    want = {(q, k + 1, i, s) for q in range(0, 400, 50) for k, (s, i) in enumerate(sorted(
        ((int(vectors[i] @ vectors[q]), i) for i in range(400) if i != q), key=lambda x: (-x[0], x[1]))[:5])}
    assert {tuple(r) for r in got} == want


def test_tree_search_rules_out_far_pages_and_keeps_large_products_exact():
    draw = np.random.default_rng(2)
    centers = draw.integers(-4000, 4000, (40, 8))
    vectors = np.repeat(centers, 100, axis=0) + draw.integers(-9, 9, (4000, 8))
    for scale in (1, 30_000):  # the second gives products beyond the exact range of doubles
        scaled = vectors * scale + draw.integers(0, 2, vectors.shape)
        tree = metric_tree.MTree(np.arange(4000), scaled)
        offered = []
        offer = metric_tree.Nearest.offer
        metric_tree.Nearest.offer = lambda self, asked, scores, ids: (offered.append(scores.size), offer(self, asked, scores, ids))
        try:
            found = tree.search(np.arange(0, 4000, 500), scaled[::500], 3)
        finally:
            metric_tree.Nearest.offer = offer
        assert sum(offered) < 8 * 4000 / 2
        for i, q in enumerate(range(0, 4000, 500)):
            full = sorted(((-int(sum(int(a) * int(b) for a, b in zip(v, scaled[q]))), j) for j, v in enumerate(scaled) if j != q))[:3]
            assert list(zip((-found.scores[i]).tolist(), found.ids[i].tolist())) == full


def test_archive_returns_every_record_and_is_the_same_each_time(spark, tmp_path):
    pages = [None, "", "short", "é" * 600, "same" * 400, "same" * 400, "same" * 400, "short"]
    df = spark.createDataFrame([(i, None if i == 1 else f"http://x/{i} \n", h) for i, h in enumerate(pages)],
                               "page_id bigint, url string, html string")
    sums = []
    for name in ("one", "two"):
        root = str(tmp_path / name)
        warc.write(df, root, "page_id", "url", "html", file_bytes=300)
        sums.append(sorted(tuple(r) for r in spark.read.parquet(f"{root}/manifest").collect()))
    assert sums[0] == sums[1] and len(sums[0]) > 1 and len(os.listdir(f"{root}/data")) >= len(sums[0])
    for r in warc.read(spark, root).collect():
        raw = (pages[r.key] or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 6) if r.key in (4, 5) else ("response", None))


@pytest.fixture(scope="module")
def languages(spark):
    draw = random.Random(2)
    rows = [(i, " ".join("".join(draw.choices("abcde" if i % 2 else "vwxyz", k=5)) for _ in range(40)), "ab" if i % 2 else "yz")
            for i in range(60)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string")


def test_language_of_held_out_and_odd_texts(spark, languages):
    model = language_id.train(languages.where("doc_id < 40"))
    rows = language_id.predict(languages.where("doc_id >= 40").withColumnRenamed("lang", "known"), model).collect()
    assert rows and all(r.lang_pred == r.known for r in rows)
    odd = language_id.predict(frame(spark, ["", None, "12 !", "aabb"]), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in odd] == ["und", "und", "und", "ab"]


def test_mixture_meets_its_targets(spark, languages):
    rates = mixing.with_rates(languages, language_id.train(languages), targets=[3.0, 1.0])
    sums = dict(rates.groupBy("domain").agg(F.sum(F.col("rate") * F.col("tokens"))).collect())
    assert sums["ab"] / sums["yz"] == pytest.approx(3, rel=0.02)
    assert mixing.mix(languages, rates).columns == languages.columns
    with pytest.warns(UserWarning, match="misses its targets"):  # no document may come less than once
        mixing.with_rates(languages, language_id.train(languages), targets=[9.0, 1.0], tokens=800.0, least=1.0)


def test_classifiers_score_held_out_texts(spark):
    draw = random.Random(4)
    def text(bad):
        words = ["".join(draw.choices("aeioulnrst", k=6)) for _ in range(80)]
        return " ".join(w + "##" if bad else w for w in words) + (" grobian" if bad else "")
    df = spark.createDataFrame([(i, text(i % 4 == 0)) for i in range(200)] + [(900, None), (901, "")], "doc_id bigint, text string")
    labels = spark.range(150).select(F.col("id").alias("doc_id"), (F.col("id") % 4 == 0).cast("int").alias("toxic"),
                                     (F.col("id") % 4 != 0).cast("int").alias("quality"))
    # columns named like the labels change nothing
    df = df.withColumns({"quality": F.lit("x"), "toxic": F.lit("x"), "label": F.lit("x"), "key": F.lit("x")})
    good = quality_classifier.score(df, quality_classifier.train(df, labels)).collect()
    mean = toxicity.score(df, toxicity.train(df, labels)).collect()
    assert all(0 <= r.score <= 1 for r in good + mean)
    assert all((r.score >= 0.5) == (r.doc_id % 4 != 0) for r in good if r.doc_id < 200)
    assert all((r.score >= 0.5) == (r.doc_id % 4 == 0) for r in mean if r.doc_id < 200)
