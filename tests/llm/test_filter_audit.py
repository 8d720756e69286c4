"""The filter audit against removing documents one filter after the other.

All texts and labels are made up for the tests.
"""

import itertools
import random
import re

from commitscope.llm import filter_audit


def test_every_order_equals_its_plain_run(spark):
    draw = random.Random(8)
    odd = [None, "", " \n", "one", "ÄÖ É", "x" * 30_000, "la " * 20_000]
    words = [f"w{i}" for i in range(400)]
    pool = odd + [" ".join(draw.sample(words, draw.choice([150, 250]))) + draw.choice(["", " AB" * 20, " # "]) for _ in range(20)]
    docs = [(i, draw.choice(pool), draw.choice(["a", "b", None, ""]), "x") for i in range(150)]
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1, None])) for i in range(0, 150, 2)]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string, source string, part string")
    marks = spark.createDataFrame(labels + labels[:3], "doc_id bigint, quality int, toxic int")
    got = filter_audit.filter_orders(filter_audit.failure_counts(frame, marks)).collect()

    seen, facts, known = set(), [], {i: (q, t) for i, q, t in labels}
    for i, text, source, _ in docs:
        text = text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(w) < 200, "B": 100 * len(set(w)) < 50 * len(w), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                 "D": bool(re.search("[#$%&*|]", text)), "E": text in seen}
        seen.add(text)
        facts.append((source or "", {f for f, bad in fails.items() if bad}, *known.get(i, (0, 0))))
    want = {}
    for part in {f[0] for f in facts}:
        own, gains = [f for f in facts if f[0] == part], dict.fromkeys("ABCDE", 0)
        for order in itertools.permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                out = [x for x in left if f in x[1]]
                left = [x for x in left if f not in x[1]]
                gains[f] += len(out)
                want[part, "".join(order), step] = [
                    len(left), len(out), sum(f in x[1] for x in own) - len(out), sum(x[1] == {f} for x in own),
                    sum(x[2] == 1 for x in out), sum(x[3] == 1 for x in out)]
        for (p, order, step), row in want.items():
            if p == part:
                row.append(gains[order[step - 1]])
    assert len(got) == len(want) and {tuple(r[:3]): list(r[3:]) for r in got} == want


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, source string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert filter_audit.filter_orders(filter_audit.failure_counts(docs, labels)).count() == 0
