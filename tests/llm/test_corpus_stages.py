"""What the first stages of the corpus pipeline keep.  All texts are made up for the tests."""

import random

from corpus_pipeline import keep_prose, one_of_each


def test_prose_stays_once_with_its_own_columns(spark):
    draw = random.Random(8)
    prose = [" ".join("".join(draw.choices("aeioulnrst", k=5)) for _ in range(120)) for _ in range(3)]
    texts = [prose[0], prose[1], prose[0], prose[0] + " end", prose[2], "too short", None, "", "# $ " * 100]
    # columns named like the stage's own results
    docs = spark.createDataFrame([(i, t, 7, False, "w") for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, n_words int, kept boolean, _w string")
    good = keep_prose(spark, docs, "")
    assert good.columns == docs.columns
    assert sorted(tuple(r) for r in good.collect()) == [(i, texts[i], 7, False, "w") for i in range(5)]
    left = one_of_each(spark, good, "")
    assert sorted(tuple(r) for r in left.collect()) == [(i, texts[i], 7, False, "w") for i in (0, 1, 4)]
    assert keep_prose(spark, docs.limit(0), "").count() == 0
