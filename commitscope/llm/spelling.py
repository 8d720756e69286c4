"""Groups of spelling variants: words one edit apart, found by walking a trie level by level.

The trie is a table of edges, one Parquet folder per level.  A state is a pair
of nodes whose prefixes are one edit apart: the prefix of a word up to some
position, and the node that the walk has reached.  All words with that prefix
share the state.  Each level joins the states with the edges, so that both
sides move on by the same letter, and adds the states that start with an edit
there.  States whose nodes both end a word are neighbours.

Walks end at `longest` letters.  Longer words, which are few, are compared by
the places where they differ: two words are one edit apart if some place has
equal text before it and equal text after it.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitscope.session import checkpoint_root, job_folder

LEAST_LETTERS = 7
LEAST_COUNT = 2
LONGEST = 40
# One in so many words of a document loses a letter, which gives clean text variants to find.
DAMAGE = 31
FORM_RATIO = 10
HELD_WORDS = 500_000


def word_counts(docs: DataFrame, key: str = "doc_id", text: str = "text", letters: int = LEAST_LETTERS,
                damage: int = DAMAGE) -> DataFrame:
    """Occurrences `n` of each `word` of at least `letters` letters in all texts, with A-Z in lower case.

    A word's CRC-32 together with its document's key decides whether it loses
    a letter there, and which.  Null texts have no words; a null key counts as
    an empty one.
    """
    def table(found: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    def count(batches):
        runs, held = re.compile("[a-zÀ-ÿ]{%d,}" % letters), Counter()
        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1)):
                raw = (text.as_py() or "").encode("utf-8", "replace").lower().decode()
                start = zlib.crc32(f"{key.as_py() or ''}:".encode())
                for word, n in Counter(runs.findall(raw)).items():
                    h = zlib.crc32(word.encode(), start)
                    if h % damage == 0:
                        at = h % len(word)
                        word = word[:at] + word[at + 1:]
                        if len(word) < letters:
                            continue
                    held[word] += n
                if len(held) > HELD_WORDS:
                    yield table(held)
                    held.clear()
        yield table(held)

    return docs.select(F.col(key).cast("string"), F.col(text)).mapInArrow(count, "word string, n bigint") \
        .groupBy("word").agg(F.sum("n").alias("n"))


def _write_trie(words: DataFrame, folder: str) -> int:
    """Write the trie's edges by level and return the number of levels."""
    prefix = lambda end: F.substring(F.col("word"), F.lit(1), end)
    nodes = words.select("word", "n", F.explode(F.sequence(F.lit(1), F.length("word"))).alias("level")) \
        .select("level", prefix(F.col("level")).alias("node"), F.when(F.col("level") == F.length("word"), F.col("n")).alias("n")) \
        .groupBy("level", "node").agg(F.max("n").alias("n"))
    nodes.select("level", F.substring("node", F.lit(1), F.col("level") - 1).alias("parent"), F.right("node", F.lit(1)).alias("letter"),
                 "node", "n").repartition("level", F.pmod(F.xxhash64("parent"), F.lit(32))).write.partitionBy("level").parquet(folder)
    return words.agg(F.coalesce(F.max(F.length("word")), F.lit(0))).first()[0]


def trie_neighbours(words: DataFrame) -> DataFrame:
    """Pairs (a, b) of words (word, n) one edit apart, each once, with their counts `a_n` and `b_n`."""
    spark, folder = words.sparkSession, job_folder(words.sparkSession, "spelling")
    levels = _write_trie(words, f"{folder}/edges")
    edge_schema = "parent string, letter string, node string, n bigint, level int"
    schema = "a string, b string, a_n bigint, b_n bigint"
    edges = spark.read.schema(edge_schema).parquet(f"{folder}/edges") if levels else spark.createDataFrame([], edge_schema)
    side = lambda df, name: df.select(F.col("parent").alias(name), "letter", F.col("node").alias(f"{name}_to"), F.col("n").alias(f"{name}_n"))
    for level in range(1, levels + 1):
        here = edges.where(F.col("level") == level)
        # one letter instead of another: two edges of one node, at most one pair for each two letters
        swapped = side(here, "a").join(side(here, "b").withColumnRenamed("letter", "other"), F.col("a") == F.col("b")) \
            .where("letter < other").select(F.col("a_to").alias("a"), F.col("b_to").alias("b"), "a_n", "b_n")
        # one letter more; after an equal letter the same pair comes from the edit before it
        above = edges.where(F.col("level") == level - 1).select(F.col("node").alias("parent"), F.col("n").alias("b_n"))
        longer = here.join(above, "parent").where(F.right("parent", F.lit(1)) != F.col("letter")) \
            .select(F.col("node").alias("a"), F.col("parent").alias("b"), F.col("n").alias("a_n"), "b_n")
        if level == 1:
            longer = here.select(F.col("node").alias("a"), F.lit("").alias("b"), F.col("n").alias("a_n"), F.lit(None).cast("bigint").alias("b_n"))
        states = swapped.unionByName(longer)
        if level > 1:
            before = spark.read.schema(schema).parquet(f"{folder}/states/level={level - 1}").select("a", "b")
            near = edges.where(F.col("level").isin(level - 1, level))
            states = states.unionByName(before.join(side(here, "a"), "a").join(side(near, "b"), ["b", "letter"])
                                        .select(F.col("a_to").alias("a"), F.col("b_to").alias("b"), "a_n", "b_n"))
        states.write.parquet(f"{folder}/states/level={level}")
    if not levels:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/states").select("a", "b", "a_n", "b_n") \
        .where("a_n is not null and b_n is not null")


def _places(words: DataFrame) -> DataFrame:
    """For each place of a word, hashes of the text before it, after it and from it on, as arrays."""
    def hashed(batches):
        for batch in batches:
            rows = []
            for word in batch.column(0).to_pylist():
                letters = np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
                power = np.cumprod(np.full(len(letters) + 1, 0x9E3779B97F4A7C15, np.uint64))
                ahead = np.append(np.uint64(0), np.cumsum(letters * power[:-1]))
                inverse = np.cumprod(np.full(len(letters) + 1, pow(0x9E3779B97F4A7C15, -1, 1 << 64), np.uint64))
                rest = (ahead[-1] - ahead) * inverse
                rows.append((ahead.view(np.int64), rest.view(np.int64)))
            yield pa.RecordBatch.from_arrays([*batch.columns, *[pa.array([r[i] for r in rows], pa.list_(pa.int64())) for i in (0, 1)]],
                                             ["word", "n", "ahead", "rest"])
    return words.mapInArrow(hashed, "word string, n bigint, ahead array<bigint>, rest array<bigint>")


def long_neighbours(words: DataFrame, longest: int) -> DataFrame:
    """Pairs as `trie_neighbours` gives them, of which one word at least has more than `longest` letters."""
    places = _places(words.where(F.length("word") >= longest)).select(F.xxhash64("word").alias("id"), "ahead", "rest").checkpoint()
    at = places.select("id", "rest", F.posexplode("ahead").alias("i", "before"))
    cut = at.select("id", "before", F.get("rest", F.col("i")).alias("after"))
    hole = at.select("id", "before", F.get("rest", F.col("i") + 1).alias("after")).where("after is not null")
    one, other = hole.withColumnRenamed("id", "one"), hole.unionByName(cut).withColumnRenamed("id", "other")
    pairs = one.join(other, ["before", "after"]).where("one <> other").select("one", "other").distinct()
    named = words.where(F.length("word") >= longest).select(F.xxhash64("word").alias("id"), "word", "n")
    side = lambda key, name: named.select(F.col("id").alias(key), F.col("word").alias(name), F.col("n").alias(f"{name}_n"))
    same = F.length("a") == F.length("b")
    return pairs.join(side("one", "a"), "one").join(side("other", "b"), "other") \
        .where((F.length("a") > F.length("b")) | (same & (F.col("a") < F.col("b")))) \
        .where(F.length("a") > longest).select("a", "b", "a_n", "b_n")


def variants(words: DataFrame, longest: int = LONGEST, ratio: int = FORM_RATIO) -> DataFrame:
    """Per word its `form`, the most frequent neighbour if that is at least `ratio` times as frequent, and its `root`.

    `words` has distinct words with their counts `n`.  Of equally frequent
    neighbours the first in code-point order counts.  The root is where the
    forms lead to, the word itself if it has none.
    """
    checkpoint_root(words.sparkSession)
    pairs = trie_neighbours(words.where(F.length("word") <= longest)).unionByName(long_neighbours(words, longest))
    both = pairs.select(F.inline(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("m")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("m")))))
    best = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("m")).alias("m"), "near")).alias("best"))
    frequent = -F.col("best.m") >= ratio * F.col("n")
    found = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.m")).alias("form_n")).checkpoint()
    # each round doubles the way taken; counts grow on it, so it ends
    ways = found.where("form is not null").select("word", F.col("form").alias("root")).checkpoint()
    while True:
        next_way = ways.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if not ways.join(next_way, "root", "left_semi").limit(1).count():
            break
        ways = ways.join(next_way, "root", "left").select("word", F.coalesce("further", "root").alias("root")).checkpoint()
    return found.join(ways, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Variants among the words that occur at least twice in all texts."""
    checkpoint_root(docs.sparkSession)
    return variants(word_counts(docs, key, text).where(F.col("n") >= LEAST_COUNT).checkpoint())
