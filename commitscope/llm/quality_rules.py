"""Rule-based quality filter, evaluated as a short-circuit cascade.

`text_counts` derives word, symbol and repetition counts of each text with
built-in functions.  `rule_order` measures every rule's running time and
rejection rate on a small sample and puts the rules in descending order of
rejections per second; `verdict` tests them in that order, so that most
rejected rows never reach the expensive rules.  The order changes
only the cost; the verdict is the same for every order.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HAS_WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[^#*$%&|<>]+"
# Rows on which running times and rejection rates are measured.
SAMPLE_ROWS = 500
# Passes over the sample that make a rule's own time stand out from a job's start, and the least time told apart.
PASSES = 10
LEAST_SECONDS = 0.01


@dataclass(frozen=True)
class Rule:
    """`rejects` is true for rows that the rule turns down; null counts as false."""

    name: str
    rejects: Column


def _words(text: Column) -> Column:
    """Runs of characters other than space, tab, line feed, vertical tab, form feed and carriage return."""
    spaced = text
    for white in "\t\n\x0b\f\r":
        spaced = F.replace(spaced, F.lit(white), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def _once(df: DataFrame, keep: list[str], made: dict[str, Column]) -> DataFrame:
    """Columns `keep` and `made`, with `made` evaluated once per row.

    A plain projection would be merged with later projections and filters,
    which then repeat an expensive expression for each mention of its name.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*[c.alias(n) for n, c in made.items()]))))


def _covered(starts: Column) -> Column:
    """Number of words in the three-word windows that begin at the sorted positions `starts`."""
    zero = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last"))
    return F.aggregate(starts, zero, lambda s, i: F.struct(
        (s["n"] + F.least(F.lit(3), i - s["last"])).alias("n"), i.alias("last")), lambda s: s["n"])


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with the counts of its text column, which may be null (no words):

    n_words, word_chars (code points in words), n_symbols (characters of
    ``#*$%&|<>``), n_lines (lines with a word), n_dup_lines (those equal to an
    earlier line) and n_repeat_words (words in three-word windows that occur
    more than once in the text).  Windows are compared by 64-bit hash.
    Columns of `docs` with these names are replaced.
    """
    made = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
    kept = [c for c in docs.columns if c not in made]
    body = F.coalesce(F.col(text), F.lit(""))
    split = _once(docs, kept, {
        "_w": _words(body),
        "_lines": F.filter(F.split(body, "\n"), lambda line: line.rlike(HAS_WORD)),
        "n_symbols": F.length(F.regexp_replace(body, SYMBOLS, "")).cast("bigint")})
    window = F.when(F.size("_w") > 2, F.transform(
        F.sequence(F.lit(0), F.size("_w") - 3),
        lambda i: F.xxhash64(F.get("_w", i), F.get("_w", i + 1), F.get("_w", i + 2)))) \
        .otherwise(F.array().cast("array<bigint>"))
    hashed = _once(split, kept + ["n_symbols"], {
        "n_words": F.size("_w").cast("bigint"),
        "word_chars": F.length(F.array_join("_w", "")).cast("bigint"),
        "n_lines": F.size("_lines").cast("bigint"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
        "_h": window})
    # only texts with a repeated window need the sort that finds where it occurs
    placed = _once(hashed, kept + made[:-1], {"_p": F.when(
        F.size(F.array_distinct("_h")) < F.size("_h"),
        F.sort_array(F.transform("_h", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))})
    twice = F.filter("_p", lambda p, k: F.coalesce(p["h"] == F.get("_p", k - 1)["h"], F.lit(False))
                     | F.coalesce(p["h"] == F.get("_p", k + 1)["h"], F.lit(False)))
    starts = F.sort_array(F.transform(twice, lambda p: p["i"]))
    return _once(placed, kept + made[:-1], {
        "n_repeat_words": F.coalesce(_covered(starts), F.lit(0)).cast("bigint")})


def base_failed() -> Column:
    """Too short for prose, or mostly repeated phrases."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def prose_rules(text: str = "text") -> list[Rule]:
    """Rules for running prose, on the columns of `text_counts` and the text itself."""
    body, words = F.col(text), F.col("n_words")
    capitals = F.length(F.regexp_replace(body, r"\P{Lu}+", ""))
    letters = F.length(F.regexp_replace(body, r"\P{L}+", ""))
    return [
        Rule("symbols", 10 * F.col("n_symbols") > words),
        # a header that returns as a footer is no fault
        Rule("duplicate lines", (F.col("n_dup_lines") > 3) & (10 * F.col("n_dup_lines") > 3 * F.col("n_lines"))),
        Rule("word length", (F.col("word_chars") < 2 * words) | (F.col("word_chars") > 15 * words)),
        Rule("capitals", 2 * capitals > letters),
        Rule("letters", 10 * letters < 6 * F.col("word_chars")),
    ]


def _seconds(rows: DataFrame, test: Column) -> float:
    """Time of a job that evaluates `test` on all rows; the shorter of two runs, since the first compiles it."""
    took = []
    for _ in range(2):
        began = time.perf_counter()
        rows.agg(F.count_if(test)).first()
        took.append(time.perf_counter() - began)
    return min(took)


def rule_order(docs: DataFrame, rules: list[Rule], sample_rows: int = SAMPLE_ROWS, passes: int = PASSES) -> list[Rule]:
    """`rules` by falling rejections per second, as measured on at most `sample_rows` rows.

    A rule's time is that of `passes` passes over the sample, less the time of
    a job that tests nothing.  Ties keep their order.
    """
    sample = docs.limit(sample_rows).persist()
    try:
        if len(rules) < 2 or not sample.count():
            return list(rules)
        rejected = sample.agg(*[F.count_if(rule.rejects) for rule in rules]).first()
        often = sample.select("*", F.explode(F.sequence(F.lit(1), F.lit(passes))).alias("_pass"))
        idle = _seconds(often, F.lit(False))
        gain = [n and n / max(_seconds(often, rule.rejects) - idle, LEAST_SECONDS) for n, rule in zip(rejected, rules)]
        return [rules[i] for i in sorted(range(len(rules)), key=lambda i: -gain[i])]
    finally:
        sample.unpersist()


def verdict(rules: list[Rule]) -> Column:
    """False where any rule rejects; a rule is evaluated only if no earlier one rejected the row."""
    chain = F.when(F.lit(False), False)
    for rule in rules:
        chain = chain.when(rule.rejects, False)
    return chain.otherwise(True)


def quality_verdicts(docs: DataFrame, text: str = "text", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """`docs` with the counts of its texts, `base_failed` and `kept`.

    Rules are ordered by what they cost and reject on a bounded sample; every
    row gets a verdict.  Null and empty texts fail.
    """
    ordered = rule_order(text_counts(docs.limit(sample_rows), text), prose_rules(text), sample_rows)
    return text_counts(docs, text).withColumn("base_failed", base_failed()) \
        .withColumn("kept", verdict([Rule("base", F.col("base_failed")), *ordered]))
