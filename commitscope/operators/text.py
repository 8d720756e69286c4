"""Word counts, sentence splitting and word replacement over book lines.

Sentences run across lines and files.  Instead of concatenating a whole
book, each line's position in its book's sentence sequence comes from a
running count of dots (`commitscope.operators.ordered`); a line then knows
which sentence each of its pieces belongs to, and only the pieces of the
wanted sentences are gathered.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commitscope.operators.ordered import position_within
from commitscope.sources.text import text_files

# Every ASCII punctuation character: !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~
ASCII_PUNCT = r"[!-/:-@\[-`{-~]"
# Lines whose dots are counted together before sentences are put in order.
BLOCK_LINES = 10_000


def top_words(lines: DataFrame, k: int = 10) -> DataFrame:
    """The `k` most frequent words: lower-cased, ASCII punctuation deleted,
    split on spaces and tabs; ties to the greater word."""
    clean = F.regexp_replace(F.lower(F.col("line")), ASCII_PUNCT, "")
    words = text_files(lines).select(F.explode(F.split(clean, "[ \t]", -1)).alias("word")) \
        .where(F.col("word") != "")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count")) \
        .orderBy(F.desc("count"), F.desc("word")).limit(k).select("count", "word")


def split_sentences(lines: DataFrame, first: int = 7, block_lines: int = BLOCK_LINES) -> DataFrame:
    """The first `first` sentences of each book: the `.txt` lines in reading
    order joined without separator and split at every dot; the empty piece
    after a final dot does not count; spaces and tabs trimmed.

    Dots are first counted in blocks of lines, and only the blocks in which a
    wanted sentence may begin are put in order."""
    kept = text_files(lines).select("book", "file_name", "line_no", "line",
                                    (F.length("line") - F.length(F.replace(F.col("line"), F.lit("."), F.lit(""))))
                                    .alias("_dots"), F.floor(F.col("line_no") / block_lines).alias("_block"))
    block = ["book", "file_name", "_block"]
    earlier = Window.partitionBy("book").orderBy("file_name", "_block").rowsBetween(Window.unboundedPreceding, -1)
    opening = kept.groupBy(*block).agg(F.sum("_dots").alias("_n")).select(
        *block, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_n").over(Window.partitionBy("book")).alias("_total")).where(F.col("_before") < first)
    counted = position_within(kept.join(opening.drop("_before"), block).drop("_block"), ["book"], ["file_name", "line_no"],
                              name="_i", running_sums={"_through": F.col("_dots")})
    start = F.col("_through") - F.col("_dots")
    near = counted.where(start < first)
    pieces = near.select("book", "_total", "_i", start.alias("_start"),
                         F.posexplode(F.split("line", r"\.", -1)).alias("_j", "_piece")) \
        .withColumn("_s", F.col("_start") + F.col("_j")).where(F.col("_s") < first)
    grouped = pieces.groupBy("book", "_total", "_s").agg(
        F.array_sort(F.collect_list(F.struct("_i", "_j", "_piece"))).alias("_parts"))
    text = F.array_join(F.transform("_parts", lambda p: p["_piece"]), "")
    joined = grouped.select("book", "_s", "_total", text.alias("_text"))
    # the piece after the last dot counts unless it is empty after a dot
    keep = (F.col("_s") < F.col("_total")) | (F.col("_text") != "") | (F.col("_total") == 0)
    return joined.where(keep).select("book", (F.col("_s") + 1).cast("int").alias("sentence_no"),
                                     F.btrim(F.col("_text"), F.lit(" \t")).alias("sentence"))


DELIMITER = r'[\s,."\\]'


def replace_word(lines: DataFrame, old: str = "i", new: str = "I") -> DataFrame:
    """Rewrite `old` to `new` where it stands between delimiters (line edge,
    white space, comma, dot, double quote, backslash).  Matches consume their
    delimiters, so of `i i` only the first changes."""
    pattern = f"(^|{DELIMITER}){re.escape(old)}($|{DELIMITER})"
    repl = "$1" + new.replace("\\", "\\\\").replace("$", "\\$") + "$2"
    return text_files(lines).select("book", "file_name", "line_no",
                                    F.regexp_replace("line", pattern, repl).alias("line"))
