"""Jobs over the stored book text (`book_lines`)."""

from __future__ import annotations

from commitscope.operators import text as ops
from commitscope.sources import text as src
from commitscope.sources.tables import read_table


def _lines(spark, root):
    return read_table(spark, root, "book_lines")


def read_text_corpus(spark, root):
    return src.read_text_corpus(_lines(spark, root))


def top_words(spark, root):
    return ops.top_words(_lines(spark, root))


def split_sentences(spark, root):
    return ops.split_sentences(_lines(spark, root))


def replace_word(spark, root):
    return ops.replace_word(_lines(spark, root))
