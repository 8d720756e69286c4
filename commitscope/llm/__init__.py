"""Operators that prepare a text corpus for training language models.

Each module holds one operator with a general interface on DataFrames;
:mod:`commitscope.llm.jobs` applies them to stored tables.
"""
