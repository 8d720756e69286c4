"""Prepare a document corpus for training: filter, deduplicate, protect, mix and tokenise.

Every stage takes what its predecessor kept, written as Parquet and read
again, so that a failed run can be followed up from the last stage's files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitscope.llm import byte_bpe, language_id, mixing, pii, quality_rules, shingle_join
from commitscope.llm.jobs import vocabulary_path
from commitscope.session import job_folder
from commitscope.sources.tables import read_table


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, with their own columns whatever these are called."""
    names = [f"own{i}" for i in range(len(docs.columns))]
    verdicts = quality_rules.quality_verdicts(docs.toDF(*names), names[docs.columns.index("text")])
    return verdicts.where("kept").select(*names).toDF(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates, the one with the smallest id."""
    repeated = shingle_join.near_duplicates(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(repeated, "doc_id", "left_anti").select(*docs.columns)


def protect(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with surrogates for personal data and secrets."""
    return pii.replace_entities(docs, key="corpus surrogates")


def balance(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of small languages repeated towards their target weights; every document stays."""
    return mixing.mix(docs, mixing.with_rates(docs, language_id.train(docs), least=1.0))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return byte_bpe.encode(docs, vocabulary_path())


STAGES = [("quality rules", keep_prose), ("near duplicates", one_of_each), ("personal data", protect),
          ("language mixture", balance), ("token ids", tokenise)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    folder = job_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
