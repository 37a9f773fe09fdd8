"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, tables) and returns a table; ``run`` writes every result
and reads it back as the documents of the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtally.llm import disclosure, mixing, near_duplicates, packing, quality
from logtally.llm.encoding import default_tokenizer_file
from logtally.llm.storage import stored
from logtally.session import new_run_dir
from logtally.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.good_documents(docs, quality.learn_quality(docs, read_table(spark, tables, "labels")))


def one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs, new_run_dir(spark, "near_duplicates"))


def private(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents with personal data and the terms that disclose it hidden."""
    return disclosure.sanitised_documents(docs, new_run_dir(spark, "personal_data"))


def mixed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents with toxic ones thinned out to their target weight."""
    labels = read_table(spark, tables, "labels")
    return mixing.thinned_documents(docs, labels, new_run_dir(spark, "mixing"), default_tokenizer_file())


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Training sequences of 4096 tokens: each piece of a document with its ids and place."""
    return packing.training_sequences(docs, new_run_dir(spark, "packing"), default_tokenizer_file())


STAGES = [
    ("quality classifier", good_quality),
    ("near-duplicates", one_of_each),
    ("personal data", private),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, tables, "documents")
    folder = new_run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, tables), f"{folder}/{number}")
    return docs
