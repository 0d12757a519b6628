"""Prepare a text corpus for training: filter, identify languages, drop near duplicates, pack.

Each stage works on all documents that the one before kept. Its result is
written as Parquet and read again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelworks.llm import language, packing, quality_rules, similarity_join
from parcelworks.llm.common import materialize, table
from parcelworks.llm.tokens import read_tokenizer


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are too short, repeat themselves or hold unusually much junk for their language and source."""
    return quality_rules.good_documents(docs)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a recognizable language."""
    return language.in_known_languages(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return similarity_join.one_per_group(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of 2048."""
    return packing.pack_documents(docs, read_tokenizer())


STAGES = [
    ("quality_rules", keep_good_texts),
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
