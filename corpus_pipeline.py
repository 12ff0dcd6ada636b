"""A corpus prepared for training, stage by stage.

Low-quality documents go, then lines that earlier documents hold, then all but
one of near-duplicate documents; the rest is mixed to target shares and encoded.
Each stage takes (spark, docs, sf_dir), where sf_dir is the folder of tables,
and works on all rows that the stage before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerhouse.llm import bpe, line_dedup, mixing, near_dup, quality_model
from layerhouse.session import stored
from layerhouse.sources.staging import table_path


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that the quality classifier rejects."""
    return quality_model.good_documents(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without lines that a document with a smaller id holds."""
    short = line_dedup.drop_repeated_lines(docs).drop("n_dropped")
    return short.withColumn("n_chars", F.length("text").cast("long"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_dup.one_of_each(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample in which sources, languages and topics have their target shares."""
    return mixing.sampled_documents(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, ids): token ids as little-endian unsigned 32-bit integers."""
    return bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", good_documents),
    ("lines", new_lines),
    ("near duplicates", distinct_documents),
    ("mixture", mixed_documents),
    ("tokens", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the documents of ``sf_dir``, each stored before the next."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
