"""The operators applied to a folder of tables, each with a compact result.

Every function takes (spark, sf_dir), where sf_dir holds one <name>.parquet
for each table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerhouse.llm import (
    bpe,
    centroids,
    class_ngrams,
    language_id,
    line_dedup,
    mixing,
    near_dup,
    quality_model,
    quality_rules,
    secret_scan,
    token_alignment,
    top_k,
    warc,
)
from layerhouse.session import stored
from layerhouse.sources.staging import table_path

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


def secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in each document: counts by kind, the places of all of them, and
    a digest of those with a known form."""
    found = secret_scan.secret_spans(_table(spark, sf_dir, "documents"))

    def places(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: s["kind"] != "novel")
    return found.select(
        "doc_id", *map(count, ("assign", "access", "hex")), F.sha2(places(known), 256).alias("base_sha256"), places(F.col("spans")).alias("spans")
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the records of all pages say after they were written to archives and read back."""
    index = warc.write_archive(_table(spark, sf_dir, "pages"))
    return warc.read_archive(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches, among all vectors, of every fiftieth one."""
    vectors = _table(spark, sf_dir, "embeddings")
    return top_k.nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the decoded text."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], WORD_BPE)
    return bpe.decode(bpe.encode(_table(spark, sf_dir, "documents"), file), file).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures of each document and whether the adaptive rules keep it."""
    return quality_rules.judged(_table(spark, sf_dir, "documents"))


def mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's topic, sampling probability and whether it is sampled."""
    return mixing.mixed_documents(_table(spark, sf_dir, "documents")).drop("copy")


def page_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every page, with the evidence's confidence."""
    return language_id.page_languages(_table(spark, sf_dir, "pages"), _table(spark, sf_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's class of near-duplicates, named by its smallest doc_id."""
    return near_dup.near_duplicates(_table(spark, sf_dir, "documents")).select("doc_id", "class_id", "stands")


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many lines each document has and loses, and a digest of what is left."""
    docs = _table(spark, sf_dir, "documents")
    lines = F.size(F.split(F.coalesce("text", F.lit("")), "\n")).cast("long")
    return line_dedup.drop_repeated_lines(docs.select("doc_id", "text", lines.alias("n_lines"))).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )


def quality_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality score of every document, learned from two thirds of the labels."""
    scores = quality_model.quality_scores(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How each document's tokens in two vocabularies correspond, and how common
    its links between them are in all documents."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_BPE, PIECE_BPE)]
    grouped = token_alignment.token_groups(_table(spark, sf_dir, "documents"), *files)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    short = stored(grouped.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "links", digest), "token_groups")
    counted = token_alignment.link_counts(short, *files)
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def vector_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cluster of every vector, with a digest of the cluster's centroid."""
    found = centroids.with_inertia(*centroids.clustered(_table(spark, sf_dir, "embeddings")))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")


def text_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The probability of every document by a model of six sevenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = _table(spark, sf_dir, "documents")
    model = class_ngrams.trained(docs.where(~held_out))
    scores = class_ngrams.scored(docs, model)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score", "perplexity"
    )
