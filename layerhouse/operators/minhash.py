"""Near-duplicate pairs by MinHash locality-sensitive hashing.

Each document's word set gets ``bands * rows`` MinHash values (built-in
``xxhash64`` per word and seed, minimum over the words, all inside the JVM).
Documents of one group that agree on every value of at least one band become
candidates; candidates are verified with their exact Jaccard index, so no
false pair is returned. With 20 bands of 5 rows a pair at Jaccard 0.8 is a
candidate with probability 1 - (1 - 0.8^5)^20, about 0.9996.

Pairs are only ever formed inside one (group, band, band hash) bucket, never
across a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BANDS = 20
ROWS = 5


def word_set(text_col) -> F.Column:
    """Distinct lower-cased words of a text split on white space."""
    words = F.split(F.lower(text_col), r"\s+")
    return F.array_distinct(F.filter(words, lambda w: w != ""))


def _seeded_hash(seed: int):
    """One hash function of the MinHash family: xxhash64 of (word, seed)."""

    def h(word):
        return F.xxhash64(word, F.lit(seed))

    return h


def similar_pairs(
    docs: DataFrame,
    group: str,
    doc_id: str,
    words: str,
    threshold: float,
    bands: int = BANDS,
    rows: int = ROWS,
) -> DataFrame:
    """(group, id_a, id_b, similarity) for documents of one group whose word
    sets have Jaccard index >= ``threshold``; ``id_a < id_b``.

    ``docs`` has one row per document with a unique ``doc_id``.
    """
    signature = F.array(
        *[F.array_min(F.transform(F.col(words), _seeded_hash(seed))) for seed in range(bands * rows)]
    )
    band_keys = F.array(
        *[
            F.xxhash64(F.lit(b), F.slice(F.col("_sig"), b * rows + 1, rows))
            for b in range(bands)
        ]
    )
    buckets = (
        docs.where(F.size(F.col(words)) > 0)
        .select(group, doc_id, signature.alias("_sig"))
        .select(group, doc_id, F.posexplode(band_keys).alias("_band", "_bucket"))
    )
    a = buckets.alias("a")
    b = buckets.alias("b")
    candidates = (
        a.join(
            b,
            (F.col(f"a.{group}") == F.col(f"b.{group}"))
            & (F.col("a._band") == F.col("b._band"))
            & (F.col("a._bucket") == F.col("b._bucket"))
            & (F.col(f"a.{doc_id}") < F.col(f"b.{doc_id}")),
        )
        .select(
            F.col(f"a.{group}").alias(group),
            F.col(f"a.{doc_id}").alias("id_a"),
            F.col(f"b.{doc_id}").alias("id_b"),
        )
        .distinct()
    )
    wa = docs.select(F.col(doc_id).alias("id_a"), F.col(words).alias("_wa"))
    wb = docs.select(F.col(doc_id).alias("id_b"), F.col(words).alias("_wb"))
    inter = F.size(F.array_intersect("_wa", "_wb"))
    union = F.size(F.array_union("_wa", "_wb"))
    return (
        candidates.join(wa, "id_a")
        .join(wb, "id_b")
        .select(group, "id_a", "id_b", (inter / union).alias("similarity"))
        .where(F.col("similarity") >= threshold)
    )
