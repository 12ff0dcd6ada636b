"""Near-duplicate documents by ProbMinHash signatures of weighted shingles.

A shingle is a run of five words; its weight is how often it occurs in the
text. Every shingle sends arrivals of a Poisson process, whose rate is its
weight, to random slots of a signature; each slot keeps its earliest arrival.
Two texts agree in a slot with the probability that is their probability
Jaccard index, and a shingle stops once its next arrival comes too late for
any slot. Runs of slots form bands. Texts that share a band are candidates,
and every link is verified by the exact Jaccard index of the shingle sets.

A line repeated many times outweighs the rest of a text, but hardly changes its
set. A text that repeats shingles so has a second signature, in which each of
them weighs one: its slots agree with the probability that is verified.

A large group makes few rows:

1. Equal texts are one node.
2. In each band bucket every text is compared with one leader, another one in
   each band, so a large group of near copies falls together at once.
3. Only buckets that still hold texts of several groups are searched for
   further links, in blocks of bounded size. Signatures rule out most pairs and
   the rest are compared exactly where they stand. A task returns no more links
   than it takes to connect its groups, so pages of one template, alike but not
   enough to link, return none however many they are. Comparing them still takes
   time that grows with their pairs in a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from layerhouse.llm.texts import mixed, shingles
from layerhouse.operators.components import linked_groups
from layerhouse.session import stored

BANDS = 26
ROWS = 6
#: Texts on each side of a block of signatures that one task compares.
BLOCK = 1024
#: Four standard errors of a signature's estimate.
SLACK = 0.13


def signature(hashes: np.ndarray, weights: np.ndarray, slots: int) -> np.ndarray:
    """The shingle that wins each slot. ``hashes`` must not be empty."""
    best = np.full(slots, np.inf)
    winner = np.zeros(slots, np.uint64)
    at_once = 1 + 4 * slots // len(hashes)
    clock = np.zeros(len(hashes))
    sent = 0
    while len(hashes):
        number = np.arange(sent + 1, sent + at_once + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        random = mixed(hashes[:, None] + number)
        gaps = -np.log1p((random >> np.uint64(11)) * -(2.0**-53)) / weights[:, None]
        times = clock[:, None] + np.cumsum(gaps, axis=1)
        slot = (mixed(random) % np.uint64(slots)).astype(np.int64)
        np.minimum.at(best, slot.ravel(), times.ravel())
        won = times == best[slot]
        winner[slot[won]] = np.broadcast_to(hashes[:, None], won.shape)[won]
        sent += at_once
        clock = times[:, -1]
        alive = clock < best.max()
        hashes, weights, clock = hashes[alive], weights[alive], clock[alive]
    return winner


def _signed(bands: int, rows: int):
    """Adds 32 bits of each slot's winner among equal weights, and the
    different hashes of the bands of both signatures."""
    place = np.arange(bands, dtype=np.uint64)

    def banded(won: np.ndarray) -> np.ndarray:
        key = place
        for row in won.reshape(bands, rows).T:
            key = mixed(key + row)
        return key.view(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks, buckets = [], []
            for text in batch["text"].to_pylist():
                hashes, counts = shingles(text)
                if not len(hashes):
                    marks.append(None)
                    buckets.append([])
                    continue
                won = signature(hashes, np.ones_like(counts), bands * rows)
                keys = banded(won)
                if counts.max() > 1:
                    keys = np.union1d(keys, banded(signature(hashes, counts, bands * rows)))
                marks.append(won.astype(np.uint32).tobytes())
                buckets.append(keys)
            yield pa.RecordBatch.from_arrays(
                [batch["content"], batch["doc_id"], pa.array(marks, pa.binary()), pa.array(buckets, pa.list_(pa.int64()))],
                ["content", "doc_id", "marks", "buckets"],
            )

    return run


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(text)[0].tobytes() for text in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["content"], pa.array(sets, pa.binary())], ["content", "shingles"])


@F.pandas_udf(DoubleType())
def jaccard(left: pd.Series, right: pd.Series) -> pd.Series:
    """Exact Jaccard index of two sets, packed as sorted 64-bit integers."""

    def one(a: bytes, b: bytes) -> float:
        both = np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), assume_unique=True)
        return len(both) / ((len(a) + len(b)) // 8 - len(both))

    return pd.Series([one(a, b) for a, b in zip(left, right)], dtype="float64")


def _across(threshold: float):
    """Links that connect texts of different groups in one pair of blocks."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        left, right = rows[rows["side"] == rows["low"]], rows[rows["side"] == rows["high"]]
        if len(left) and len(right) and rows["grp"].nunique() > 1:
            number = {group: i for i, group in enumerate(rows["grp"].unique())}
            own, groups = (np.array([number[g] for g in part["grp"]]) for part in (left, right))
            marks = np.stack([np.frombuffer(m, np.uint32) for m in right["marks"]])
            sets = [np.frombuffer(s, np.uint64) for s in right["shingles"]]
            names = right["content"].to_numpy()
            for i, (content, mark, packed) in enumerate(zip(left["content"], left["marks"], left["shingles"])):
                others = np.flatnonzero(groups != own[i])
                equal = (marks[others] == np.frombuffer(mark, np.uint32)).mean(axis=1)
                others = others[equal >= threshold - SLACK]
                if not len(others):
                    continue
                alike = similar(np.frombuffer(packed, np.uint64), [sets[j] for j in others]) >= threshold
                linked, first = np.unique(groups[others[alike]], return_index=True)
                found += [sorted((content, names[j])) for j in others[alike][first]]
                # Linked groups are one from now on.
                groups[np.isin(groups, linked)] = own[i]
                own[np.isin(own, linked)] = own[i]
        return pd.DataFrame(found, columns=["a", "b"])

    return run


def similar(own: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Exact Jaccard index of a sorted set with each of the others."""
    sizes = np.array([len(other) for other in others])
    values = np.concatenate(others)
    same = own[np.minimum(np.searchsorted(own, values), len(own) - 1)] == values
    both = np.add.reduceat(same, np.cumsum(sizes) - sizes, dtype=np.int64)
    return both / (len(own) + sizes - both)


def near_duplicates(docs: DataFrame, threshold: float = 0.8, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """(doc_id, class_id, content, stands) for every row of ``docs``.

    Rows share a class if they are connected by links of Jaccard index
    ``threshold`` or more over five-word shingles. ``class_id`` is the smallest
    doc_id of the class (null if it has none); ``stands`` marks the row with
    that id, ``content`` is the text's MD5.

    Null texts count as empty; texts without words are duplicates of equal
    texts only. Rows with repeated or null ids keep a row each. Needs the columns
    doc_id and text; others are ignored. An empty table gives an empty result.
    """
    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    named = named.withColumn("content", F.unhex(F.md5("text")))
    signed = stored(
        named.mapInArrow(_signed(bands, rows), "content binary, doc_id long, marks binary, buckets array<long>"), "signed"
    )
    texts = signed.groupBy("content").agg(
        F.min("doc_id").alias("doc_id"), F.any_value("marks").alias("marks"), F.any_value("buckets").alias("buckets")
    )
    texts = stored(texts, "texts")
    members = texts.select("content", F.explode("buckets").alias("bucket"))
    # Another order in every bucket, so that texts meet many leaders.
    order = F.struct(F.xxhash64("bucket", "content").alias("turn"), "content")
    shared = stored(
        members.groupBy("bucket")
        .agg(F.min(order)["content"].alias("leader"), F.count(F.lit(1)).alias("texts"))
        .where("texts > 1"),
        "shared",
    )
    met = stored(members.join(shared, "bucket").select("bucket", "content", "leader", "texts"), "met")

    wanted = met.select("content").distinct().join(texts.select("content", "doc_id"), "content")
    sets = stored(
        named.join(wanted.withColumnRenamed("content", "same").withColumnRenamed("doc_id", "first"),
                   F.expr("content = same and doc_id <=> first"))
        .select("content", "text")
        .mapInArrow(_shingle_sets, "content binary, shingles binary")
        .dropDuplicates(["content"]),
        "sets",
    )

    def verified(pairs: DataFrame) -> DataFrame:
        left = sets.select(F.col("content").alias("a"), F.col("shingles").alias("of_a"))
        right = sets.select(F.col("content").alias("b"), F.col("shingles").alias("of_b"))
        both = pairs.join(left, "a").join(right, "b")
        return both.where(jaccard("of_a", "of_b") >= threshold).select("a", "b")

    pairs = met.where("content <> leader").select(
        F.least("content", "leader").alias("a"), F.greatest("content", "leader").alias("b")
    )
    links = stored(verified(pairs.distinct()), "links")

    def grouped(edges: DataFrame) -> DataFrame:
        return linked_groups(edges).select(F.col("node").alias("content"), F.col("component").alias("grp"))

    groups = grouped(links)
    placed = stored(
        met.join(groups, "content", "left").select("bucket", "content", F.coalesce("grp", "content").alias("grp")), "placed"
    )
    more = stored(_missed(placed, texts.join(sets, "content"), threshold), "more")
    if not more.isEmpty():
        groups = grouped(links.union(more))
    return _classes(signed, texts, groups)


def _missed(placed: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) that connect the groups within each bucket.

    The texts outside the bucket's largest group are compared with one another
    and with that group. Both sides are dealt into blocks, so neither a large
    bucket nor a large group lands in one task.
    """
    sizes = placed.groupBy("bucket", "grp").agg(F.count(F.lit(1)).alias("n"))
    unsettled = stored(
        sizes.groupBy("bucket")
        .agg(F.max_by("grp", "n").alias("main"), F.max("n").alias("inside"), F.sum("n").alias("all"), F.count("*").alias("groups"))
        .where("groups > 1")
        .select(
            "bucket", "main",
            F.ceil(F.expr("all - inside") / BLOCK).cast("int").alias("few"),
            F.ceil(F.col("inside") / BLOCK).cast("int").alias("many"),
        ),
        "unsettled",
    )
    in_main = F.col("grp") == F.col("main")
    turn = F.xxhash64("content")
    dealt = (
        placed.join(unsettled, "bucket")
        .join(texts.select("content", "marks", "shingles"), "content")
        .withColumn("side", F.when(in_main, F.col("few") + F.pmod(turn, "many")).otherwise(F.pmod(turn, "few")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("few") - 1 + F.when(in_main, 0).otherwise(F.col("many")))))
        .select("bucket", "content", "grp", "marks", "shingles", "side",
                F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"))
    )
    return dealt.groupBy("bucket", "low", "high").applyInPandas(_across(threshold), "a binary, b binary").distinct()


def _classes(signed: DataFrame, texts: DataFrame, groups: DataFrame) -> DataFrame:
    """One row for each document row, from the groups of texts."""
    labelled = stored(
        texts.select("content", "doc_id")
        .join(groups, "content", "left")
        .select("content", "doc_id", F.coalesce("grp", "content").alias("grp")),
        "labelled",
    )
    smallest = F.min(F.struct(F.isnull("doc_id").alias("unknown"), "doc_id", "content"))
    first = stored(labelled.groupBy("grp").agg(smallest.alias("first")), "first")
    by_text = stored(
        labelled.join(first, "grp").select("content", F.col("first.doc_id").alias("class_id"), F.col("first.content").alias("kept")),
        "by_text",
    )
    stands = F.expr("doc_id <=> class_id and content = kept")
    return signed.select("doc_id", "content").join(by_text, "content").select("doc_id", "class_id", "content", stands.alias("stands"))


def one_of_each(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one row of each class of near-duplicates, that with the
    smallest doc_id, and all its columns. Of rows that share id and text but
    differ otherwise, that whose columns have the smallest hash stays. Null texts
    count as empty; an empty table stays empty.
    """
    kept = near_duplicates(docs, threshold).where("stands").select("doc_id", "content").distinct()
    # The row travels as one value, so that its columns may have any name.
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("md5"))
    rows = rows.join(kept, F.expr("id <=> doc_id and md5 = content"), "left_semi")
    return rows.groupBy("md5").agg(F.min_by("row", F.xxhash64("row")).alias("row")).select("row.*")
