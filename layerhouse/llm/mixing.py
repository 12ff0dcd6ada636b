"""Mix sources, languages and topics to target shares of tokens.

Iterative proportional fitting finds a factor for each source, language and
topic. A document is sampled with the product of its factors as probability, or
surely if that exceeds 1, and the fitting counts with exactly these
probabilities, so the expected sample meets all three sets of shares.

Sources may be very many, so their factors stay in Spark: given the factors
of languages and topics, that of a source follows from its own tokens. The
driver holds only a number for each language and topic.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerhouse.llm.texts import slices
from layerhouse.session import stored

TOPICS = 8
#: Word hashes fall into so many features, from which topics are clustered.
WORD_BINS = 32
#: Fitting ends when every class is this close to its target, as a part of it. It
#: warns if targets contradict each other, so that ten rounds gain under 1%.
CLOSE, PATIENCE = 1e-4, 10


def _profiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the number of words and the shares of words by hash."""
    for batch in slices(batches):
        tokens, profiles = [], []
        for text in batch["text"].to_pylist():
            words = (text or "").lower().encode("utf-8", "replace").split()
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
            counts = np.bincount((hashes % np.uint64(WORD_BINS)).astype(np.int64), minlength=WORD_BINS)
            tokens.append(len(words))
            profiles.append(np.sqrt(counts / max(len(words), 1)))
        yield pa.RecordBatch.from_arrays(
            [*(batch[c] for c in ("doc_id", "copy", "source", "lang")), pa.array(tokens, pa.int64()), pa.array(profiles, pa.list_(pa.float64()))],
            ["doc_id", "copy", "source", "lang", "tokens", "profile"],
        )


def with_topics(docs: DataFrame, topics: int = TOPICS) -> DataFrame:
    """(doc_id, copy, source, lang, tokens, topic) for every row of ``docs``.

    Topics are clusters of word profiles, after the average profile of the
    document's language is taken away. ``copy`` is a hash of the text.
    """
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("copy"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"),
        "text",
    )
    profiles = stored(
        rows.mapInArrow(_profiled, "doc_id long, copy long, source string, lang string, tokens long, profile array<double>"),
        "profiles",
    )
    usual = profiles.groupBy("lang").agg(F.array(*[F.avg(F.get("profile", F.lit(i))) for i in range(WORD_BINS)]).alias("usual"))
    centred = profiles.join(stored(usual, "usual_profiles"), "lang").withColumn(
        "features", array_to_vector(F.zip_with("profile", "usual", lambda x, y: x - y))
    )
    centred = stored(centred.select("doc_id", "copy", "source", "lang", "tokens", "features"), "centred_profiles")
    if centred.isEmpty():
        return centred.drop("features").withColumn("topic", F.lit(0))
    found = KMeans(k=topics, seed=1, maxIter=10, featuresCol="features", predictionCol="topic").fit(centred)
    return stored(found.transform(centred).drop("features"), "topics")


def most_kept(keep: float) -> float:
    """The part of a class that may be sampled at most: halfway from ``keep`` to all."""
    return (1 + keep) / 2


def level(budget: float, parts: Callable[[float], tuple[float, float]]) -> float:
    """The number by which all wishes are multiplied so that they use up ``budget``.

    A class that wishes for more than it may give is limited, and the others share
    the rest. ``parts`` tells, for a number, what the limited classes give and the
    sum of the other wishes.
    """
    found = 0.0
    while True:
        limited, wishes = parts(found)
        higher = (budget - limited) / wishes if wishes else found
        if higher <= found * (1 + 1e-12):
            return found
        found = higher


def targets(tokens: np.ndarray, power: float, keep: float) -> np.ndarray:
    """Tokens to sample from classes that have ``tokens``: ``keep`` of all.

    Their shares lie between the present ones (power 1) and equal ones (0), as far
    as small classes have enough.
    """
    most, wish = tokens * most_kept(keep), np.where(tokens > 0, np.maximum(tokens, 1) ** power, 0)
    by = level(keep * tokens.sum(), lambda x: (most[wish * x > most].sum(), wish[wish * x <= most].sum()))
    return np.minimum(most, wish * by)


def _cell(langs: list[str], topics: int) -> Column:
    """The place of a row's language and topic in a matrix of both."""
    place = F.array_position(F.array(*map(F.lit, langs or [""])), F.col("lang"))
    return ((place - 1) * topics + F.col("topic")).cast("int")


def _numbers(matrix: np.ndarray) -> Column:
    """All numbers of a matrix as one constant, however many they are."""
    return F.split(F.lit(",".join(map(repr, matrix.ravel().tolist()))), ",").cast("array<double>")


def factor(tokens: np.ndarray, weights: np.ndarray, target: float) -> float:
    """The number that, times ``weights`` but 1 at most, samples ``target`` of ``tokens``."""
    order = np.argsort(-weights, kind="stable")
    tokens, weights = tokens[order], weights[order]
    # If the k heaviest cells are sampled whole, the others give the rest.
    whole = np.cumsum(tokens) - tokens
    others = np.cumsum((tokens * weights)[::-1])[::-1]
    found = (target - whole) / others
    fits = found * weights <= 1 + 1e-9
    return float(found[fits.argmax()] if fits.any() else 1 / weights[-1])


def _sampled(matrix: np.ndarray):
    """Adds the factor of each source and what each of its cells gives."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = matrix.ravel()
        for batch in batches:
            factors, given = [], []
            for cells, tokens, target in zip(batch["cells"], batch["n"], batch["target"].to_pylist()):
                by_cell, tokens = weights[cells.values.to_numpy()], tokens.values.to_numpy()
                factors.append(factor(tokens, by_cell, target))
                given.append(tokens * np.minimum(1, factors[-1] * by_cell))
            yield pa.RecordBatch.from_arrays(
                [batch["source"], batch["cells"], pa.array(factors, pa.float64()), pa.array(given, pa.list_(pa.float64()))], ["source", "cells", "factor", "given"]
            )

    return run


def raked(cells: DataFrame, power: float, keep: float) -> tuple[DataFrame, list[str], np.ndarray]:
    """Factors that bring ``cells`` (source, lang, topic, tokens) to the targets
    of all three: a table (source, factor), all languages, and a matrix by
    language and topic. A cell is sampled with the product of both, 1 at most.
    """
    langs = sorted(r.lang for r in cells.select("lang").distinct().collect())
    topics = 1 + (cells.agg(F.max("topic")).first()[0] or 0)
    cell = _cell(langs, topics)
    size = max(len(langs), 1) * topics
    sources = (
        cells.where("tokens > 0").groupBy("source", cell.alias("cell")).agg(F.sum("tokens").cast("double").alias("n"))
        .groupBy("source").agg(F.collect_list(F.struct("cell", "n")).alias("cells"), F.sum("n").alias("tokens"))
        .select("source", "tokens", F.col("cells.cell").alias("cells"), F.col("cells.n").alias("n"))
    )
    sources = stored(sources, "sources")
    most, wish = F.col("tokens") * most_kept(keep), F.pow("tokens", F.lit(power))

    def parts(by: float) -> tuple[float, float]:
        sums = sources.agg(F.sum(F.when(wish * by > most, most)), F.sum(F.when(wish * by <= most, wish))).first()
        return sums[0] or 0.0, sums[1] or 0.0

    budget = keep * (sources.agg(F.sum("tokens")).first()[0] or 0.0)
    wanted = sources.withColumn("target", F.least(most, wish * level(budget, parts))).select("source", "cells", "n", "target")

    def solved(matrix: np.ndarray) -> DataFrame:
        return wanted.mapInArrow(_sampled(matrix), "source string, cells array<int>, factor double, given array<double>")

    def summed(rows: DataFrame, column: str) -> np.ndarray:
        """The tokens in ``column`` by language and topic."""
        out = np.zeros(size)
        each = rows.select(F.explode(F.arrays_zip(F.col("cells").alias("cell"), F.col(column).alias("n"))).alias("c"))
        for row in each.groupBy("c.cell").agg(F.sum("c.n").alias("n")).collect():
            out[row.cell] = row.n
        return out.reshape(-1, topics)

    tokens = summed(wanted, "n")
    matrix = np.ones_like(tokens)
    by_lang, by_topic = (targets(tokens.sum(axis=axis), power, keep) for axis in (1, 0))
    errors: list[float] = []
    while True:
        now = summed(solved(matrix), "given")
        off = [np.abs(now.sum(axis=axis) - target) / np.maximum(target, 1) for axis, target in ((1, by_lang), (0, by_topic))]
        errors.append(float(max(map(np.max, off))))
        if errors[-1] < CLOSE:
            break
        if len(errors) > PATIENCE and not errors[-1] <= 0.99 * errors[-1 - PATIENCE]:
            warnings.warn(f"Shares of the mixture miss their targets by up to {errors[-1]:.1%}", stacklevel=2)
            break
        change = (by_lang / np.maximum(now.sum(axis=1), 1e-300))[:, None]
        change = change * (by_topic / np.maximum((now * change).sum(axis=0), 1e-300))[None, :]
        matrix = np.where(tokens > 0, matrix * change, 1.0)
    return stored(solved(matrix).select("source", "factor"), "source_factors"), langs, matrix


def mixed_documents(docs: DataFrame, keep: float = 0.7, power: float = 0.7, seed: int = 1) -> DataFrame:
    """(doc_id, copy, source, lang, topic, tokens, probability, sampled) for
    every row of ``docs``.

    The sampled rows hold about ``keep`` of all tokens, in the shares that
    ``targets`` gives for sources, languages and topics. The draw
    follows from ``seed``, the id and the text, so it can be repeated. Null
    sources and languages are classes of their own, texts without words are
    kept, and an empty table gives an empty result.
    """
    rows = with_topics(docs)
    cells = stored(rows.groupBy("source", "lang", "topic").agg(F.sum("tokens").alias("tokens")), "cells")
    factors, langs, matrix = raked(cells, power, keep)
    chance = F.when(F.col("tokens") == 0, 1.0).otherwise(
        F.least(F.lit(1.0), F.col("factor") * F.get(_numbers(matrix), _cell(langs, matrix.shape[1])))
    )
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "copy"), F.lit(2**52)) / F.lit(float(2**52))
    return rows.join(factors, "source", "left").select(
        "doc_id", "copy", "source", "lang", "topic", "tokens", chance.alias("probability"), (draw < chance).alias("sampled")
    )


def sampled_documents(docs: DataFrame, keep: float = 0.7, power: float = 0.7, seed: int = 1) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``mixed_documents`` samples."""
    taken = mixed_documents(docs, keep, power, seed).where("sampled").select("doc_id", "copy")
    # The row travels as one value, so that its columns may have any name.
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    return rows.join(taken, F.expr("id <=> doc_id and hash = copy"), "left_semi").select("row.*")
