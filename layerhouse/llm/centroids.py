"""Centroid clustering whose distances are skipped by Ptolemy's inequality.

For any four points, the product of the diagonals is at most the sum of the
products of opposite sides. With a vector q, a centroid o and two pivots p, s:

    d(q, o) * d(p, s) >= |d(q, p) * d(o, s) - d(q, s) * d(o, p)|

The pivots never change, so a vector's distances to them are computed once and
stored with it. Each round then needs only the distances between the few
centroids and pivots to bound all distances from below. The most promising
centroid of a vector is measured first; another one is measured only if its
bound, lowered by more than any rounding error, does not exceed that distance.

Components are whole numbers and sums are exact, so a result depends neither on
how the rows are dealt nor on the number of tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerhouse.llm.texts import slices
from layerhouse.session import stored

#: Pivot pairs that bound the distance to one centroid.
PAIRS = 4
#: More than the relative rounding error of a bound.
ROUNDING = 1e-13
#: Larger components are set to this, so that squared distances fit 64 bits.
LARGEST = 2**26


def whole_vectors(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """(vec_id, codes) with codes = floor(scale * x) for each component x.

    Leaves out vectors that are null, have another number of components than
    ``size``, or hold a null or non-finite one.
    """
    usable = (F.size("embedding") == size) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    code = lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int")
    return vectors.where(F.coalesce(usable, F.lit(False))).select(F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", code).alias("codes"))


def _codes(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def squared(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact squared distances between rows that stand side by side."""
    apart = left - right
    return np.einsum("...i,...i->...", apart, apart)


def _with_pivots(pivots: np.ndarray):
    """Adds each vector's distances to the pivots."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4096):
            codes = _codes(batch["codes"])
            far = np.sqrt(np.stack([squared(codes, p) for p in pivots], axis=1))
            ends = pa.array(np.arange(0, far.size + 1, len(pivots)), pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, pa.array(far.ravel()))], [*batch.schema.names, "far"])

    return run


class Nearest:
    """Finds the nearest of some centroids with few distance computations."""

    def __init__(self, centroids: np.ndarray, pivots: np.ndarray):
        self.centroids = centroids
        between = np.sqrt(squared(pivots[:, None], pivots[None]))
        partner = between.argmax(axis=1)  # the fixed pairs: every pivot with the one farthest from it
        self.sides = np.sqrt(squared(centroids[:, None], pivots[None]))
        # A pair bounds the distance to a centroid best if its first pivot is near that one.
        self.first = np.argsort(self.sides, axis=1, kind="stable")[:, :PAIRS]
        self.second = partner[self.first]
        self.base = np.take_along_axis(between[self.first.ravel()], self.second.ravel()[:, None], axis=1).reshape(self.first.shape)

    def bounds(self, far: np.ndarray) -> np.ndarray:
        """For each vector and centroid a number that their squared distance is not below."""
        low = np.zeros((len(far), len(self.centroids)))
        for c, (first, second, base) in enumerate(zip(self.first, self.second, self.base)):
            for p, s, d in zip(first, second, base):
                if d > 0:
                    one, other = far[:, p] * self.sides[c, s], far[:, s] * self.sides[c, p]
                    np.maximum(low[:, c], (np.abs(one - other) - ROUNDING * (one + other)) / d, out=low[:, c])
        return low**2 * (1 - ROUNDING)

    def __call__(self, codes: np.ndarray, far: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """(number of the nearest centroid, squared distance) of each vector, ties
        to the smaller number, and how many distances were computed."""
        low = self.bounds(far)
        nearest = low.argmin(axis=1)
        best = squared(codes, self.centroids[nearest])
        measured, guess = len(codes), nearest.copy()
        for c, centroid in enumerate(self.centroids):
            open_ = np.flatnonzero((low[:, c] <= best) & (guess != c))
            found = squared(codes[open_], centroid)
            measured += len(open_)
            closer = (found < best[open_]) | ((found == best[open_]) & (c < nearest[open_]))
            nearest[open_[closer]], best[open_[closer]] = c, found[closer]
        return nearest, best, measured


def _sums(find: Nearest):
    """Each task's count and sum of the vectors nearest to each centroid."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, size = find.centroids.shape
        sums, counts = np.zeros((k, size), np.int64), np.zeros(k, np.int64)
        for batch in slices(batches, 4096):
            codes = _codes(batch["codes"])
            nearest = find(codes, _far(batch))[0]
            np.add.at(sums, nearest, codes)
            counts += np.bincount(nearest, minlength=k)
        for c in np.flatnonzero(counts):
            place = np.arange(size + 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(size + 1, c, np.int32)), pa.array(place.astype(np.int32)), pa.array(np.append(sums[c], counts[c]))],
                ["cluster", "place", "total"],
            )

    return run


def _far(batch: pa.RecordBatch) -> np.ndarray:
    return batch["far"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _assigned(find: Nearest):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4096):
            nearest, best, _ = find(_codes(batch["codes"]), _far(batch))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(nearest.astype(np.int32)), pa.array(best)], ["vec_id", "cluster", "distance"])

    return run


def clustered(vectors: DataFrame, k: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """((vec_id, cluster, distance) of each vector, the final centroids).

    The first centroids are the ``k`` vectors whose SHA-256 of "seed:vec_id" is
    smallest; they also serve as pivots. A round assigns every vector to the
    nearest centroid by squared Euclidean distance, ties to the smaller number,
    and moves each centroid that has vectors to the floor of their mean.

    ``vectors`` has vec_id and embedding; other columns are ignored. Vectors that
    ``whole_vectors`` leaves out take no part. Repeated ids and vectors keep their
    rows, null ids too. Components count as 2**26 / ``scale`` at most. An empty
    table has no centroids and gives an empty result. The driver holds ``k``
    vectors, never more.
    """
    whole = whole_vectors(vectors, size, scale)
    order = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("vec_id").cast("string")), 256)
    starts = [r.codes for r in whole.orderBy(order, "codes").limit(k).collect()]
    if not starts:
        return whole.selectExpr("vec_id", "0 as cluster", "0L as distance"), np.zeros((0, size), np.int64)
    centroids = pivots = np.array(starts, np.int64)
    rows = stored(whole.mapInArrow(_with_pivots(pivots), "vec_id long, codes array<int>, far array<double>"), "pivot_distances")
    for _ in range(rounds):
        parts = rows.mapInArrow(_sums(Nearest(centroids, pivots)), "cluster int, place int, total long")
        totals = np.zeros((len(centroids), size + 1), np.int64)
        for cluster, place, total in parts.groupBy("cluster", "place").agg(F.sum("total")).collect():
            totals[cluster, place] = total
        counts = totals[:, -1:]
        centroids = np.where(counts > 0, totals[:, :-1] // np.maximum(counts, 1), centroids)
    return rows.mapInArrow(_assigned(Nearest(centroids, pivots)), "vec_id long, cluster int, distance long"), centroids


def with_inertia(assigned: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``assigned`` with each cluster's centroid and sum of distances, and the sum
    over all clusters; a sum beyond 64 bits is null."""
    assigned = stored(assigned, "clusters")
    spark = assigned.sparkSession
    sums = dict(assigned.groupBy("cluster").agg(F.expr("try_sum(distance)")).collect())
    whole = None if None in sums.values() or sum(sums.values()) >= 2**63 else sum(sums.values())
    # One row a centroid.
    about = [(c, sums[c], whole, centroids[c].tolist()) for c in sorted(sums)]
    table = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(table), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
