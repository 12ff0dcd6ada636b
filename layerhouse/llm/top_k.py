"""Exact nearest vectors by inner product, from an impact-ordered index.

Vectors are dealt into blocks. In a block every component is a posting, and
postings of similar size form a segment. A search adds the segments to the
scores from the largest impacts down. What is left of a vector can change its
score by the product of two norms at most, so after each segment the vectors
that can still reach the top are known. Only when few are left, or nothing is
left to add, are they scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layerhouse.session import stored

#: Vectors in a block, queries that travel together, queries scored at a time.
BLOCK = 4096
BATCH = 4096
AT_ONCE = 256


def quantised(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, codes) with codes = floor(scale * x) for each component.

    Leaves out vectors that are null or hold a null or non-finite component,
    and rows without an id.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    codes = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return vectors.where(F.col("vec_id").isNotNull() & F.coalesce(usable, F.lit(False))).select(
        F.col("vec_id").cast("long").alias("vec_id"), codes.alias("codes")
    )


def _table(codes: pd.Series) -> np.ndarray:
    """One row a vector; shorter ones end in zeros."""
    width = max(map(len, codes), default=0)
    table = np.zeros((len(codes), width))
    for row, values in zip(table, codes):
        row[: len(values)] = values
    return table


def _indexed(rows: pd.DataFrame) -> pd.DataFrame:
    """The postings of one block by descending impact: an impact's level is
    the number of bits that its size takes."""
    rows = rows.sort_values("vec_id")
    table = _table(rows["codes"])
    level = np.frexp(np.abs(table))[1]
    order = np.argsort(-level.ravel(), kind="stable")
    order = order[table.ravel()[order] != 0]
    levels = level.ravel()[order]
    return pd.DataFrame({
        "block": [rows["block"].iloc[0]],
        "ids": [rows["vec_id"].to_numpy(np.int64).tobytes()],
        "width": [table.shape[1]],
        "postings": [order.astype(np.int32).tobytes()],
        "impacts": [table.ravel()[order].tobytes()],
        "ends": [np.flatnonzero(np.diff(levels, append=-(2**30))).astype(np.int64).tobytes()],
    })


def _best(queries, own, ids, width, postings, impacts, ends, k):
    """(query row, vector row, score) of the best ``k`` vectors of a block."""
    table = np.zeros(len(ids) * width)
    table[postings] = impacts
    table = table.reshape(len(ids), width)
    rest = (table**2).sum(axis=1)
    norms = np.sqrt((queries**2).sum(axis=1))
    scores = np.zeros((len(queries), len(ids)))
    scores[own[:, None] == ids] = -np.inf
    waiting, found, start = np.arange(len(queries)), [], 0
    for end in [*(ends + 1), len(postings)]:
        part = np.zeros(len(ids) * width)
        part[postings[start:end]] = impacts[start:end]
        part = part.reshape(len(ids), width)
        scores[waiting] += queries[waiting] @ part.T
        rest = np.maximum(rest - (part**2).sum(axis=1), 0)
        start = end
        # A little more than the bound, for rounding.
        slack = norms[waiting, None] * np.sqrt(rest) * (1 + 1e-9) + 1e-6 * (end < len(postings))
        now = scores[waiting]
        least = np.partition(now - slack, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(waiting), -np.inf)
        possible = (now + slack >= least[:, None]) & np.isfinite(now)
        done = (possible.sum(axis=1) <= 4 * k) | (end == len(postings))
        query, vector = np.nonzero(possible[done])
        found.append((waiting[done][query], vector))
        waiting = waiting[~done]
        if not len(waiting):
            break
    query, vector = (np.concatenate(x) for x in zip(*found))
    exact = np.zeros(len(query), np.int64)
    for i in range(0, len(query), 2**16):
        pairs = slice(i, i + 2**16)
        exact[pairs] = np.einsum("ij,ij->i", queries[query[pairs]].astype(np.int64), table[vector[pairs]].astype(np.int64))
    order = np.lexsort((ids[vector], -exact, query))
    query, vector, exact = query[order], vector[order], exact[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    return query[place < k], vector[place < k], exact[place < k]


def _searched(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                r = {c: batch[c][row].as_py() for c in batch.schema.names}
                ids, own = np.frombuffer(r["ids"], np.int64), np.frombuffer(r["query_ids"], np.int64)
                queries = np.frombuffer(r["queries"]).reshape(len(own), -1)
                width = max(r["width"], queries.shape[1])
                queries = np.pad(queries, ((0, 0), (0, width - queries.shape[1])))
                postings = np.frombuffer(r["postings"], np.int32).astype(np.int64)
                postings = postings // max(r["width"], 1) * width + postings % max(r["width"], 1)
                impacts, ends = np.frombuffer(r["impacts"]), np.frombuffer(r["ends"], np.int64)
                for i in range(0, len(own), AT_ONCE):
                    some = slice(i, i + AT_ONCE)
                    query, vector, score = _best(queries[some], own[some], ids, width, postings, impacts, ends, k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(own[some][query]), pa.array(ids[vector]), pa.array(score)], ["query_id", "vec_id", "score"]
                    )

    return run


def _batched(rows: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({
        "batch": [rows["batch"].iloc[0]],
        "query_ids": [rows["vec_id"].to_numpy(np.int64).tobytes()],
        "queries": [_table(rows["codes"]).tobytes()],
    })


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of ``queries`` the ``k``
    rows of ``vectors`` with the largest inner product, ties to the smaller id.

    Both have vec_id and embedding, whose components count as
    floor(scale * x); vectors that ``quantised`` leaves out take no part. Rows
    with the query's own id are no candidates. Shorter vectors end in zeros.
    Queries that repeat id and vector count once; candidates that repeat
    are listed as often. Integers beyond 64 bits wrap around.
    """
    rows = stored(quantised(vectors, scale), "codes")
    blocks = -(-rows.count() // BLOCK)
    asked = stored(quantised(queries, scale).distinct(), "queries")
    batches = -(-asked.count() // BATCH)
    if not blocks or not batches:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    index = stored(
        rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
        .groupBy("block")
        .applyInPandas(_indexed, "block int, ids binary, width int, postings binary, impacts binary, ends binary"),
        "impact_index",
    )
    # Stored before they meet the blocks: a join then knows their true size, and
    # no copy for each block is held or sent as a whole.
    sent = stored(
        asked.withColumn("batch", F.pmod(F.xxhash64("vec_id", "codes"), F.lit(batches)).cast("int"))
        .groupBy("batch")
        .applyInPandas(_batched, "batch int, query_ids binary, queries binary"),
        "query_batches",
    )
    found = index.repartition(blocks, "block").crossJoin(sent).mapInArrow(_searched(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
