"""Drop lines that an earlier document already holds.

Line hashes are dealt into ranges and sorted by hash, document and position,
so that each task streams over its range and knows the first document of a
line as soon as it sees the line. A very common line spreads over many ranges;
only the two lines at the ends of each range are put together afterwards. The
result for a document is a compressed bitmap of the lines to keep, not text.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from layerhouse.llm.texts import WHITE
from layerhouse.session import stored


def _line_keys(least_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, rows, places, totals = [], [], [], []
            for row, text in enumerate(batch["text"].to_pylist()):
                lines = (text or "").split("\n")
                for place, line in enumerate(lines):
                    line = line.strip(WHITE)
                    if len(line) >= least_chars:
                        # bytes.lower() changes A-Z only.
                        keys.append(hashlib.blake2b(line.encode("utf-8", "replace").lower(), digest_size=16).digest())
                        rows.append(row)
                        places.append(place)
                        totals.append(len(lines))
            taken = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.binary()), batch["doc_id"].take(taken), batch["copy"].take(taken),
                 pa.array(places, pa.int32()), pa.array(totals, pa.int32())],
                ["key", "doc_id", "copy", "place", "lines"],
            )

    return run


def _first_holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the first document of each line in this sorted range."""
    part, last, first = TaskContext.get().partitionId(), None, None
    for batch in batches:
        holders = []
        for key, doc in zip(batch["key"].to_pylist(), batch["doc_id"].to_pylist()):
            if key != last:
                last, first = key, doc
            holders.append(first)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(holders, pa.int64()), pa.array([part] * len(holders), pa.int32())],
            [*batch.schema.names, "holder", "part"],
        )


@F.pandas_udf(BinaryType())
def keep_bitmap(dropped: pd.Series, lines: pd.Series) -> pd.Series:
    """Compressed bits, one a line, 0 for the dropped ones."""

    def one(places: np.ndarray, total: int) -> bytes:
        keep = np.ones(total, bool)
        keep[places] = False
        return zlib.compress(np.packbits(keep).tobytes())

    return pd.Series([one(p, n) for p, n in zip(dropped, lines)])


@F.pandas_udf(StringType())
def kept_lines(text: pd.Series, bitmap: pd.Series) -> pd.Series:
    """The lines of a text that its bitmap keeps; all, if it has none."""

    def one(text: str | None, bits: bytes | None) -> str | None:
        if bits is None:
            return text
        keep = np.unpackbits(np.frombuffer(zlib.decompress(bits), np.uint8))
        return "\n".join(line for line, k in zip((text or "").split("\n"), keep) if k)

    return pd.Series([one(t, b) for t, b in zip(text, bitmap)], dtype=object)


def line_bitmaps(docs: DataFrame, least_chars: int = 10) -> DataFrame:
    """(doc_id, copy, dropped, keep) for each document that loses lines.

    A line, without blanks at its ends and with A-Z in lower case, that has
    ``least_chars`` characters or more and occurs in several documents stays
    only in that with the smallest doc_id, there as often as it occurs.
    ``copy`` is a hash of the text: rows that repeat a doc_id with another
    text have their own bitmap, but count as the same document. Rows without
    an id count as one document, which comes last. Null texts are empty.
    """
    keys = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("copy"), "text").mapInArrow(
        _line_keys(least_chars), "key binary, doc_id long, copy long, place int, lines int"
    )
    order = [F.col("key"), F.col("doc_id").asc_nulls_last(), F.col("copy"), F.col("place")]
    ranged = stored(
        keys.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(_first_holders, "key binary, doc_id long, copy long, place int, lines int, holder long, part int"),
        "line_holders",
    )
    # Lines that cross from one range into the next: two a range at most.
    end = F.struct("key", "holder")
    ends = ranged.groupBy("part").agg(F.min(end).alias("low"), F.max(end).alias("high"))
    crossing = (
        ends.select(F.explode(F.array("low", "high")).alias("end"))
        .groupBy("end.key")
        .agg(F.min("end.holder").alias("earliest"))
    )
    return (
        ranged.join(F.broadcast(crossing), "key", "left")
        .where("not (doc_id <=> coalesce(earliest, holder))")
        .groupBy("doc_id", "copy")
        .agg(F.array_distinct(F.collect_list("place")).alias("places"), F.any_value("lines").alias("lines"))
        .select("doc_id", "copy", F.size("places").cast("long").alias("dropped"), keep_bitmap("places", "lines").alias("keep"))
    )


def drop_repeated_lines(docs: DataFrame, least_chars: int = 10) -> DataFrame:
    """``docs`` with all its columns, the text without the lines that
    ``line_bitmaps`` drops, and their number in the column ``n_dropped``."""
    # The row travels as one value, so that its columns may have any name.
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    joined = rows.join(line_bitmaps(docs, least_chars), F.expr("id <=> doc_id and hash = copy"), "left")
    short = joined.select("row", kept_lines("row.text", "keep").alias("short"), F.coalesce("dropped", F.lit(0)).alias("lost"))
    return short.select(F.col("row").withField("text", F.col("short")).withField("n_dropped", F.col("lost")).alias("row")).select("row.*")
