"""Byte-pair encoding through a table of distinct words, and decoding.

Merges never cross white space, so a text's ids are those of its words in
order. Spark counts the words; the most frequent ones, a fixed number, are
encoded once and sent to every task as Arrow arrays. Documents then become the
numbers of their words, in blocks: the more frequent a word, the smaller its
number, so that a block takes a fraction of the space of its texts. A block's
other words are dealt to tasks by their hash, so that equal words of all blocks
meet and are encoded once, and their ids are joined back to the block, where
every word's ids take its positions. Decoding joins ids with the vocabulary's
pieces.

Fits tokenizers that drop white space between words and have no decoder of
their own, such as lower-casing BPE with word ends.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from layerhouse.llm.texts import slices

#: Words encoded up front; about 12 MB in a task's memory.
FREQUENT = 2**19
#: Distinct words that a task counts before it passes them on.
HELD = 2**17
#: str.split() also splits at these, which the tokenizers take for symbols.
SEPARATORS = re.compile("[\x1c-\x1f]")
BLANKS = re.compile(r"[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def split_words(text: str | None) -> list[str]:
    """The pieces of a text between white space."""
    text = text or ""
    return BLANKS.findall(text) if SEPARATORS.search(text) else text.split()


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the words that occur repeatedly in a stretch of documents."""
    counts: Counter[str] = Counter()

    def flushed() -> pa.RecordBatch:
        often = [(w, n) for w, n in counts.items() if n > 1]
        counts.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array([w for w, _ in often], pa.string()), pa.array([n for _, n in often], pa.int64())], ["word", "n"]
        )

    for batch in slices(batches):
        for text in batch["text"].to_pylist():
            counts.update(split_words(text))
        if len(counts) > HELD:
            yield flushed()
    yield flushed()


@lru_cache(maxsize=1)
def _tokenizer(model: str) -> Tokenizer:
    """One for all tasks of a process. A task has one core, and every further
    thread would keep memory of its own."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encoded(model: str):
    """The ids of each word besides it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(model)
        for batch in slices(batches, 2**14):
            encodings = tokenizer.encode_batch_fast(batch["word"].to_pylist(), add_special_tokens=False)
            ids = pa.array([np.array(e.ids, "<u4").tobytes() for e in encodings], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], [*batch.schema.names, "ids"])

    return run


def packed(numbers: np.ndarray) -> bytes:
    """Numbers below 2**32, compressed byte by byte as the high ones repeat."""
    return zstandard.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel().astype(np.int64)


class Known:
    """Frequent words, numbered from 0, and their ids one after another."""

    def __init__(self, words: pa.Array, ids: list[bytes]):
        self.words = words
        self.ends = np.cumsum([0, *(len(x) // 4 for x in ids)])
        self.ids = np.frombuffer(b"".join(ids), "<u4")

    def numbered(self, words: list[str], parts: int) -> tuple[np.ndarray, dict[int, list[str]]]:
        """The numbers of words, and the distinct ones that are not frequent by
        part. Those are numbered on from the last frequent one, part by part."""
        numbers = pc.fill_null(pc.index_in(pa.array(words, pa.large_string()), value_set=self.words), -1).to_numpy().astype(np.int64)
        missing = np.flatnonzero(numbers < 0).tolist()
        rare: dict[int, list[str]] = {}
        for word in dict.fromkeys(words[i] for i in missing):
            rare.setdefault(xxhash.xxh3_64_intdigest(word) % parts, []).append(word)
        rare = dict(sorted(rare.items()))
        places = {word: i for i, word in enumerate(chain.from_iterable(rare.values()), len(self.words))}
        numbers[missing] = [places[words[i]] for i in missing]
        return numbers, rare

    def encoded(self, numbers: np.ndarray, words: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> list[bytes]:
        """The ids of texts, from the numbers of their words and how many ``words``
        each has. Words that are not frequent have ``sizes`` of the ``ids``."""
        ends = np.append(self.ends, self.ends[-1] + np.cumsum(sizes))
        ids = np.append(self.ids, ids.astype("<u4"))
        sizes = ends[numbers + 1] - ends[numbers]
        after = np.cumsum(sizes)
        placed = ids[np.repeat(ends[numbers] - after + sizes, sizes) + np.arange(sizes.sum())].tobytes()
        last = np.append(0, 4 * after)[np.cumsum([0, *words])].tolist()
        return [placed[i:j] for i, j in zip(last, last[1:])]


def _frequent_words(docs: DataFrame, model: str, limit: int) -> Known:
    """The most frequent words first."""
    words = docs.select("text").mapInArrow(_counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = words.orderBy(F.desc("n"), "word").limit(limit)
    table = top.repartition(16).mapInArrow(_encoded(model), "word string, n long, ids binary").toArrow()
    table = table.sort_by([("n", "descending"), ("word", "ascending")])
    return Known(table["word"].combine_chunks().cast(pa.large_string()), table["ids"].to_pylist())


BLOCK = "block long, doc_ids array<long>, words binary, numbers binary, rare array<struct<part: int, words: string>>"


def _blocks(known, parts: int):
    """Documents as blocks of word numbers, with their other words by part."""
    rare_type = pa.list_(pa.struct([("part", pa.int32()), ("words", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for block, batch in enumerate(slices(batches), first):
            split = [split_words(text) for text in batch["text"].to_pylist()]
            numbers, rare = known.value.numbered(list(chain.from_iterable(split)), parts)
            row = {
                "block": pa.array([block]),
                "doc_ids": pa.array([batch["doc_id"].to_pylist()], pa.list_(pa.int64())),
                "words": pa.array([packed(np.array([len(words) for words in split]))]),
                "numbers": pa.array([packed(numbers)]),
                # Words hold no blanks.
                "rare": pa.array([[{"part": part, "words": " ".join(words)} for part, words in rare.items()]], rare_type),
            }
            yield pa.RecordBatch.from_pydict(row)

    return run


def _by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each part of a block's words that are not frequent."""
    for batch in slices(batches, 16):
        rare = batch["rare"]
        blocks = batch["block"].take(pc.list_parent_indices(rare))
        yield pa.RecordBatch.from_arrays([blocks, *rare.flatten().flatten()], ["block", "part", "words"])


def _encoded_parts(model: str):
    """The ids of the words in each row, and how many each word has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(model)
        seen: dict[str, bytes] = {}
        for batch in slices(batches, 64):
            rows = [words.split(" ") for words in batch["words"].to_pylist()]
            if len(seen) > HELD:
                seen.clear()
            new = [word for word in dict.fromkeys(chain.from_iterable(rows)) if word not in seen]
            for word, encoding in zip(new, tokenizer.encode_batch_fast(new, add_special_tokens=False)):
                seen[word] = np.array(encoding.ids, "<u4").tobytes()
            found = [[seen[word] for word in words] for words in rows]
            sizes = pa.array([packed(np.array([len(x) // 4 for x in ids])) for ids in found], pa.binary())
            ids = pa.array([packed(np.frombuffer(b"".join(ids), "<u4")) for ids in found], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["block"], batch["part"], sizes, ids], ["block", "part", "sizes", "ids"])

    return run


def _joined(known):
    """Puts the ids of each document's words at their positions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            row = batch.to_pylist()[0]
            parts = sorted(row["found"] or (), key=lambda part: part["part"])
            sizes, ids = (np.concatenate([np.zeros(0, np.int64), *(unpacked(part[name]) for part in parts)]) for name in ("sizes", "ids"))
            texts = known.value.encoded(unpacked(row["numbers"]), unpacked(row["words"]), sizes, ids)
            yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(texts, pa.binary())], ["doc_id", "ids"])

    return run


def encode(docs: DataFrame, tokenizer_file: str, frequent: int = FREQUENT) -> DataFrame:
    """(doc_id, ids) for every row of ``docs``: the token ids of its whole text
    as little-endian unsigned 32-bit integers, without special tokens added.

    ``frequent`` bounds the words held in memory and changes no result. Null
    and empty texts have no ids. Repeated and null doc_ids keep their rows.
    """
    spark, model = docs.sparkSession, _model(tokenizer_file)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = spark.sparkContext.broadcast(_frequent_words(docs, model, frequent))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Both sides of the join read this one shuffle, as they need all of its columns.
    blocks = docs.mapInArrow(_blocks(known, parts), BLOCK).repartition("block")
    found = (
        blocks.mapInArrow(_by_part, "block long, part int, words string")
        .repartitionById(parts, "part")
        .mapInArrow(_encoded_parts(model), "block long, part int, sizes binary, ids binary")
        .groupBy("block")
        .agg(F.collect_list(F.struct("part", "sizes", "ids")).alias("found"))
    )
    return blocks.join(found, "block", "left").mapInArrow(_joined(known), "doc_id long, ids binary")


def _model(tokenizer_file: str) -> str:
    with open(tokenizer_file, encoding="utf-8") as file:
        return file.read()


def _pieced(pieces: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(pieces, pa.string())
        for batch in slices(batches, 256):
            packed = batch["ids"].fill_null(b"").to_pylist()
            ends = np.cumsum([0] + [len(x) // 4 for x in packed])
            found = table.take(pa.array(np.frombuffer(b"".join(packed), "<u4")))
            texts = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), found), " ")
            yield pa.RecordBatch.from_arrays([*batch.columns, texts.cast(pa.string())], [*batch.schema.names, "decoded"])

    return run


def decode(tokens: DataFrame, tokenizer_file: str) -> DataFrame:
    """``tokens`` (doc_id, ids) with the column ``decoded``: the pieces of the
    ids, special ones too, joined by blanks. The pieces are sent to every task;
    there are as many as the vocabulary has. Null ids decode to an empty text."""
    tokenizer = Tokenizer.from_str(_model(tokenizer_file))
    size = 1 + max(tokenizer.get_vocab(with_added_tokens=True).values())
    pieces = [tokenizer.id_to_token(i) or "" for i in range(size)]
    return tokens.select("doc_id", "ids").mapInArrow(_pieced(pieces), "doc_id long, ids binary, decoded string")
