"""Which tokens of two tokenizers stand for the same text.

Every text is encoded by a byte-level and by a piece vocabulary. Where tokens of
both end at the same byte, the text can be cut into groups of tokens that cover
the same bytes, and the two tokens that end there are linked.

The encodings are not searched as wholes. Shared ends before tokens that begin
with a space in both vocabularies are anchors: between two of them lies a window,
mostly a single word. Equal windows, as tuples of token ids, are aligned alike,
so each task aligns a window once and remembers it.

Two linked tokens end together, so the bytes of one end in those of the other.
That bounds the links that are possible at all by the lengths of both
vocabularies' tokens, whatever the texts hold. They are numbered in advance, and
corpus-wide counts of links are a vector of that length.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerhouse.llm.texts import slices

#: Splits a text before its bytes are merged; the usual pattern of byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Added to the ids of the second vocabulary where both stand in one window.
SECOND = np.uint32(2**31)
#: Windows that a task remembers, besides those of one batch.
REMEMBERED = 2**17


def byte_tokens(tokenizer_json: str) -> dict[bytes, int]:
    """The ids of a byte-level vocabulary by the bytes that they stand for."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    # Bytes without a visible sign are written as the signs from 256 on.
    sign = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    model = json.loads(tokenizer_json)
    special = {token["content"] for token in model["added_tokens"]}
    return {bytes(sign[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}


def piece_bytes(pieces: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes of each piece id."""
    found = []
    for i in range(pieces.get_piece_size()):
        piece = pieces.id_to_piece(i)
        found.append(bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("\u2581", " ").encode())
    return found


def possible_links(left: dict[bytes, int], right: list[bytes]) -> np.ndarray:
    """All pairs of ids whose bytes end alike, as left * 2**32 + right, sorted."""
    of_bytes = defaultdict(list)
    for i, token in enumerate(right):
        of_bytes[token].append(i)
    pairs = {(left[token[k:]], i) for i, token in enumerate(right) for k in range(len(token)) if token[k:] in left}
    pairs |= {(a, i) for token, a in left.items() for k in range(len(token)) for i in of_bytes.get(token[k:], ())}
    return np.sort(np.array([(a << 32) + b for a, b in pairs], np.int64))


def spelled(tokens: pa.Array, ids: list[np.ndarray]) -> bytes:
    """The bytes of all tokens in a row."""
    found = tokens.take(pa.array(np.concatenate(ids)))
    _, ends, data = found.buffers()
    return data.to_pybytes()[: np.frombuffer(ends, np.int64)[len(found)]] if len(found) else b""


class Aligner:
    """Both tokenizers, and the windows aligned so far."""

    def __init__(self, byte_model: str, piece_model: bytes):
        ids = byte_tokens(byte_model)
        # A merge's result has the number of the merge, so ids serve as ranks.
        self.left = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ids, special_tokens={})
        self.right = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.pieces = piece_bytes(self.right)
        self.links = possible_links(ids, self.pieces)
        self.left_size, self.left_space = np.zeros(1 + max(ids.values()), np.int64), np.zeros(1 + max(ids.values()), bool)
        for token, i in ids.items():
            self.left_size[i], self.left_space[i] = len(token), token[:1] == b" "
        self.right_size = np.array([len(p) for p in self.pieces])
        self.right_space = np.array([p[:1] == b" " for p in self.pieces])
        self.digits = pa.array(map(str, range(max(len(self.left_size), len(self.pieces)))), pa.string())
        self.left_bytes = pa.array(sorted(ids, key=ids.get), pa.large_binary())
        self.right_bytes = pa.array(self.pieces, pa.large_binary())
        self.known: dict[bytes, tuple[str, bytes]] = {}

    def encoded(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The ids of each text after a space; none where the tokens' bytes are not the text's."""
        texts = [text or "" for text in texts]
        left = [self.left.encode_to_numpy(" " + text if text else "") for text in texts]
        right = [np.array(ids, np.uint32) for ids in self.right.encode(texts, num_threads=1)]
        whole = [(" " + text if text else "").encode() for text in texts]
        if not spelled(self.left_bytes, left) == spelled(self.right_bytes, right) == b"".join(whole):
            for i, text in enumerate(whole):
                if not spelled(self.left_bytes, left[i : i + 1]) == spelled(self.right_bytes, right[i : i + 1]) == text:
                    left[i] = right[i] = np.zeros(0, np.uint32)
        return left, right

    def _aligned(self, windows: list[bytes]) -> Iterator[tuple[str, bytes]]:
        """The groups of each window as text, and the numbers of its links."""
        both = np.frombuffer(b"".join(windows), np.uint32)
        a, b = both[both < SECOND], both[both >= SECOND] - SECOND
        a_end, b_end = np.cumsum(self.left_size[a]), np.cumsum(self.right_size[b])
        ends = np.zeros(int(a_end[-1]) + 1, bool)
        ends[a_end] = True
        b_last = np.flatnonzero(ends[b_end])
        a_last = np.searchsorted(a_end, b_end[b_last])

        def joined(texts: pa.Array, last: np.ndarray, by: str) -> pa.Array:
            return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, last + 1), pa.int32()), texts), by)

        sides = [joined(self.digits.take(pa.array(ids)), last, ",") for ids, last in ((a, a_last), (b, b_last))]
        # A window ends where its last token does.
        a_tokens = np.append(0, np.cumsum(both < SECOND))[np.cumsum([len(w) // 4 for w in windows])]
        last = np.searchsorted(a_last, a_tokens - 1)
        texts = joined(pc.binary_join_element_wise(*sides, "|"), last, ";").to_pylist()
        links = np.searchsorted(self.links, (a[a_last].astype(np.int64) << 32) + b[b_last]).astype(np.int32).tobytes()
        ends = [0, *(4 * (last + 1)).tolist()]
        return zip(texts, [links[i:j] for i, j in zip(ends, ends[1:])])

    def aligned(self, left: list[np.ndarray], right: list[np.ndarray]) -> tuple[list[str], list[bytes]]:
        """The groups and the links of each text, from its ids in both vocabularies."""
        a, b = np.concatenate(left), np.concatenate(right)
        a_from, b_from = (np.cumsum(size[ids]) - size[ids] for size, ids in ((self.left_size, a), (self.right_size, b)))
        spaced = np.zeros(int(self.left_size[a].sum()), bool)
        spaced[b_from[self.right_space[b]]] = True
        # Every text begins with a space, so no window reaches into the next text.
        a_cut = np.flatnonzero(self.left_space[a] & spaced[a_from])
        b_cut = np.searchsorted(b_from, a_from[a_cut])
        text_of = np.searchsorted(np.cumsum([len(ids) for ids in left]), a_cut, side="right")
        # The ids of a window stand together, those of the first vocabulary before those of the second.
        both = np.empty(len(a) + len(b), np.uint32)
        both[np.arange(len(a)) + np.repeat(b_cut, np.diff(a_cut, append=len(a)))] = a
        both[np.arange(len(b)) + np.repeat(np.append(a_cut, len(a))[1:], np.diff(b_cut, append=len(b)))] = b + SECOND
        cut, both = [*(4 * (a_cut + b_cut)).tolist(), both.nbytes], both.tobytes()
        windows = [both[i:j] for i, j in zip(cut, cut[1:])]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        found = list(map(self.known.get, windows))
        missing = [i for i, window in enumerate(found) if window is None]
        if missing:
            new = list({windows[i] for i in missing})
            self.known.update(zip(new, self._aligned(new)))
            for i in missing:
                found[i] = self.known[windows[i]]
        ends = np.searchsorted(text_of, np.arange(len(left) + 1)).tolist()
        texts = [found[i:j] for i, j in zip(ends, ends[1:])]
        return [";".join([w[0] for w in text]) for text in texts], [b"".join([w[1] for w in text]) for text in texts]


@lru_cache(maxsize=1)
def _aligner(byte_model: str, piece_model: bytes) -> Aligner:
    return Aligner(byte_model, piece_model)


GROUPED = "doc_id long, n_a long, n_b long, n_groups long, groups string, links binary"


def _grouped(byte_model: str, piece_model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_model, piece_model)
        pack = zstandard.ZstdCompressor(level=1).compress
        for batch in slices(batches, 128):
            left, right = aligner.encoded(batch["text"].to_pylist())
            groups, links = aligner.aligned(left, right)
            counts = [pa.array([len(x) for x in part], pa.int64()) for part in (left, right)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *counts, pa.array([len(x) // 4 for x in links], pa.int64()), pa.array(groups, pa.string()), pa.array(map(pack, links), pa.binary())],
                ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"],
            )

    return run


def token_groups(docs: DataFrame, byte_model_file: str, piece_model_file: str) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, groups, links) for every row of ``docs``.

    ``groups`` lists the groups of tokens that cover the same bytes, as in
    ``a1,a2|b1;a3|b2,b3``; ``links`` holds the packed numbers of the linked tokens.
    Special tokens in a text count as plain text. Texts that are null, empty or
    not the same in both vocabularies' bytes have no tokens. Repeated and null
    ids keep their rows.
    """
    with open(byte_model_file, encoding="utf-8") as byte_model, open(piece_model_file, "rb") as piece_model:
        run = _grouped(byte_model.read(), piece_model.read())
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, GROUPED)


def _numbers(column: pa.Array) -> list[np.ndarray]:
    unpack = zstandard.ZstdDecompressor().decompress
    return [np.frombuffer(unpack(packed), np.int32) for packed in column.to_pylist()]


def _totals(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in slices(batches):
            counts += np.bincount(np.concatenate(_numbers(batch["links"])), minlength=size)
        link = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(link.astype(np.int32)), pa.array(counts[link])], ["link", "n"])

    return run


def _judged(known):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, best = known.value
        for batch in slices(batches):
            links = _numbers(batch["links"])
            sums = [pa.array([int(x[i].sum()) for i in links], pa.int64()) for x in (best, counts)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *sums], [*batch.schema.names, "n_best", "count_sum"])

    return run


def link_counts(grouped: DataFrame, byte_model_file: str, piece_model_file: str) -> DataFrame:
    """``grouped``, which holds ``links`` of ``token_groups`` and is read twice,
    with ``n_best`` and ``count_sum`` instead.

    A link counts as often as its two tokens are linked in all rows.
    ``count_sum`` adds that up over a text's links; ``n_best`` is the number of
    links that no other one of the same piece exceeds.
    """
    with open(byte_model_file, encoding="utf-8") as file:
        left = byte_tokens(file.read())
    links = possible_links(left, piece_bytes(sentencepiece.SentencePieceProcessor(model_file=piece_model_file)))
    counts = np.zeros(len(links), np.int64)
    totals = grouped.select("links").mapInArrow(_totals(len(links)), "link int, n long").groupBy("link").agg(F.sum("n").alias("n")).toArrow()
    counts[totals["link"].to_numpy()] = totals["n"].to_numpy()
    piece = links & (2**32 - 1)
    most = np.zeros(piece.max() + 1, np.int64)
    np.maximum.at(most, piece, counts)
    # As long as the list of possible links, however many texts there are.
    known = grouped.sparkSession.sparkContext.broadcast((counts, counts == most[piece]))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in grouped.schema)
    return grouped.mapInArrow(_judged(known), f"{schema}, n_best long, count_sum long").drop("links")
