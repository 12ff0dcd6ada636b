"""Secrets in texts: known forms, and strings that no dictionary explains.

Besides the usual forms, a string near a word such as "token" or "bearer" is
reported if it is new: Zstandard, primed with the corpus's own identifiers,
compresses the text before the string with and without it, and the string
needs nearly a byte for each of its characters. Names and words, however long,
consist of pieces that the identifiers or the text before them already have.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerhouse.llm.texts import slices

#: Identifier pieces in the dictionary.
PIECES = 8192
#: Characters of text before a string that count as its surroundings, and how many
#: may lie between a string and a sensitive word, or a new string before it.
BEFORE, NEAR = 240, 60
#: Shorter strings are not measured: their compressed sizes say too little.
SHORTEST = 16
#: Marginal compressed bytes a character from which on a string is new.
NOVEL = 0.7

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
SENSITIVE = re.compile(r"passw|pwd|passphrase|secret|token|api[ _-]?key|private[ _-]?key|credential|authorization|bearer", re.I | re.A)
#: Parts of the words above, one of which each of them holds.
HINTS = ("pass", "pwd", "secret", "token", "key", "credential", "authorization", "bearer")
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=~-]{{{SHORTEST},}}")
KINDS = ("assign", "access", "hex", "novel")
SPANS = "doc_id long, spans array<struct<kind:string,start:int,end:int>>"


def identifier_pieces(docs: DataFrame, limit: int = PIECES) -> list[str]:
    """The runs of letters found in the most different long strings of the
    corpus. Copies of a string count once, so a secret in many copies of a
    document does not become an identifier."""
    strings = docs.select(F.explode(F.regexp_extract_all("text", F.lit("[A-Za-z0-9_-]{12,}+"), F.lit(0))).alias("string")).distinct()
    pieces = strings.select(F.explode(F.regexp_extract_all("string", F.lit("[A-Za-z]{4,}+"), F.lit(0))).alias("piece"))
    top = pieces.groupBy("piece").agg(F.count("*").alias("n")).where("n > 1").orderBy(F.desc("n"), "piece").limit(limit)
    return [row.piece for row in top.collect()]


class Novelty:
    """Measures how new a string is after the text before it."""

    def __init__(self, pieces: list[str]):
        # Zstandard reaches the end of a dictionary most cheaply.
        words = " ".join(reversed(pieces)).encode() or b"        "
        dictionary = zstandard.ZstdCompressionDict(words, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=12)
        self.pack = zstandard.ZstdCompressor(dict_data=dictionary, level=12).compress

    def __call__(self, before: str, string: str) -> float:
        known = before.encode("utf-8", "replace")
        return (len(self.pack(known + string.encode())) - len(self.pack(known))) / len(string)


def known_spans(text: str, low: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the usual forms; ``low`` is the text in lower case."""
    spans = []
    if any(hint in low for hint in ("passw", "secret", "token", "api")):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return spans + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def new_spans(text: str, spans: list[tuple[int, int, int]], novelty: Novelty) -> list[tuple[int, int, int]]:
    """Strings near sensitive words that are new and overlap none of ``spans``.

    What is near a new string counts as near the word, so a key of many lines is
    followed to its end. New strings do not explain others: each copy is found.
    A string that holds a sensitive word may also be new from that word on. Each
    string is measured twice at most, so the work follows the length of the text.
    """
    words = [word.span() for word in SENSITIVE.finditer(text)]
    word_starts, word_ends = [a for a, _ in words], [b for _, b in words]
    found, new = [], set()
    before, upto, reach = "", 0, -1
    for string in CANDIDATE.finditer(text) if words else ():
        start, end = string.span()
        earlier, later = bisect_right(word_ends, start), bisect_left(word_starts, end)
        near = start <= reach or (earlier > 0 and start - word_ends[earlier - 1] <= NEAR)
        near = near or (later < len(words) and word_starts[later] - end <= NEAR)
        tries = [start] if near else []
        inner = bisect_right(word_ends, end)
        if inner > earlier and end - word_ends[inner - 1] >= SHORTEST:
            tries.append(word_ends[inner - 1])
        for at in tries:
            around = (before + text[max(upto, at - BEFORE) : at])[-BEFORE:]
            if text[at:end] in new or novelty(around, text[at:end]) >= NOVEL:
                new.add(text[at:end])
                found.append((at, end))
                before, upto, reach = around, end, end + NEAR
                break
    known = sorted((a, b) for a, _, b in spans)
    starts, ends = [a for a, _ in known], list(accumulate((b for _, b in known), max))

    def free(start: int, end: int) -> bool:
        earlier = bisect_left(starts, end)
        return not earlier or ends[earlier - 1] <= start

    return [(start, 3, end) for start, end in found if free(start, end)]


def _scanned(pieces: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        novelty = Novelty(pieces)
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        for batch in slices(batches):
            out = []
            for text in batch["text"].to_pylist():
                text = text or ""
                low = text.lower()
                spans = known_spans(text, low)
                if any(hint in low for hint in HINTS):
                    spans += new_spans(text, spans, novelty)
                out.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(spans)])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(out, pa.list_(kind))], ["doc_id", "spans"])

    return run


def secret_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for every row of ``docs``: kind, start and end of each
    secret in its whole text, in characters, by start and then by kind.

    Kinds are assign (a password, secret, token or key with its value), access
    (a cloud access key), hex (24 hex digits or more) and novel (a new string of 16
    characters or more, at most 60 from a sensitive word). Null and empty texts have
    no spans, an empty table gives an empty result, and repeated and null ids keep
    their rows.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(_scanned(identifier_pieces(rows)), SPANS)
