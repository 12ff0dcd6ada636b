"""Small helpers on single texts, used inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

#: The ASCII characters that separate words and are stripped from lines.
WHITE = " \t\n\x0b\x0c\r"


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit integers scrambled so that every input bit moves every output bit."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return values ^ (values >> np.uint64(31))


def shingles(text: str | None, words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct runs of ``words`` lower-case words of a text, in
    ascending order, and how often each occurs.

    A shorter text counts as one run; a text without words has none.
    """
    parts = (text or "").lower().encode("utf-8", "replace").split()
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(parts))
    words = min(words, len(parts))
    runs = np.zeros(len(parts) - words + 1, np.uint64)
    for i in range(words):
        runs = mixed(runs + hashes[i : i + len(runs)])
    return np.unique(runs, return_counts=True)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that what a task makes of them stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
