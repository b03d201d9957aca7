"""Words and word n-grams of Arrow text columns as flat numpy arrays.

A slice of documents is handled as one byte array: words are found with a
256-entry table of word bytes, hashed by a polynomial over their bytes, and
n-grams by a polynomial over word hashes. Nothing is allocated per word, and a
slice holds about a megabyte of text (or one document), so memory stays bounded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tabforge.session import ensure_checkpoint_dir

SLICE_BYTES = 1 << 20
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD6E8FEB86659FD93
NO_HASH = np.uint64(0xFFFFFFFFFFFFFFFF)

# Bytes of words: ASCII letters and digits and every byte of a non-ASCII character.
ALNUM = np.zeros(256, bool)
ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
# Bytes of white-space separated words: all but space and the five ASCII line and tab controls.
NON_SPACE = np.ones(256, bool)
NON_SPACE[[32, *range(9, 14)]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """base^i and base^-i modulo 2^64 for i < size."""
    inverse = pow(base, -1, 1 << 64)
    made = []
    for b in (base, inverse):
        steps = np.full(size, b, np.uint64)
        steps[0] = 1
        made.append(np.cumprod(steps, dtype=np.uint64))
    return made[0], made[1]


@cache
def _usual_powers(base: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(base, SLICE_BYTES + SLICE_BYTES // 4)


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Tables of n powers at least. Only those for a usual slice are kept; one for a very long text is made anew."""
    usual = _usual_powers(base)
    return usual if n <= len(usual[0]) else _powers(base, n)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words:
    """Words of several texts: byte ranges, text number and 64-bit hash of each word.

    `word_bytes` is a table of the bytes that words hold, or a function that marks them in a byte array.
    `hashed` may leave bytes of words out of the hash, such as punctuation at their end.
    """

    def __init__(self, texts: pa.Array, word_bytes: np.ndarray | Callable[[np.ndarray], np.ndarray] = ALNUM, lower: bool = True,
                 hashed: np.ndarray | None = None):
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        texts = texts.cast(pa.large_string()).fill_null("")
        self.n = len(texts)
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + self.n + 1]
        body = texts.buffers()[2]
        whole = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
        data = whole[offsets[0]: offsets[-1]] if self.n else whole[:0]
        self.offsets = offsets - offsets[0] if self.n else np.zeros(1, np.int64)
        self.data = LOWER[data] if lower else data
        inside = word_bytes(self.data) if callable(word_bytes) else word_bytes[self.data]
        edges = self.offsets[(self.offsets < len(data))]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        first[edges] = inside[edges]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        edges = self.offsets[self.offsets > 0] - 1
        last[edges] = inside[edges]
        self.start = np.flatnonzero(first)
        self.end = np.flatnonzero(last) + 1
        self.doc = np.searchsorted(self.offsets, self.start, "right") - 1
        self.first_word = np.searchsorted(self.start, self.offsets)  # word index where each text begins
        if len(self.start):
            power, inverse = powers(BYTE_BASE, len(data))
            terms = (self.data.astype(np.uint64) + np.uint64(1)) * power[: len(data)]
            terms[~(inside if hashed is None else hashed[self.data])] = 0
            self.hash = mix(np.add.reduceat(terms, self.start) * inverse[self.start])
        else:
            self.hash = np.zeros(0, np.uint64)

    def counts(self) -> np.ndarray:
        return np.diff(self.first_word)

    def grams(self, k: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the k words from each word on, and whether they lie in one text; both shorter by k - 1."""
        n = len(self.hash) - k + 1
        if n <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, bool)
        power, inverse = powers(WORD_BASE, len(self.hash) + 1)
        words = mix(self.hash + np.uint64(seed)) if seed else self.hash
        total = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * power[: len(words)], out=total[1:])
        return mix((total[k:] - total[:-k]) * inverse[:n]), self.doc[k - 1:] == self.doc[:n]

    def span_hash(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Hash of the words start..stop-1, equal for equal word sequences."""
        power, inverse = powers(WORD_BASE, len(self.hash) + 1)
        total = np.zeros(len(self.hash) + 1, np.uint64)
        np.cumsum(self.hash * power[: len(self.hash)], out=total[1:])
        return mix((total[stop] - total[start]) * inverse[start] + (stop - start).astype(np.uint64))

    def text(self, i: int) -> str:
        """One word as it was hashed."""
        return self.data[self.start[i]: self.end[i]].tobytes().decode("utf-8", "replace")


def slices(batches: Iterator[pa.RecordBatch], text: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each part holds about `most` bytes of text, and one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False)
        part = (np.cumsum(sizes, dtype=np.int64) - sizes) // most
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def checkpointed(df: DataFrame) -> DataFrame:
    """The same rows with their lineage cut, kept in the session's shared checkpoint folder."""
    spark: SparkSession = df.sparkSession
    ensure_checkpoint_dir(spark)
    return df.checkpoint(eager=True)


def sliding(best: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """np.minimum or np.maximum over every `width` neighbours, in about log2(width) passes."""
    if len(x) < width:
        return x[:0]
    size = 1
    while size * 2 <= width:
        x = best(x[:-size], x[size:])
        size *= 2
    rest = width - size
    return best(x[: len(x) - rest], x[rest:]) if rest else x
