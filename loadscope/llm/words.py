"""Words of whole Arrow text columns as NumPy arrays, with one 64-bit hash each.

Cutting a text into words and hashing them in a Python loop costs about a
microsecond per word. Here a batch is handled as one byte array: a word's hash is
a polynomial over its bytes, taken from running sums, so the cost is a few
nanoseconds per byte. Hashes depend on the word alone, never on the process,
the batch or the position, so they can be compared across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C17)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C17, -1, 1 << 64))
_BYTE_CODES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_UPPER = np.arange(ord("A"), ord("Z") + 1)

#: Separators by byte: ASCII white space; or everything in ASCII that is neither a digit nor a letter.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
NOT_ALPHANUMERIC = np.zeros(256, bool)
NOT_ALPHANUMERIC[:0x80] = True
NOT_ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = False


class Words(NamedTuple):
    """Words of several texts in order; text ``i`` holds words ``first[i]`` to ``first[i + 1] - 1``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """The number of the text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def powers(base: np.uint64, count: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64."""
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS, _INVERSES = powers(_BASE, BLOCK), powers(_INVERSE, BLOCK)


def mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly, so that any of their bits can be used alone."""
    values = values + np.uint64(salt)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and where each text begins; a null counts as an empty text."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    begins = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    if data is None or begins[-1] == begins[0]:
        return np.zeros(0, np.uint8), begins - begins[0]
    return np.frombuffer(data, np.uint8)[begins[0] : begins[-1]], begins - begins[0]


def in_pieces(batches: Iterator[pa.RecordBatch], text: str, most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most_bytes`` of text, at least one row each, so memory stays bounded."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(batch.schema.get_field_index(text))
        ends = text_bytes(column)[1][1:]
        row = 0
        while row < batch.num_rows:
            done = ends[row - 1] if row else 0
            upto = max(row + 1, int(np.searchsorted(ends, done + most_bytes, "right")))
            yield batch.slice(row, upto - row)
            row = upto
    pa.default_memory_pool().release_unused()  # the process waits for other tasks


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """The hash of each span of bytes; spans are in order and don't overlap."""
    codes = _BYTE_CODES.copy()
    if lower:
        codes[_UPPER] = codes[_UPPER + 32]
    hashes, at = np.zeros(len(starts), np.uint64), 0
    while at < len(starts):
        low = starts[at]
        upto = max(at + 1, int(np.searchsorted(ends, low + BLOCK, "right")))
        size = int(ends[upto - 1] - low)
        up, down = (_POWERS, _INVERSES) if size <= BLOCK else (powers(_BASE, size), powers(_INVERSE, size))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(codes[data[low : low + size]] * up[:size], out=sums[1:])
        own = slice(at, upto)
        hashes[own] = (sums[ends[own] - low] - sums[starts[own] - low]) * down[starts[own] - low]
        at = upto
    return mix(hashes)


def words_of(texts: pa.Array, separators: np.ndarray, lower: bool = True) -> Words:
    """The longest runs of bytes that are no separators, text by text; ``lower`` makes A-Z and a-z equal."""
    data, begins = text_bytes(texts)
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(separators[data], out=inside[1:-1])
    opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cuts = begins[(begins > 0) & (begins < len(data))]
    opens[cuts] = inside[1:-1][cuts]
    closes[cuts - 1] = inside[1:-1][cuts - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(hash_spans(data, starts, ends, lower), starts, ends, np.searchsorted(starts, begins))


def hash_words(words: list[str]) -> np.ndarray:
    """The hashes that ``words_of`` gives these single words."""
    texts = pa.array(words, pa.large_string())
    data, begins = text_bytes(texts)
    return hash_spans(data, begins[:-1], begins[1:])
