"""Hashes of words and word n-grams for whole Arrow text columns, without a Python loop over words.

A word's hash is a polynomial over its bytes modulo 2**64, so the hashes of all
words of a chunk come from one product and one segmented sum.  Words are runs of
anything but space, tab, line feed, vertical tab, form feed and carriage return.
ASCII letters are compared in lower case unless `fold` is off.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_STEP = 0x9E3779B97F4A7C15  # any odd number has an inverse modulo 2**64
_SPACES = [0x20, *range(0x09, 0x0E)]


@lru_cache(maxsize=2)
def _byte_values(fold: bool) -> np.ndarray:
    """A random value per byte; 0 for white space, upper case as lower case when folding."""
    values = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
    if fold:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[_SPACES] = 0
    return values


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the step and of its inverse."""
    steps = []
    for factor in (_STEP, pow(_STEP, -1, 2**64)):
        power = np.full(size, factor, np.uint64)
        power[0] = 1
        steps.append(np.cumprod(power, dtype=np.uint64))
    return steps[0], steps[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _hash_words(data: np.ndarray, text_starts: np.ndarray, fold: bool) -> tuple[np.ndarray, np.ndarray]:
    """Start positions and hashes of the words in `data`; no word crosses a text start."""
    values = _byte_values(fold)[data]
    solid = values != 0
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    heads = text_starts[text_starts < len(data)]
    begins[heads] = solid[heads]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return starts, np.empty(0, np.uint64)
    size = max(CHUNK_BYTES, 1 << (len(data) - 1).bit_length())
    powers, inverses = _powers(size)
    sums = np.add.reduceat(values * powers[: len(data)], starts)
    return starts, mix(sums * inverses[starts])


def _hash_long_text(data: np.ndarray, fold: bool) -> np.ndarray:
    """Word hashes of one text larger than a chunk, in pieces that end at white space."""
    parts, at = [], 0
    while at < len(data):
        end = min(at + CHUNK_BYTES, len(data))
        while end < len(data):
            gaps = np.flatnonzero(_byte_values(fold)[data[end : end + CHUNK_BYTES]] == 0)
            if len(gaps):
                end += int(gaps[0])
                break
            end = min(end + CHUNK_BYTES, len(data))
        parts.append(_hash_words(data[at:end], np.zeros(1, np.int64), fold)[1])
        at = end
    return np.concatenate(parts)


def hashed_words(column: pa.Array, fold: bool = True) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, hashes, bounds) per chunk of rows.

    The words of row `first + k` are hashes[bounds[k]:bounds[k + 1]], in order.
    A null text has no words.
    """
    if not len(column):
        return
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        part = data[offsets[row] : offsets[stop]]
        if len(part) > CHUNK_BYTES:
            hashes = _hash_long_text(part, fold)
            yield row, hashes, np.array([0, len(hashes)])
        else:
            cuts = offsets[row : stop + 1] - offsets[row]
            starts, hashes = _hash_words(part, cuts, fold)
            yield row, hashes, np.searchsorted(starts, cuts)
        row = stop


def _places(n: int) -> np.ndarray:
    return np.random.default_rng(12).integers(1, 2**63, 64, dtype=np.uint64)[:n] | np.uint64(1)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the n-grams starting at each word; shorter than `words` by n - 1."""
    count = max(0, len(words) - n + 1)
    total = np.full(count, n, np.uint64)
    for place, factor in enumerate(_places(n)):
        total += words[place : place + count] * factor
    return mix(total)


def distinct_ngrams(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    """For each row the sorted distinct n-gram hashes; a text of fewer than n words is one n-gram."""
    for _, words, bounds in hashed_words(column):
        grams = ngram_hashes(words, n)
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if end - start >= n:
                yield np.unique(grams[start : end - n + 1])
            elif end > start:
                yield ngram_hashes(words[start:end], end - start)
            else:
                yield np.empty(0, np.uint64)
