"""Words and shingles of whole Arrow text columns as numpy arrays of hashes.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return, with A-Z lower-cased.  Its hash depends on the word
alone, so hashes from different tasks and runs agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5

_WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# a fixed random number for each byte, the same for a letter in either case
_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)[LOWER]
_BASE = 0x9E3779B97F4A7C15
_CHUNK = 1 << 20


def small_slices(batches: Iterator[pa.RecordBatch], column: str, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``size`` bytes of ``column``; a longer value comes alone, whole."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False))
        row = 0
        while row < len(batch):
            done = ends[row - 1] if row else 0
            after = max(row + 1, int(np.searchsorted(ends, done + size, "right")))
            yield batch.slice(row, after - row)
            row = after


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers as bytes, all lowest bytes first and all highest last, so that unused high bytes compress to nothing."""
    return numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes()


def unpack(packed: bytes, dtype: type) -> np.ndarray:
    """The numbers that :func:`pack` wrote."""
    width = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(width, -1).T).view(dtype).ravel()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a one-to-one map)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP = _powers(_BASE, _CHUNK)
_DOWN = _powers(pow(_BASE, -1, 2**64), _CHUNK)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a column and where each text starts; a null text is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or starts[-1] == starts[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def word_spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts, where each word starts and ends in them, and the index of each text's first word (one more entry at the end)."""
    data, texts_at = text_bytes(texts)
    solid = np.concatenate([[False], ~_WHITE[data], [False]])
    inner = texts_at[(texts_at > 0) & (texts_at < len(data))]
    cut = np.zeros(len(data) + 1, bool)  # a word also ends where its text ends
    cut[inner] = True
    starts = np.flatnonzero(solid[1:] & (~solid[:-1] | cut))
    ends = np.flatnonzero(solid[:-1] & (~solid[1:] | cut))
    return data, starts, ends, np.searchsorted(starts, texts_at)


def hashes_of(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each word ``data[start:end]``."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        # as many whole words as fit a chunk, or a single longer one
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _CHUNK, "left")))
        low, size = starts[i], int(ends[j - 1] - starts[i])
        up, down = (_UP, _DOWN) if size <= _CHUNK else (_powers(_BASE, size), _DOWN)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_CODES[data[low : low + size]] * up[:size], out=sums[1:])
        out[i:j] = (sums[ends[i:j] - low] - sums[starts[i:j] - low]) * down[starts[i:j] - low]
        i = j
    return mix(out)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the index of each text's first word (one more entry at the end)."""
    data, starts, ends, first = word_spans(texts)
    return hashes_of(data, starts, ends), first


def shingle_set(words: np.ndarray) -> np.ndarray:
    """Sorted distinct hashes of a text's five-word shingles; fewer words form one shingle, none an empty set."""
    if not len(words):
        return words
    width = min(SHINGLE_WORDS, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        total = mix(total + words[k : len(words) - width + 1 + k])
    return np.unique(total)
