"""Words, n-grams and pieces of text as 64-bit hashes, computed for whole Arrow batches.

A word's hash is a polynomial over its bytes modulo 2**64, so the hash of any stretch of
text follows from prefix sums and a batch costs a handful of numpy passes instead of one
Python object per word. Text is read in slabs of about a megabyte, cut between words, so
memory does not depend on the length of a text.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLAB_BYTES = 1 << 20

_STEP = 0x9E3779B97F4A7C15
_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xA0761D6478BD642F)
    x ^= x >> np.uint64(32)
    return x


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_tables: dict[str, np.ndarray] = {"up": _powers(_BASE, 1), "down": _powers(_INVERSE, 1)}


def _prefix_sums(symbols: np.ndarray) -> np.ndarray:
    size = len(symbols) + 1
    if len(_tables["up"]) < size:
        _tables["up"] = _powers(_BASE, max(size, SLAB_BYTES + 1))
        _tables["down"] = _powers(_INVERSE, max(size, SLAB_BYTES + 1))
    sums = np.zeros(size, dtype=np.uint64)
    np.cumsum(symbols * _tables["up"][: size - 1], out=sums[1:])
    return sums


def stretch_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``symbols[start:end]`` for every pair of bounds; equal stretches hash alike."""
    sums = _prefix_sums(symbols)
    return mix((sums[ends] - sums[starts]) * _tables["down"][starts])


#: Two letters can be put in an order that fools the polynomial, but only over more letters than this.
LONG_WORD = 256


def word_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """As :func:`stretch_hashes`, for words: very long ones get a cryptographic hash instead."""
    hashes = stretch_hashes(symbols, starts, ends)
    for i in np.flatnonzero(ends - starts > LONG_WORD).tolist():
        digest = blake2b(np.ascontiguousarray(symbols[starts[i] : ends[i]]).tobytes(), digest_size=8).digest()
        hashes[i] = np.frombuffer(digest, np.uint64)[0]
    return hashes


def deletion_hashes(symbols: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For every symbol the hash of its sequence without it.

    ``counts`` gives the lengths of the sequences that ``symbols`` holds one after another. The
    hashes compare with those of :func:`stretch_hashes` for whole sequences.
    """
    sums = _prefix_sums(symbols)
    ends = np.cumsum(counts)
    start, end, at = np.repeat(ends - counts, counts), np.repeat(ends, counts), np.arange(len(symbols))
    down = _tables["down"]
    return mix((sums[at] - sums[start]) * down[start] + (sums[end] - sums[at + 1]) * down[start] * np.uint64(_INVERSE))


def _lower_bytes() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


LOWER = _lower_bytes()
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))[LOWER]


def _word_bytes(separators: set[int]) -> np.ndarray:
    return np.array([LOWER[b] not in separators for b in range(256)])


#: Runs of digits, letters and bytes of non-ASCII characters.
ALPHANUMERIC = _word_bytes({*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)})
#: Runs of anything but ASCII white space.
NON_SPACE = _word_bytes({0x20, *range(0x09, 0x0E)})


def utf8(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offset at which each begins (NULL: no bytes)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def hash_words(texts: pa.Array | pa.ChunkedArray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of words of each text.

    A-Z count as a-z. ``word_bytes`` says which bytes belong to words.
    """
    data, bounds = utf8(texts)
    starts_at: list[np.ndarray] = [np.zeros(0, np.int64)]
    hashes: list[np.ndarray] = [np.zeros(0, np.uint64)]
    at, size = 0, SLAB_BYTES
    while at < len(data):
        end = min(at + size, len(data))
        inside = word_bytes[data[at:end]]
        if end < len(data):
            gaps = np.flatnonzero(~inside[-4096:])
            if len(gaps) == 0:
                gaps = np.flatnonzero(~inside)
            else:
                gaps = gaps + max(0, len(inside) - 4096)
            text_start = int(bounds[np.searchsorted(bounds, end, side="right") - 1])
            cut = max(text_start, at + int(gaps[-1]) + 1 if len(gaps) else at)
            if cut <= at:
                size *= 2
                continue
            end, inside = cut, inside[: cut - at]
        first = np.zeros(len(inside) + 1, dtype=bool)
        own = bounds[np.searchsorted(bounds, at) : np.searchsorted(bounds, end, side="right")] - at
        first[own] = True
        first[0] = first[-1] = True
        follows = np.zeros(len(inside), dtype=bool)
        follows[1:] = inside[:-1]
        leads = np.zeros(len(inside), dtype=bool)
        leads[:-1] = inside[1:]
        starts = np.flatnonzero(inside & (~follows | first[:-1]))
        ends = np.flatnonzero(inside & (~leads | first[1:])) + 1
        hashes.append(word_hashes(_BYTE_VALUES[data[at:end]], starts, ends))
        starts_at.append(starts + at)
        at, size = end, SLAB_BYTES
    edges = np.searchsorted(np.concatenate(starts_at), bounds)
    return np.concatenate(hashes), np.diff(edges)


def ngram_hashes(words: np.ndarray, counts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """One hash for each run of ``n`` words within a text, and the number of runs of each text.

    A text of fewer words, but not none, has one run: its whole sequence.
    """
    total = len(words)
    factors = _powers(_BASE, n + 1)[1:]
    sums = np.zeros(total, dtype=np.uint64)
    for j in range(min(n, total)):
        sums[: total - j] += words[j:] * factors[j]
    ends = np.cumsum(counts)
    whole = np.repeat(ends, counts) - np.arange(total) >= n
    short = np.flatnonzero((counts > 0) & (counts < n))
    for text in short:
        start, length = ends[text] - counts[text], int(counts[text])
        sums[start] = np.uint64(length) + np.sum(words[start : start + length] * factors[:length], dtype=np.uint64)
        whole[start] = True
    return mix(sums[whole]), np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))


__all__ = [
    "ALPHANUMERIC",
    "LOWER",
    "NON_SPACE",
    "SLAB_BYTES",
    "deletion_hashes",
    "hash_words",
    "mix",
    "ngram_hashes",
    "stretch_hashes",
    "utf8",
    "word_hashes",
]
