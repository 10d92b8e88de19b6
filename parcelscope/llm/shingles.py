"""Sets of word shingles as sorted 64-bit hashes, computed in NumPy from UTF-8 bytes.

A word is a run of bytes other than space, tab, line breaks, vertical tab and
form feed; A-Z count as a-z. A text with fewer words than a shingle has its
whole word sequence as its only shingle; one without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _byte_values() -> np.ndarray:
    values = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


BYTE_VALUES = _byte_values()
IN_WORD = np.ones(256, bool)
IN_WORD[[0x20, *range(0x09, 0x0E)]] = False


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a hash over all 64 bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(n: int, base: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2 ** 64."""
    out = np.ones(max(n, 1), np.uint64)
    out[1:] = np.uint64(base)
    return np.multiply.accumulate(out)


_INVERSE = pow(_BASE, -1, 1 << 64)
_UP, _DOWN = _powers(1 << 16, _BASE), _powers(1 << 16, _INVERSE)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _UP, _DOWN
    if n > len(_UP):
        _UP, _DOWN = _powers(2 * n, _BASE), _powers(2 * n, _INVERSE)
    return _UP, _DOWN


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word in ``data`` (bytes)."""
    inside = IN_WORD[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    up, down = _power_tables(len(data) + 1)
    # Prefix sums of byte value times a power of the position; a word's share, moved back to position 0, is its hash.
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[:len(data)], out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * down[starts])


def _chunks(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Runs of texts of about BLOCK_BYTES together; a longer text is a run of its own."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    start = size = 0
    for i, n in enumerate(sizes.tolist()):
        if i > start and size + n > BLOCK_BYTES:
            yield start, i
            start = i
            size = 0
        size += n + 1
    if start < len(sizes):
        yield start, len(sizes)


def shingle_sets(texts: pa.Array, words: int = 5) -> Iterator[np.ndarray]:
    """For every text, its distinct shingle hashes in ascending order; empty for null."""
    for a, b in _chunks(texts):
        raw = [x.as_buffer() if x.is_valid else b"" for x in texts[a:b]]
        data = np.frombuffer(b" ".join(raw), np.uint8)
        offsets = np.cumsum([0, *(len(x) + 1 for x in raw)])
        starts, hashes = word_hashes(data)
        places = np.searchsorted(starts, offsets)
        total = max(0, len(hashes) - words + 1)
        sequence = np.zeros(total, np.uint64)
        for k in range(words):
            sequence = sequence * _STEP + hashes[k:k + total]
        sequence = mix(sequence)
        for first, last in zip(places[:-1].tolist(), places[1:].tolist()):
            if last - first >= words:
                found = np.sort(sequence[first:last - words + 1])
                yield found[np.append(True, found[1:] != found[:-1])]
            elif last > first:
                short = np.array([last - first], np.uint64)
                for i in range(first, last):
                    short = short * _STEP + hashes[i:i + 1]
                yield mix(short)
            else:
                yield np.zeros(0, np.uint64)
