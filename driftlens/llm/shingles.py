"""Word shingles of whole texts, hashed for many documents at once with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5

#: Bytes of text hashed at a time; a longer document is hashed alone.
SLICE_BYTES = 1 << 18

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_BASE = 0x9E3779B97F4A7C15
_SEED = np.uint64(0xD6E8FEB86659FD93)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(32))) * _SEED
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return values ^ (values >> np.uint64(32))


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))[_LOWER]


def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base % (1 << 64), np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


_POWERS: dict[str, np.ndarray] = {}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, kept for the usual slice size."""
    if size > SLICE_BYTES:
        return _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
    if not _POWERS:
        _POWERS.update(up=_powers(_BASE, SLICE_BYTES), down=_powers(pow(_BASE, -1, 1 << 64), SLICE_BYTES))
    return _POWERS["up"], _POWERS["down"]


def _slice_sets(data: np.ndarray, bounds: np.ndarray, words: int) -> Iterator[np.ndarray]:
    size = len(data)
    up, down = _power_tables(size + 1)
    inside = ~_SPACE[data]
    breaks = np.zeros(size + 1, bool)
    breaks[bounds] = True
    before = np.concatenate([[False], inside[:-1]]) if size else inside
    starts = np.flatnonzero(inside & (~before | breaks[:-1]))
    after = np.concatenate([inside[1:], [False]]) if size else inside
    ends = np.flatnonzero(inside & (~after | breaks[1:])) + 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[data] * up[:size])])
    hashes = mixed((sums[ends] - sums[starts]) * down[starts])
    firsts = np.searchsorted(starts, bounds)
    factors = _powers(0xC2B2AE3D27D4EB4F, words + 1)[1:]
    count = max(0, len(hashes) - words + 1)
    joined = np.zeros(count, np.uint64)
    for k in range(words):
        joined += hashes[k:k + count] * factors[k]
    joined = mixed(joined)
    for lo, hi in zip(firsts[:-1], firsts[1:]):
        if hi - lo >= words:
            found = np.sort(joined[lo:hi - words + 1])
            yield found[np.concatenate([[True], found[1:] != found[:-1]])]
        elif hi > lo:
            yield mixed(np.sum(hashes[lo:hi] * factors[:hi - lo], keepdims=True) + np.uint64(hi - lo))
        else:
            yield np.empty(0, np.uint64)


def shingle_sets(texts: pa.Array, words: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct shingles.

    A-Z count as lower case; words are separated by space, tab, line feed,
    vertical tab, form feed and carriage return.  A text with fewer than
    ``words`` words has them all as its one shingle; a NULL text or one
    without words has none.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES - 1, "right")) - 1)
        yield from _slice_sets(data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at], words)
        at = to


def set_hash(shingles: np.ndarray) -> int:
    """One signed 64-bit hash of a whole set of shingles."""
    with np.errstate(over="ignore"):
        total = np.add.reduce(mixed(shingles + _SEED)) + np.uint64(len(shingles))
    return int(mixed(np.array([total]))[0].view(np.int64))
