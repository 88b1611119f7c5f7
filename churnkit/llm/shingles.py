"""Word shingles of whole texts as 64-bit hashes, computed inside Arrow tasks.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z. A text's shingles are its distinct
runs of ``width`` words. A text of fewer words has one shingle, the whole word
sequence; a text without words has none. Texts are hashed block by block, so a
very long text, or a very long word, needs no more than a few times its own
size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

WIDTH = 5

_BLOCK = 1 << 17
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_CODES = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CODES[65:91] = _CODES[97:123]


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_UP = _powers(_BASE, _BLOCK + 1)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), _BLOCK + 1)
_WORD_STEPS = _powers(0xD1342543DE82EF95, 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over the whole 64-bit range, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: np.ndarray) -> np.ndarray:
    """One hash per word of a text given as UTF-8 bytes."""
    out: list[np.ndarray] = []
    begun, length = 0, 0  # hash and size of a word that the last block cut
    for at in range(0, len(data), _BLOCK):
        part = data[at : at + _BLOCK]
        word = ~_SPACE[part]
        edge = np.flatnonzero(np.diff(word, prepend=False, append=False))
        starts, ends = edge[::2], edge[1::2]
        if length and not word[0]:
            out.append(np.array([begun], dtype=np.uint64))
            length = 0
        if not len(starts):
            continue
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_CODES[part] * _UP[: len(part)], out=sums[1:])
        hashes = (sums[ends] - sums[starts]) * _DOWN[starts]
        if length:
            hashes[0] = (begun + int(hashes[0]) * pow(_BASE, length, 1 << 64)) & _MASK
        if ends[-1] == len(part):
            length = int(ends[-1] - starts[-1]) + (length if len(starts) == 1 else 0)
            begun, hashes = int(hashes[-1]), hashes[:-1]
        else:
            length = 0
        out.append(hashes)
    if length:
        out.append(np.array([begun], dtype=np.uint64))
    return mix(np.concatenate(out)) if out else np.empty(0, dtype=np.uint64)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def shingle_set(data: np.ndarray, width: int = WIDTH) -> np.ndarray:
    """The sorted distinct shingle hashes of one text."""
    words = word_hashes(data)
    if not len(words):
        return words
    n = min(width, len(words))
    total = np.full(len(words) - n + 1, n, dtype=np.uint64)
    for k in range(n):
        total += words[k : len(words) - n + 1 + k] * _WORD_STEPS[k]
    return distinct(mix(total))


def utf8(column: pa.Array) -> list[np.ndarray]:
    """The bytes of each text of an Arrow string or binary column, without copying; null is empty."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8) if column.buffers()[2] else np.empty(0, dtype=np.uint8)
    texts = [data[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
    if column.null_count:
        texts = [t if ok else data[:0] for t, ok in zip(texts, column.is_valid().to_pylist())]
    return texts
