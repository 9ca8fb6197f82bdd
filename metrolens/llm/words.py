"""Words of many texts as NumPy arrays of 64-bit hashes.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Texts are laid end to end in one byte buffer,
so that hashing costs a few array passes and no Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

#: Texts are hashed in buffers of about this many bytes, which a processor's cache holds; a longer text gets a buffer of its own.
BUFFER_BYTES = 1 << 17

_RANDOM = np.random.default_rng(20_240_501)
_BYTE_CODES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_CODES[_SPACE] = 0
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]
_STEP = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(1 << 12, _STEP, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def buffers(texts: Iterable[bytes | None], size: int = BUFFER_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Cut a sequence of texts into lists of about `size` bytes, each with the index of its first text."""
    held, held_bytes, first = [], 0, 0
    for i, text in enumerate(texts):
        text = text or b""
        if held and held_bytes + len(text) > size:
            yield first, held
            held, held_bytes, first = [], 0, i
        held.append(text)
        held_bytes += len(text)
    if held:
        yield first, held


def word_hashes(texts: list[bytes], lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and for each text the number of its words."""
    buffer = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    space = _SPACE[buffer]
    begins = ~space
    begins[1:] &= space[:-1]
    starts = np.flatnonzero(begins)
    text_ends = np.cumsum(lengths + 1)
    upto = np.searchsorted(starts, text_ends)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(texts), np.int64)
    at = np.arange(len(buffer), dtype=np.int32)
    at[: starts[0]] = 0
    at[starts[0] :] -= np.repeat(starts, np.diff(starts, append=len(buffer))).astype(np.int32)
    powers = _POWERS
    if (longest := int(at.max()) + 1) > len(powers):
        powers = np.cumprod(np.full(longest, _STEP, np.uint64))
    codes = (_LOWER_CODES if lower else _BYTE_CODES)[buffer]
    codes *= powers[at]
    return mix(np.add.reduceat(codes, starts)), np.diff(upto, prepend=0)


def gram_hashes(words: np.ndarray, counts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of n words inside each text, in order, and for each text the number of its runs."""
    runs = np.maximum(counts - n + 1, 0)
    if not runs.any():
        return np.empty(0, np.uint64), runs
    total = len(words) - n + 1
    grams = np.zeros(total, np.uint64)
    for i in range(n):
        grams *= _STEP
        grams += words[i : i + total]
    first = np.cumsum(counts) - counts
    inside = np.repeat(first - (np.cumsum(runs) - runs), runs) + np.arange(runs.sum())
    return mix(grams[inside]), runs
