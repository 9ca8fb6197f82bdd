"""Order of text positions by the text that follows them, compared by hash.

Prefix sums of a polynomial hash give the hash of any stretch of text at once, so a
binary search over the length finds how far two positions agree in a logarithmic
number of steps. A mergesort over many short lists at a time uses that comparison.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BLOCK = 4096
_CODES = np.random.default_rng(100).integers(1, 1 << 63, 256, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    """The first n powers of a number, from the 0th on."""
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, base, np.uint64)]), dtype=np.uint64)


class HashedText:
    """A text whose stretches of up to `length` bytes can be hashed and compared."""

    def __init__(self, text: bytes, length: int):
        self.length = length
        self.bytes = np.frombuffer(text + bytes(length + 8), np.uint8)
        self.words = np.ndarray(len(self.bytes) - 7, np.uint64, self.bytes, strides=(1,))
        blocks = len(self.bytes) // _BLOCK + 1
        # Powers are the product of one from each of two short tables, so that only the sums need memory for every byte.
        summed = np.zeros((blocks, _BLOCK), np.uint64)
        summed.reshape(-1)[: len(self.bytes)] = _CODES[self.bytes]
        summed *= _powers(_BASE, _BLOCK)
        summed *= _powers(pow(_BASE, _BLOCK, 1 << 64), blocks)[:, None]
        self.sums = summed.reshape(-1)
        np.cumsum(self.sums, out=self.sums)
        self.near, self.far = _powers(_INVERSE, _BLOCK), _powers(pow(_INVERSE, _BLOCK, 1 << 64), blocks)

    def hashes(self, at: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Hashes of the stretches of this length that begin at each position; a length is at least 1."""
        return (self.sums[at + length - 1] - np.where(at > 0, self.sums[at - 1], np.uint64(0))) * self.near[at % _BLOCK] * self.far[at // _BLOCK]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes after a and b agree, `length` at most; equal ones are told at the first step."""
        found = np.where(self.hashes(a, self.length) == self.hashes(b, self.length), self.length, 0)
        differ = np.flatnonzero(found == 0)
        found[differ] = self._common_of_different(a[differ], b[differ])
        return found

    def _common_of_different(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        found = np.zeros(len(a), np.int64)
        step = 1 << (self.length.bit_length() - 1)
        while step:
            longer = found + step
            fits = np.minimum(longer, self.length)
            found = np.where((longer <= self.length) & (self.hashes(a, fits) == self.hashes(b, fits)), longer, found)
            step //= 2
        return found

    def less(self, a: np.ndarray, b: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        """Whether the text at a comes before the text at b, or is equal where that counts too."""
        common = self.common(a, b)
        equal = common == self.length
        return np.where(equal, or_equal, self.bytes[a + common] < self.bytes[b + common])

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the bytes themselves agree over the whole length; this settles collisions of the hash."""
        same = np.ones(len(a), bool)
        for offset in [*range(0, self.length - 7, 8), max(self.length - 8, 0)]:
            same &= self.words[a + offset] == self.words[b + offset]
        return same


def sort_suffixes(text: HashedText, at: np.ndarray, lists: np.ndarray) -> np.ndarray:
    """An order of the positions `at` that sorts each list by text; equal ones keep their order.

    `lists` tells each position's list, in ascending order. All lists are merged at
    once, run by run, and each position finds its place in the neighbouring run by
    binary search; lists that are sorted take no further part.
    """
    order = np.arange(len(at))
    if not len(at):
        return order
    first = np.flatnonzero(np.diff(lists, prepend=lists[0] - 1))
    lengths = np.diff(first, append=len(lists))
    begin, length = np.repeat(first, lengths), np.repeat(lengths, lengths)
    width = 1
    while width < lengths.max():
        active = np.flatnonzero(length > width)
        own, start, size = active - begin[active], begin[active], length[active]
        run = own // width
        other = np.minimum((run ^ 1) * width, size)
        low, high = np.zeros(len(active), np.int64), np.minimum(other + width, size) - other
        left = run % 2 == 0
        while (busy := np.flatnonzero(low < high)).size:
            middle = (low[busy] + high[busy]) // 2
            mine, theirs = at[order[active[busy]]], at[order[start[busy] + other[busy] + middle]]
            # Of equal texts those of the left run come first.
            before = text.less(theirs, mine, ~left[busy])
            low[busy] = np.where(before, middle + 1, low[busy])
            high[busy] = np.where(before, high[busy], middle)
        merged = order.copy()
        merged[start + (run & ~1) * width + own - run * width + low] = order[active]
        order, width = merged, 2 * width
    return order
