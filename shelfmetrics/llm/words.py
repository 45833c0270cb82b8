"""Words of whole Arrow text columns as arrays: spans, 64-bit hashes, windows.

A column is handled in blocks of about a megabyte, so memory stays bounded however many
rows a batch has; a longer text makes a block of its own. All steps run over the bytes of
a block at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True

_ODD = 0x9E3779B97F4A7C13
_STEPS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(_STEPS[0])
    x ^= x >> np.uint64(27)
    x *= np.uint64(_STEPS[1])
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=2)
def _byte_values(fold_case: bool) -> np.ndarray:
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))
    values[BLANK] = 0
    if fold_case:
        values[65:91] = values[97:123]
    return values


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2^64, and of its inverse."""
    inverse = np.full(size, pow(_ODD, -1, 1 << 64), np.uint64)
    powers = np.full(size, _ODD, np.uint64)
    powers[0] = inverse[0] = 1
    return np.multiply.accumulate(powers), np.multiply.accumulate(inverse)


@dataclass
class Block:
    """Some consecutive texts of a column. ``bounds``: where each text begins in ``data``."""

    data: np.ndarray
    bounds: np.ndarray
    fold_case: bool = False
    starts: np.ndarray = field(init=False)
    ends: np.ndarray = field(init=False)
    first_word: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        word = ~BLANK[self.data]
        edge = np.zeros(len(word) + 1, bool)
        edge[self.bounds] = True
        before = np.concatenate(([False], word))
        after = np.concatenate((word, [False]))
        self.starts = np.flatnonzero(after & (~before | edge))
        self.ends = np.flatnonzero(before & (~after | edge))
        #: For each text, the number of words in the texts before it; and the total.
        self.first_word = np.searchsorted(self.starts, self.bounds)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word; equal words have equal hashes in any process."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        powers, inverse = _powers(1 << max(21, int(len(self.data)).bit_length()))
        sums = np.add.reduceat(_byte_values(self.fold_case)[self.data] * powers[: len(self.data)], self.starts)
        return mixed(sums * inverse[self.starts])

    def prefixes(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Which words have ``length`` characters or more, and a hash of their first ones."""
        chars = np.append(np.flatnonzero((self.data & 0xC0) != 0x80), len(self.data))
        at = np.searchsorted(chars, self.starts)
        words = np.flatnonzero(np.searchsorted(chars, self.ends) - at >= length)
        powers, inverse = _powers(1 << max(21, int(len(self.data)).bit_length()))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_byte_values(self.fold_case)[self.data] * powers[: len(self.data)])))
        starts, ends = self.starts[words], chars[at[words] + length]
        return words, mixed((sums[ends] - sums[starts]) * inverse[starts])


def blocks(column: pa.Array, fold_case: bool = False) -> Iterator[Block]:
    """The texts of a string column, nulls as empty, in blocks."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    _, ends, data = column.buffers()
    bounds = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + BLOCK_BYTES, "right")) - 1)
        yield Block(data[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at], fold_case)
        at = to


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` words; none if there are fewer words."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, width):
        out *= np.uint64(_ODD)
        out ^= out >> np.uint64(32)
        out += hashes[k : k + n]
    return mixed(out)
