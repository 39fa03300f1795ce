"""Words of many texts at once: positions and 64-bit hashes from an Arrow column.

A word is a run of bytes other than ASCII white space. Hashes are polynomials
over random byte values, computed for a whole block of texts by numpy, so no
Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\v\f\r"
#: Texts are hashed in blocks of about this many bytes, so that the working
#: arrays stay in the CPU's cache; a longer text is a block of its own.
BLOCK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def _byte_values(lower: bool, letters: bool) -> np.ndarray:
    """A random odd number for each byte of a word, 0 for each byte between words."""
    values = np.random.RandomState(20240229).randint(1, 2**62, 256, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    if lower:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    if letters:
        values[[b for b in range(128) if not chr(b).isalpha()]] = 0
    values[list(WHITE_SPACE)] = 0
    return values


_VALUES = {(lower, letters): _byte_values(lower, letters) for lower in (False, True) for letters in (False, True)}
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, at least n of each."""
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        for k, factor in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class Words:
    """The words of texts first..first+len(bounds)-2 of a column."""

    first: int
    data: np.ndarray  # the block's bytes
    edges: np.ndarray  # text k is data[edges[k]:edges[k+1]]
    starts: np.ndarray  # of each word in data
    ends: np.ndarray
    hashes: np.ndarray  # uint64
    bounds: np.ndarray  # text k has words bounds[k]:bounds[k+1]
    sums: np.ndarray  # running sums from which any part of a word can be hashed

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))

    def prefix_hashes(self, size: int) -> np.ndarray:
        """Hash of each word's first size bytes; 0 for words of fewer bytes."""
        stop = np.minimum(self.starts + size, self.ends)
        hashes = mix((self.sums[stop] - self.sums[self.starts]) * _powers[1][self.starts] + np.uint64(size))
        return np.where(self.ends - self.starts >= size, hashes, np.uint64(0))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and offsets of a string column; null counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), offsets


def blocks(column: pa.Array, lower: bool = False, letters: bool = False, block_bytes: int = BLOCK_BYTES, also: bytes = b"") -> Iterator[Words]:
    """Words of every text of the column, some texts at a time, in order.

    lower: A-Z count as a-z. letters: all ASCII characters but letters part words.
    also: more characters that part words.
    """
    data, offsets = text_buffer(column)
    values = _VALUES[lower, letters]
    if also:
        values = values.copy()
        values[list(also)] = 0
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
        last = min(last, len(column))
        yield _hash_words(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], values)
        first = last


def _hash_words(first: int, data: np.ndarray, edges: np.ndarray, values: np.ndarray) -> Words:
    n = len(data)
    powers, inverses = _power_tables(n + 1)
    of_byte = values[data]
    inside = of_byte != 0
    fresh = np.ones(n + 1, bool)  # what stands before this byte isn't part of its word
    fresh[1:n] = ~inside[: max(0, n - 1)]
    fresh[edges] = True
    starts = np.flatnonzero(inside & fresh[:-1])
    ends = np.flatnonzero(inside & (fresh[1:] | np.append(~inside[1:], np.ones(min(n, 1), bool)))) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(of_byte * powers[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverses[starts])
    return Words(first, data, edges, starts, ends, hashes, np.searchsorted(starts, edges), sums)


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of size words, and the bounds of each text's runs.

    A text with fewer words has one run, its whole sequence; without words, none.
    """
    counts = np.diff(words.bounds)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate(([0], np.cumsum(runs)))
    begin = np.repeat(words.bounds[:-1] - bounds[:-1], runs) + np.arange(bounds[-1])
    last = np.repeat(words.bounds[1:], runs)
    total = np.zeros(len(begin), np.uint64)
    padded = np.append(words.hashes, np.zeros(size, np.uint64))
    for k in range(size):
        at = begin + k
        part = padded[at]
        if (counts < size).any():
            part = np.where(at < last, part, np.uint64(0))
        total = total * np.uint64(_BASE) + part
    return mix(total + np.uint64(size)), bounds


def run_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Hash of each size neighbouring values; texts aren't told apart."""
    if len(values) < size:
        return np.zeros(0, np.uint64)
    powers, inverses = _power_tables(len(values) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * powers[: len(values)])))
    return mix((sums[size:] - sums[:-size]) * inverses[: len(values) - size + 1])
