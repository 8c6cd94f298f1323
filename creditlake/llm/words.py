"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

The operators that read every word of a corpus work on Arrow batches: the
bytes of a batch's texts are one array, words are runs of bytes of a class,
and a word's 64-bit hash comes from running sums over the bytes. No Python
object is made per word. Hashes are equal for equal words; two different words
share one with probability 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_WHITE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
#: Words between white space.
TOKEN_BYTES = ~_WHITE
#: Words of letters and digits: 0-9, A-Z, a-z and everything outside ASCII.
ALNUM_BYTES = np.array([chr(b).isalnum() or b >= 0x80 for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values, so that close inputs give unrelated outputs."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_values() -> np.ndarray:
    lower = np.arange(256, dtype=np.uint64)
    lower[65:91] += np.uint64(32)
    return mix(lower + np.uint64(0x1234567))


_VALUES = _byte_values()
_SHINGLE_FACTORS = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, up to at least ``n``."""
    size = max(BLOCK_BYTES + 1, 1 << int(n).bit_length())
    if size not in _powers:
        _powers.clear()
        tables = []
        for base in (_BASE, _BASE_INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        _powers[size] = tuple(tables)
    return _powers[size]


@dataclass
class TextBlock:
    """Consecutive texts of a batch: rows ``first`` to ``first + len(offsets) - 1``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def size(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Byte bounds and hashes of words, and where each text's words begin in them."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The row of each word's text within the block."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def text_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a text column; nulls are empty texts."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), offsets


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """A column's texts in blocks of about ``block_bytes``; a longer text has a block of its own."""
    data, offsets = text_column(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        yield TextBlock(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def find_words(block: TextBlock, word_bytes: np.ndarray) -> Words:
    """Every run of ``word_bytes`` in a block's texts, hashed without regard to the case of A-Z."""
    data, offsets = block.data, block.offsets
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, none.astype(np.uint64), np.zeros(len(offsets), np.int64))
    inside = word_bytes[data]
    before = np.empty_like(inside)
    before[0] = False
    before[1:] = inside[:-1]
    first_bytes = offsets[:-1][offsets[:-1] < offsets[1:]]
    before[first_bytes] = False
    after = np.empty_like(inside)
    after[-1] = False
    after[:-1] = inside[1:]
    after[first_bytes[1:] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(_VALUES[data] * powers[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverses[starts])
    return Words(starts, ends, hashes, np.searchsorted(starts, offsets))


def shingle_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``length`` consecutive words, with the offsets of each text's.

    A text of fewer words, but not none, has one shingle of all its words.
    """
    counts = np.diff(words.offsets)
    sizes = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    at = np.repeat(words.offsets[:-1] - offsets[:-1], sizes) + np.arange(offsets[-1])
    padded = np.concatenate([words.hashes, np.zeros(length, np.uint64)])
    sums = np.zeros(len(words.hashes), np.uint64)
    for k in range(length):
        sums += padded[k : k + len(sums)] * _SHINGLE_FACTORS[k]
    out = sums[at]
    for text in np.flatnonzero((counts > 0) & (counts < length)).tolist():
        own = words.hashes[words.offsets[text] : words.offsets[text + 1]]
        out[offsets[text]] = (own * _SHINGLE_FACTORS[: len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
    return mix(out), offsets
