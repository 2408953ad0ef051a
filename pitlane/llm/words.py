"""Words and n-gram hashes of whole Arrow text columns, computed with numpy.

A text column arrives in a task as one byte buffer with row offsets.  These helpers
work on that buffer a few hundred rows at a time, so no Python string is made per
text or per word, and memory stays bounded by the block, not by the column.

A word is a run of bytes other than ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return).  Null and empty texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
# One random 64-bit value per byte value; the seed fixes them for all workers.
_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(n, BLOCK_BYTES + 1)
        table = np.full(size, base, dtype=np.uint64)
        table[0] = 1
        have = np.cumprod(table, dtype=np.uint64)
        if size <= 4 * BLOCK_BYTES:
            _powers[base] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches the high bits."""
    h = (h ^ (h >> np.uint64(30))) * _MIX
    return h ^ (h >> np.uint64(27))


@dataclass
class Block:
    """Some consecutive rows of a text column: ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    offsets: np.ndarray
    data: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of a block in order; row i owns words ``bounds[i]`` to ``bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray
    bounds: np.ndarray


def blocks(texts: pa.Array | pa.ChunkedArray, size: int = BLOCK_BYTES,
           max_rows: int = 1 << 14) -> Iterator[Block]:
    """Cut a string or binary column into blocks of whole rows of about ``size`` bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("" if pa.types.is_string(texts.type) else b"")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts):
        return
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size \
        else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1
        end = min(max(end, row + 1), row + max_rows, len(texts))
        yield Block(row, offsets[row:end + 1] - offsets[row], data[offsets[row]:offsets[end]])
        row = end


def split_words(block: Block, fold_case: bool = True, separators: np.ndarray = SPACE,
                cuts: np.ndarray | None = None) -> Words:
    """Find and hash the words of a block; ``fold_case`` lower-cases A to Z first.

    ``separators`` flags the bytes between words; a word also ends before each position
    in ``cuts``.
    """
    data, offsets = block.data, block.offsets
    ends_before = offsets if cuts is None else np.concatenate([offsets, cuts])
    inside = np.empty(len(data) + 1, dtype=bool)
    np.logical_not(separators[data], out=inside[:-1])
    inside[-1] = False
    before = np.empty(len(data) + 1, dtype=bool)
    before[0] = False
    before[1:] = inside[:-1]
    before[ends_before] = False               # a word never runs on from the row before
    starts = np.flatnonzero(inside & ~before)
    after = inside.copy()
    after[ends_before] = False
    ends = np.flatnonzero(~after[1:] & inside[:-1]) + 1
    codes = (_FOLDED if fold_case else _CODES)[data]
    codes *= _power(_BASE, len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(codes, out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(data) + 1)[starts])
    bounds = np.searchsorted(starts, offsets)
    rows = np.repeat(np.arange(block.rows, dtype=np.int64), np.diff(bounds))
    return Words(starts, ends, hashes, rows, bounds)


def ngram_hashes(values: np.ndarray, n: int) -> np.ndarray:
    """Hash of every window of ``n`` values, ignoring row bounds."""
    count = max(len(values) - n + 1, 0)
    h = values[:count].copy()
    for i in range(1, n):
        h = mix(h) + values[i:i + count]
    return mix(h)


def ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first-word indexes of the ``n``-word windows inside rows."""
    h = ngram_hashes(words.hashes, n)
    first = np.flatnonzero(words.rows[:len(h)] == words.rows[n - 1:n - 1 + len(h)])
    return h[first], first


def count_in_rows(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of set entries of ``mask`` between consecutive bounds."""
    sums = np.zeros(len(mask) + 1, dtype=np.int64)
    np.cumsum(mask, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]
