"""Words, lines and their hashes for whole Arrow batches of text at once.

Texts are handled as UTF-8 bytes in numpy, in chunks of about half a megabyte, so
memory stays flat however large a batch is; a longer text forms a chunk of its own
and takes about 60 times its length while it is processed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_LOWER_CODES = _BYTE_CODES[_LOWER]
_powers = {"base": np.ones(1, np.uint64), "inverse": np.ones(1, np.uint64)}

#: True for the white space that separates words: space, tab, line ends.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _power_table(kind: str, factor: int, size: int) -> np.ndarray:
    table = _powers[kind]
    if len(table) < size:
        table = np.full(max(size, 2 * CHUNK_BYTES), factor, np.uint64)
        table[0] = 1
        _powers[kind] = table = np.cumprod(table, dtype=np.uint64)
    return table[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class TextChunk:
    """Some consecutive texts of a batch: their bytes, and where each text begins."""

    def __init__(self, first_row: int, data: np.ndarray, bounds: np.ndarray):
        self.first_row = first_row
        self.data = data
        self.bounds = bounds
        self.rows = len(bounds) - 1
        self._prefix: dict[bool, np.ndarray] = {}

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """First byte and end of every run of characters that are not white space."""
        solid = ~IS_SPACE[self.data]
        return self.runs(solid)

    def runs(self, solid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First byte and end of every run of True that stays within one text."""
        size = len(solid)
        if not size:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        edge = np.zeros(size + 1, bool)
        edge[self.bounds] = True
        opens = solid.copy()
        opens[1:] &= ~solid[:-1] | edge[1:-1]
        closes = solid.copy()
        closes[:-1] &= ~solid[1:] | edge[1:-1]
        return np.flatnonzero(opens), np.flatnonzero(closes) + 1

    def row_starts(self, positions: np.ndarray) -> np.ndarray:
        """For rising byte positions, the index of each text's first one (and the end)."""
        return np.searchsorted(positions, self.bounds)

    def row_sums(self, flags: np.ndarray) -> np.ndarray:
        """Number of True bytes in each text."""
        total = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]

    def hashes(self, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
        """64-bit hash of the bytes of each span; A-Z count as a-z with ``fold_case``."""
        if fold_case not in self._prefix:
            codes = (_LOWER_CODES if fold_case else _BYTE_CODES)[self.data]
            codes *= _power_table("base", _BASE, len(codes))
            prefix = np.zeros(len(codes) + 1, np.uint64)
            np.cumsum(codes, out=prefix[1:])
            self._prefix[fold_case] = prefix
        prefix = self._prefix[fold_case]
        inverse = _power_table("inverse", _BASE_INVERSE, len(prefix))
        return mix((prefix[ends] - prefix[starts]) * inverse[starts])


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[TextChunk]:
    """Split a text column into chunks of whole texts; null counts as empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + chunk_bytes, "right")) - 1
        end = min(max(end, row + 1), len(column))
        low = offsets[row]
        yield TextChunk(row, data[low : offsets[end]], offsets[row : end + 1] - low)
        row = end


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive word hashes, order included."""
    count = max(0, len(words) - width + 1)
    total = np.zeros(count, np.uint64)
    for place in range(width):
        total = total * np.uint64(_BASE) + words[place : place + count]
    return mix(total)
