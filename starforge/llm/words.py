"""Vectorised word hashing over Arrow text columns.

A word is a maximal run of bytes other than space and the control characters
0x09-0x0D. Words are hashed straight from the column's buffers, with no Python
object per word: a prefix sum of byte codes times powers of an odd base gives
every word's polynomial hash at once. Lower-casing touches A-Z only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_GAP = r"[\x20\x09-\x0D]+"

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next call."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        size = -(-n // (1 << 18)) << 18
        have = np.full(size, base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        _POWERS[base] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span codes[start:end]; equal spans get equal hashes wherever they lie."""
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers(_BASE, len(codes)), out=total[1:])
    return mix((total[ends] - total[starts]) * _powers(_INVERSE, len(codes) + 1)[starts])


@dataclass
class Words:
    """The words of a run of texts.

    data: the texts' bytes; bounds: where each text begins, and the end;
    starts, ends: byte spans of the words; first: index of each text's first
    word, and the number of words; hashes: one 64-bit hash per word.
    """

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """The index of each word's text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Start words of all windows of `size` words within one text, and their hashes."""
        last = np.repeat(self.first[1:], self.counts)
        at = np.flatnonzero(np.arange(len(self.hashes)) + size <= last)
        return at, span_hashes(self.hashes, at, at + size)


def text_buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a text column; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def split_words(column: pa.Array | pa.ChunkedArray, lower: bool = False, gap: np.ndarray = _SPACE) -> Words:
    """The words of a text column. gap: for each of the 256 bytes, whether it separates words."""
    data, bounds = text_buffers(column)
    if lower:
        data = _LOWER[data]
    inside = ~gap[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    before[bounds] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    after[bounds] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return Words(data, bounds, starts, ends, np.searchsorted(starts, bounds), span_hashes(_CODES[data], starts, ends))


def pieces(batch: pa.RecordBatch | pa.Table, column: str, most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch | pa.Table]:
    """Cut a batch into runs of rows with about `most_bytes` of text each, whole texts only."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0), np.int64)
    run = np.cumsum(sizes) // most_bytes
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(sizes)]
    for a, b in zip(cuts, cuts[1:], strict=False):
        if b > a:
            yield batch.slice(a, b - a)


def pack(values: np.ndarray, width: int) -> bytes:
    """The low `width` bytes of each 64-bit value."""
    return np.ascontiguousarray(values, "<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def unpack(data: bytes, width: int) -> np.ndarray:
    out = np.zeros((len(data) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8).reshape(-1, width)
    return out.view("<u8").ravel()
