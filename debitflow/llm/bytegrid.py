"""Whole Arrow string columns as byte arrays: words, hashes and repeats without per-row Python.

Texts of one batch lie back to back in a single UTF-8 buffer.  The helpers
below work on slices of that buffer (``TextSlice``), so memory follows the
slice size, not the batch or the table.  A text longer than a slice gets a
slice of its own.

Hashes are 64-bit polynomial hashes over a random byte table, taken as
differences of one prefix sum; equal byte strings always have equal hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
#: Space, tab, line feed, vertical tab, form feed and carriage return.
SPACES = np.zeros(256, bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse."""
    if len(_powers.get("up", ())) < n:
        size = max(n, SLICE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(size, base)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


@dataclass
class TextSlice:
    """Some consecutive texts of a batch: ``data[offsets[i]:offsets[i + 1]]`` is row ``first + i``."""

    first: int
    offsets: np.ndarray
    data: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_text(self, marks: np.ndarray) -> np.ndarray:
        """Sum of a per-byte array within each text."""
        total = np.zeros(len(marks) + 1, np.int64)
        np.cumsum(marks, out=total[1:])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def prefix_hash(self) -> np.ndarray:
        """Running hash; see ``span_hash``."""
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * powers(len(self.data))[0], out=total[1:])
        return total

    def words(self, spaces: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First byte, end and text index of every word, where words lie between ``spaces``."""
        inside = ~spaces[self.data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = self.offsets[:-1][self.offsets[:-1] < self.offsets[1:]]
        begins[edges] = inside[edges]
        before = edges[edges > 0] - 1
        ends[before] = inside[before]
        first = np.flatnonzero(begins)
        return first, np.flatnonzero(ends) + 1, np.searchsorted(self.offsets, first, "right") - 1


def span_hash(prefix: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each byte span, from the running hash of its slice."""
    return mix((prefix[end] - prefix[first]) * powers(len(prefix))[1][first] + (end - first).astype(np.uint64))


def ngram_hash(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive word hashes (also runs that cross texts)."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        out *= _BASE
        out += words[i:len(words) - n + 1 + i]
    return mix(out)


def distinct(keys: np.ndarray) -> np.ndarray:
    """The different entries in order; sorting integers is several times faster than ``np.unique``."""
    ordered = np.sort(keys)
    return ordered[np.append(True, ordered[1:] != ordered[:-1])] if len(ordered) else ordered


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which entries have an equal entry elsewhere in ``keys``."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    return members(keys, distinct(twice))


def members(keys: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which ``keys`` occur in the sorted array ``ordered``."""
    if not len(ordered):
        return np.zeros(len(keys), bool)
    at = np.searchsorted(ordered, keys)
    at[at == len(ordered)] = 0
    return ordered[at] == keys


def slices(texts: pa.Array | pa.ChunkedArray, max_bytes: int = SLICE_BYTES,
           max_rows: int = 1 << 20) -> Iterator[TextSlice]:
    """Cut a string column into slices of about ``max_bytes``; a null counts as an empty text."""
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        if not len(chunk):
            continue
        chunk = pc.fill_null(chunk.cast(pa.large_string()), "")
        _, offsets, data = chunk.buffers()
        offsets = np.frombuffer(offsets, np.int64)[chunk.offset:chunk.offset + len(chunk) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        row = 0
        while row < len(chunk):
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
            end = min(end, row + max_rows)
            yield TextSlice(row, offsets[row:end + 1] - offsets[row], data[offsets[row]:offsets[end]])
            row = end
