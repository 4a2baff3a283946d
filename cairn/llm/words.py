"""Words of many texts at once, as numpy arrays.

A word is a run of bytes other than the ASCII blanks (space, tab to carriage return), so
UTF-8 text needs no decoding. Texts of an Arrow column lie behind one another in one byte
buffer; words, their 64-bit hashes and their windows are found for the whole buffer with a
few array operations instead of a loop over texts or words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WINDOW = 5
# Bytes of text handled at a time, so that the temporary arrays stay near 100 MB in all. A longer
# text is still handled whole.
SLICE_BYTES = 2 << 20

_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
# A fixed random value for each byte; hashes must agree between tasks, machines and runs.
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C1B
_POWERS: dict[str, np.ndarray] = {}


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, from exponent 0 to n."""
    if _POWERS.get("up", np.empty(0)).size <= n:
        for key, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full((1 << n.bit_length()) + 1, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[key] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS["up"], _POWERS["down"]


@dataclass
class Words:
    """Words of a slice of texts. ``starts`` and ``ends`` are byte positions in ``data``,
    ``bounds[i]:bounds[i + 1]`` are the words of text ``i`` and ``texts`` its byte bounds."""

    data: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """One 64-bit hash for each word; equal words have equal hashes everywhere."""
        return SpanHasher(self.data)(self.starts, self.ends)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum of one value per word over the words of each text."""
        return span_sums(values, self.bounds)


def span_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between following ``bounds``; 0 where two bounds are equal."""
    total = np.zeros(len(values) + 1, dtype=np.int64 if values.dtype.kind in "bui" else np.float64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[bounds])


class SpanHasher:
    """64-bit hashes of byte strings inside ``data``, by differences of running sums."""

    def __init__(self, data: np.ndarray) -> None:
        up, self._down = _powers(len(data))
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.multiply(_BYTE_VALUES[data], up[: len(data)], out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sums = self._sums[ends] - self._sums[starts]
        return mix64(sums * self._down[starts] + (ends - starts).astype(np.uint64))


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Whole texts of a string column, ``max_bytes`` or one text at a time: position of the
    first text, its bytes and the byte bounds of the texts. A null counts as empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data or b"", dtype=np.uint8)
    at = 0
    while at < len(column):
        end = int(np.searchsorted(offsets, offsets[at] + max_bytes, side="right")) - 1
        end = min(max(end, at + 1), len(column))
        bounds = offsets[at : end + 1]
        yield at, data[bounds[0] : bounds[-1]], bounds - bounds[0]
        at = end


def find_words(data: np.ndarray, texts: np.ndarray, *, lower: bool = False) -> Words:
    """The words of the texts at ``texts`` in ``data``; ``lower`` folds A to Z first."""
    if lower:
        data = _LOWER[data]
    solid = ~_BLANK[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[texts] = True
    starts = solid.copy()
    starts[1:] &= ~solid[:-1] | cut[1:-1]
    ends = solid
    ends[:-1] &= ~solid[1:] | cut[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(data, texts, starts, ends, np.searchsorted(starts, texts))


def combine(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the windows of ``n`` following words (also those that cross two texts)."""
    size = max(len(hashes) - n + 1, 0)
    out = np.full(size, n, dtype=np.uint64)
    for k in range(n):
        out *= np.uint64(_BASE)
        out += hashes[k : k + size]
    return mix64(out)


def windows(words: Words, hashes: np.ndarray, n: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Position of the first word and hash of every ``n``-word window inside one text."""
    owners = words.owners()
    size = max(len(owners) - n + 1, 0)
    at = np.flatnonzero(owners[:size] == owners[len(owners) - size :])
    return at, combine(hashes, n)[at]
