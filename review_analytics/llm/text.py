"""Texts of an Arrow batch as one byte array, cut into words with numpy.

Words are runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; UTF-8 never uses those bytes inside a character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: Bytes of text handled at once, unless a single text is longer.
BLOCK_BYTES = 2 << 20

_STEP = 0x9E3779B97F4A7C15
_STEP_BACK = pow(_STEP, -1, 1 << 64)
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def text_bytes(column: pa.Array) -> list[bytes]:
    """The column's texts in UTF-8; null counts as empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0), dtype=np.int64)
        part = np.cumsum(sizes) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_up, _down = _powers(_STEP, 1 << 16), _powers(_STEP_BACK, 1 << 16)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, limit: int = 1 << 20) -> np.ndarray:
    """A 64-bit hash of every span ``data[start:end]``; spans are in order and don't overlap.

    A polynomial over random odd codes of the bytes, taken from running sums,
    so the cost is a few vector operations a byte whatever the spans' lengths.
    """
    global _up, _down
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + limit, side="right")))
        low, high = int(starts[i]), int(ends[j - 1])
        while high - low + 1 > len(_up):
            _up, _down = _powers(_STEP, 2 * len(_up)), _powers(_STEP_BACK, 2 * len(_down))
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(_CODES[data[low:high]] * _up[: high - low], out=sums[1:])
        out[i:j] = (sums[ends[i:j] - low] - sums[starts[i:j] - low]) * _down[starts[i:j] - low]
        i = j
    return mix(out ^ (ends - starts).astype(np.uint64))


class Words:
    """The words of several texts.

    ``data`` are the texts' bytes, each followed by a line feed; ``bounds``
    says where each text starts (and the last ends), ``starts`` and ``ends``
    where the words lie, and ``first`` which word is each text's first.
    """

    def __init__(self, texts: list[bytes], lower: bool = False):
        data = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
        self.data = LOWER[data] if lower else data
        self.bounds = np.zeros(len(texts) + 1, dtype=np.int64)
        np.cumsum([len(t) + 1 for t in texts], out=self.bounds[1:])
        blank = np.concatenate(([True], SPACE[data], [True]))
        edges = np.flatnonzero(blank[1:] != blank[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        self.first = np.searchsorted(self.starts, self.bounds)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)

    def counts(self) -> np.ndarray:
        """Words of each text."""
        return np.diff(self.first)


def sums_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between neighbouring bounds."""
    total = np.zeros(len(values) + 1, dtype=np.int64 if values.dtype.kind in "bui" else np.float64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]
