"""Hashes of words and of runs of words for many texts at once, as numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. Texts are held as one byte buffer with offsets, as Arrow stores them, so no Python string
is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

# Bytes of text hashed in one step; bounds the size of the work arrays.
STEP = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_buffer(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one byte array and the offsets of each text; null counts as empty."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    if not sum(map(len, chunks)):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    array = pa.concat_arrays([pc.fill_null(c.cast(pa.large_binary()), b"") for c in chunks])
    _, offsets, data = array.buffers()
    ends = np.frombuffer(offsets, np.int64)[array.offset : array.offset + len(array) + 1]
    body = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return body[ends[0] : ends[-1]], ends - ends[0]


def word_table(body: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word, and each text's first word (with the total as last entry)."""
    if not len(body):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    space = SPACE[body]
    edge = np.empty(len(body), dtype=bool)
    edge[0], edge[1:] = True, space[:-1]
    edge[offsets[offsets < len(body)]] = True
    starts = np.flatnonzero(edge & ~space)
    edge[-1], edge[:-1] = True, space[1:]
    edge[offsets[offsets > 0] - 1] = True
    ends = np.flatnonzero(edge & ~space) + 1
    hashes = np.empty(len(starts), np.uint64)
    cuts = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(body), STEP)), len(starts)))
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        left, right = int(starts[a]), int(ends[b - 1])
        hashes[a:b] = span_hashes(body[left:right], starts[a:b] - left, ends[a:b] - left)
    return starts, ends, hashes, np.searchsorted(starts, offsets)


def span_hashes(body: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span of bytes, from one running sum over the whole buffer."""
    up, down = powers(len(body) + 1)
    sums = np.zeros(len(body) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[body] * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, by first word; runs may cross texts."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    up, down = powers(len(hashes))
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up, out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * down[:n])


def inside(first: np.ndarray, size: int) -> np.ndarray:
    """Which runs of ``size`` words stay inside one text, by first word."""
    total = int(first[-1])
    room = np.repeat(first[1:], np.diff(first)) - np.arange(total)
    return room[: max(0, total - size + 1)] >= size


def slices(batch: pa.RecordBatch, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """A batch in parts of about ``size`` bytes of text, one row at least; bounds the work arrays."""
    sizes = sum(
        np.asarray(pc.fill_null(pc.binary_length(c), 0), np.int64) for c in batch.columns if pa.types.is_string(c.type)
    )
    part = np.cumsum(sizes) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)
