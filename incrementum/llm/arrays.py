"""Whole texts of an Arrow batch as flat NumPy byte arrays, and word shingles computed from them.

Texts are handled as UTF-8 bytes. White space is ASCII in every language, so words are found without decoding.
Hashes have 64 bits; two different shingles of a document pair share one with a chance below 1e-12.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20
SEGMENT_BYTES = 1 << 18

_rng = np.random.Generator(np.random.PCG64(20240229))
BYTE_VALUE = _rng.integers(1, 2**63, 256, dtype=np.uint64)
LOWER_VALUE = BYTE_VALUE.copy()
LOWER_VALUE[65:91] = BYTE_VALUE[97:123]
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)
FOLD = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWER = _powers(BASE, SEGMENT_BYTES + 1)
_INVERSE = _powers(BASE_INVERSE, SEGMENT_BYTES + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def blocks(batches: Iterator[pa.RecordBatch], text: int, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose texts hold about `limit` bytes; one longer text is a run of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        lo = 0
        while lo < batch.num_rows:
            done = ends[lo - 1] if lo else 0
            hi = max(lo + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(lo, hi - lo)
            lo = hi


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after another, and the n + 1 offsets between them; null counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    flat = np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    return flat, bounds - bounds[0]


def word_spans(flat: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words; a word never runs on into the next text."""
    inside = ~IS_SPACE[flat]
    edge = np.zeros(len(flat) + 1, dtype=bool)
    edge[bounds] = True
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:-1]
    last[:-1] &= ~inside[1:] | edge[1:-1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def word_hashes(flat: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = LOWER_VALUE) -> np.ndarray:
    """A 64-bit hash of each word: a polynomial over its bytes, taken from running sums of short segments."""
    global _POWER, _INVERSE
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        at = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, at + SEGMENT_BYTES, side="right")))
        n = int(ends[j - 1] - at)
        if n >= len(_POWER):
            _POWER, _INVERSE = _powers(BASE, n + 1), _powers(BASE_INVERSE, n + 1)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values[flat[at : at + n]] * _POWER[:n], out=sums[1:])
        a, b = starts[i:j] - at, ends[i:j] - at
        out[i:j] = (sums[b] - sums[a]) * _INVERSE[a]
        i = j
    return mix(out + (ends - starts).astype(np.uint64))


def shingles(hashes: np.ndarray, width: int) -> list[np.ndarray]:
    """For k = 1 to width, the hashes of all runs of k words."""
    runs = [hashes]
    for k in range(1, width):
        runs.append(mix(runs[-1][:-1] * FOLD + hashes[k:]) if len(hashes) > k else hashes[:0])
    return runs


def shingle_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's distinct `width`-word shingles as sorted hashes.

    A text with fewer words has its whole word sequence as one shingle; one without words has none.
    """
    flat, bounds = text_bytes(column)
    starts, ends = word_spans(flat, bounds)
    runs = shingles(word_hashes(flat, starts, ends), width)
    first = np.searchsorted(starts, bounds)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= width:
            found = np.sort(runs[-1][a : b - width + 1])
            out.append(found[np.concatenate(([True], found[1:] != found[:-1]))])
        else:
            out.append(runs[b - a - 1][a : a + 1] if b > a else runs[0][:0])
    return out
