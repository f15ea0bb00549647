"""Vectorised words and word shingles for Arrow columns of text.

A word is a maximal run of ASCII letters, ASCII digits and non-ASCII characters, compared
in lower case. Words and shingles are represented by 64-bit hashes that depend on their
characters only, so that every task computes the same ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
SLICE_BYTES = 4 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = 0xD6E8FEB86659FD93
_IN_WORD = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Hashes whose every bit depends on every bit of ``h``."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base modulo 2**64, and their inverses."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, SLICE_BYTES + 1)
        for name, base in (("_powers", int(_BASE)), ("_inverses", pow(int(_BASE), -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            globals()[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers[:n], _inverses[:n]


def running_hash(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``range_hash`` reads the hash of any byte range."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data))[0], out=sums[1:])
    return sums


def range_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges [start, end); equal bytes have equal hashes."""
    return mixed((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def slices(batches: Iterable[pa.RecordBatch], text: str = "text",
           most_bytes: int = SLICE_BYTES, most_rows: int = 4096) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in pieces of about ``most_bytes`` of text and ``most_rows``
    rows, so that a task's working memory does not depend on how many rows a batch holds."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size, dtype=np.int64) // most_bytes
        cuts = np.union1d(np.flatnonzero(np.diff(part)) + 1, np.arange(0, len(part), most_rows)).tolist()
        cuts = [0, *[c for c in cuts if c], batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes, one after another, and where each text starts and ends
    (null counts as empty)."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def word_ranges(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of the concatenated texts starts and ends."""
    inside = _IN_WORD[data]
    edges = at[(at > 0) & (at < len(data))]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[edges] = inside[edges]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    last[edges - 1] = inside[edges - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of every text, and the range of each text's words."""
    data, at = utf8(pc.utf8_lower(column))
    found, bounds, start = [np.zeros(0, np.uint64)], np.zeros(len(at), np.int64), 0
    while start < len(data):
        end = min(start + SLICE_BYTES, len(data))
        if end < len(data):  # a very long text is hashed in pieces that end between words
            gap = np.flatnonzero(~_IN_WORD[data[start:end]])
            cut = max(int(gap[-1]) + 1 if len(gap) else 0,
                      int(at[np.searchsorted(at, end, "right") - 1]) - start)
            while cut <= 0:  # one word longer than a piece
                more = np.flatnonzero(~_IN_WORD[data[end:end + SLICE_BYTES]])
                stop = min(int(at[np.searchsorted(at, end, "left")]), len(data))
                end = min(stop, end + int(more[0]) if len(more) else end + SLICE_BYTES)
                cut = end - start if len(more) or end == stop else 0
            end = start + cut
        piece = data[start:end]
        local = np.clip(at - start, 0, len(piece))
        a, b = word_ranges(piece, local)
        bounds += np.searchsorted(a, local)
        found.append(range_hash(running_hash(piece), a, b))
        start = end
    return np.concatenate(found), bounds


def shingles(hashes: np.ndarray, bounds: np.ndarray,
             width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words, in text order, and each text's range of
    them. A text of fewer words has one shingle, all its words; one without words none."""
    counts = np.diff(bounds)
    made = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    at = np.concatenate([[0], np.cumsum(made)])
    if not len(hashes):
        return np.zeros(0, np.uint64), at
    weights = [np.uint64(pow(_STEP, j, 1 << 64)) for j in range(width)]
    total = np.zeros(len(hashes), np.uint64)
    for j, weight in enumerate(weights):
        total[:len(hashes) - j] += hashes[j:] * weight
    first = np.repeat(bounds[:-1] - at[:-1], made) + np.arange(at[-1])
    out = total[first]
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        start, n, sums = bounds[short], counts[short], np.zeros(len(short), np.uint64)
        for j, weight in enumerate(weights[:-1]):
            has = n > j
            sums[has] += hashes[start[has] + j] * weight
        out[at[short]] = sums
    return mixed(out), at
