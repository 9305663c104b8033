"""Whole texts as NumPy byte arrays inside Arrow tasks.

The operators that need per-byte or per-word arithmetic read a text column slice by
slice: a few megabytes of UTF-8 bytes with the offsets of their documents.  All work
on a slice is vectorised, and memory depends on the slice (or the longest text), not on
the partition.  NULL texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21
SLICE_ROWS = 4096

_SPACES = np.zeros(256, dtype=bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15 | 1


def text_slices(batches, column: str = "text", limit: int = SLICE_BYTES,
                rows: int = SLICE_ROWS) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield ``(batch slice, bytes, offsets)`` with about ``limit`` bytes or one text each."""
    for batch in batches:
        texts = batch.column(column).fill_null("").cast(pa.large_string())
        if not len(texts):
            continue
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        at = 0
        while at < len(texts):
            end = int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1
            end = min(max(end, at + 1), at + rows, len(texts))
            yield batch.slice(at, end - at), data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at]
            at = end


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of splitmix64)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


_POWERS: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash base's first powers modulo 2^64, and their inverses."""
    if n > len(_POWERS.get("up", ())):
        size = max(n, SLICE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            p = np.full(size, base, dtype=np.uint64)
            p[0] = 1
            _POWERS[name] = np.multiply.accumulate(p)
    return _POWERS["up"][:n], _POWERS["down"][:n]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Polynomial hashes of all prefixes of ``data`` modulo 2^64; the first is 0."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data))[0], out=out[1:])
    return out


def lower(data: np.ndarray) -> np.ndarray:
    """A-Z lower-cased."""
    return _LOWER[data]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words between white space, and each text's first word.

    Words never cross texts.  The third array has one entry more than there are texts.
    """
    n = len(data)
    gap = np.empty(n + 1, dtype=bool)  # white space before byte i
    gap[0] = gap[n] = True
    space = _SPACES[data]
    gap[1:n] = space[:-1]
    gap[offsets] = True
    starts = np.flatnonzero(gap[:-1] & ~space)
    gap[:n] = space
    gap[n] = True
    after = gap[1:].copy()
    after[offsets[(offsets > 0)] - 1] = True
    ends = np.flatnonzero(after & ~space) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the given byte ranges."""
    h = prefix_hashes(data)
    down = powers(len(data) + 1)[1]
    return mix((h[ends] - h[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def per_text(values: np.ndarray, firsts: np.ndarray, operation=np.add, empty=0) -> np.ndarray:
    """Reduce ``values`` over each text's range; ``empty`` where a text has none."""
    lengths = np.diff(firsts)
    out = np.full(len(lengths), empty, dtype=values.dtype)
    full = lengths > 0
    if full.any():
        out[full] = operation.reduceat(values, firsts[:-1][full])
    return out


def ranges(begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``begins[0], begins[0] + 1, ...``: ``counts[i]`` places from each beginning, end to end."""
    ends = np.cumsum(counts)
    return np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(begins - ends + counts, counts)


def take_strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The given byte ranges as an Arrow string column."""
    sizes = ends - starts
    offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
    return pa.StringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(data[ranges(starts, sizes)]))


class HashIndex:
    """Places of 64-bit hashes in the array it is built from, found by direct addressing."""

    def __init__(self, keys: np.ndarray, bits: int = 18):
        self.shift, self.tables, left = np.uint64(64 - bits), [], np.arange(len(keys))
        while len(left):  # keys that meet in a slot go on to the next table
            slot = (keys[left] >> self.shift).astype(np.int64)
            first = np.unique(slot, return_index=True)[1]
            known, place = np.zeros(1 << bits, np.uint64), np.full(1 << bits, -1, np.int32)
            known[slot[first]], place[slot[first]] = keys[left[first]], left[first]
            self.tables.append((known, place))
            left = np.delete(left, first)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, or -1."""
        slot, out = (keys >> self.shift).astype(np.int64), np.full(len(keys), -1, np.int32)
        for known, place in self.tables:
            hit = np.flatnonzero(known[slot] == keys)
            out[hit] = place[slot[hit]]
        return out
