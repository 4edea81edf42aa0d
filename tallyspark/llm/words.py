"""Vectorised word hashing for Arrow text columns.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased; this works
on UTF-8 directly, since no byte of a multi-byte character is an ASCII one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 2 ** 64))
_powers = {BASE: np.ones(1, np.uint64), BASE_INVERSE: np.ones(1, np.uint64)}


def _power_table(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 ... base ** (n - 1) modulo 2 ** 64."""
    if len(_powers[base]) < n:
        steps = np.full(1 << max(10, int(n - 1).bit_length()), base)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chunks(batches: Iterator[pa.RecordBatch], column: str,
           max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Split record batches so that ``column`` holds about ``max_bytes`` in each; a
    longer text gets a batch of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        bins = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(bins)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, one after another, and where each row begins (with the
    end as last entry); null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(raw: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; a word never reaches into the next row."""
    inside = np.zeros(len(raw) + 1, bool)
    inside[:-1] = (raw != 32) & ((raw < 9) | (raw > 13))
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    starts[rows[:-1]] = inside[rows[:-1]]
    begins = np.flatnonzero(starts)
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | starts[1:])) + 1
    return begins, ends


def lower_ascii(raw: np.ndarray) -> np.ndarray:
    return np.where((raw >= 65) & (raw <= 90), raw + 32, raw).astype(np.uint8)


def prefix_sums(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Polynomial hash of every prefix, and the factors that free a span's hash of its place."""
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * _power_table(BASE, len(raw)), out=sums[1:])
    return sums, _power_table(BASE_INVERSE, len(raw) + 1)


def span_hashes(raw: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span."""
    sums, inverse = prefix_sums(raw)
    return mix((sums[ends] - sums[begins]) * inverse[begins])


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word and, per row, the index of its first word (total at the end)."""
    raw, rows = text_bytes(column)
    begins, ends = word_spans(raw, rows)
    return span_hashes(lower_ascii(raw), begins, ends), np.searchsorted(begins, rows)


def join_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive words, by its first word."""
    out = words[:len(words) - n + 1] + np.uint64(n)
    for k in range(1, n):
        out = mix(out) * BASE + words[k:len(words) - n + 1 + k]
    return mix(out)


def shingles(words: np.ndarray, rows: np.ndarray, n: int) -> list[np.ndarray]:
    """Per row, the sorted distinct hashes of its ``n``-word shingles; a row with fewer
    words has its whole sequence as one, a row without words none."""
    runs = join_hashes(words, n) if len(words) >= n else np.zeros(0, np.uint64)
    out = []
    for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
        if b - a >= n:
            out.append(np.unique(runs[a:b - n + 1]))
        else:
            out.append(join_hashes(words[a:b], b - a) if b > a else np.zeros(0, np.uint64))
    return out


class Remembered:
    """Values of words, ``width`` for each.  Most words of a text have been seen before, so
    the latest are remembered, up to ``room`` of them."""

    def __init__(self, compute: Callable, width: int, room: int = 1 << 18):
        """``compute(raw, begins, ends)`` gives one row for each of some words."""
        self.compute, self.room = compute, room
        self.hashes, self.values = np.zeros(0, np.uint64), np.zeros((0, width))

    def __call__(self, raw: np.ndarray, hashes: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One row for each of the distinct words, given with their sorted hashes."""
        place = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(hashes), bool)
        inside = place < len(self.hashes)
        new[inside] = self.hashes[place[inside]] != hashes[inside]
        values = np.empty((len(hashes), self.values.shape[1]))
        values[~new] = self.values[place[~new]]
        if new.any():
            values[new] = self.compute(raw, begins[new], ends[new])
            if len(self.hashes) + new.sum() > self.room:
                self.hashes, self.values = hashes, values
            else:
                self.hashes = np.insert(self.hashes, place[new], hashes[new])
                self.values = np.insert(self.values, place[new], values[new], axis=0)
        return values
