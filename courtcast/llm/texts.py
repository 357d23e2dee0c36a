"""Vectorised reading of Arrow text columns: word hashes without a Python string per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

# Letters, digits and every byte of a non-ASCII character belong to a word; A-Z count as a-z.
WORD_BYTE = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


def text_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into blocks of whole rows of about ``BLOCK_BYTES`` (one longer row stays whole).

    Yields the block's first row, its UTF-8 bytes and its row offsets. Null texts are empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(ends, ends[first] + BLOCK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, raw[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


class Words:
    """The words of a block: ``row`` and 64-bit ``hashes``, and hashes of word beginnings.

    A word's hash is a polynomial over its lower-cased bytes, modulo 2^64. Prefix sums over the
    block give every word's hash, and that of any beginning of it, in a few array operations.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = WORD_BYTE[data]
        opens = inside[1:] & ~inside[:-1]
        closes = inside[:-1] & ~inside[1:]
        cuts = offsets[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(data))]
        touching = cuts[inside[cuts] & inside[cuts + 1]]  # a word at a row's end meets the next row's first
        opens[touching] = True
        closes[touching] = True
        self.starts = np.flatnonzero(opens)
        self.ends = np.flatnonzero(closes)
        self.row = np.searchsorted(offsets, self.starts, side="right") - 1
        self._inverse = _powers(_INVERSE, len(data) + 1)
        terms = (LOWER[data].astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data))
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(terms, out=self._sums[1:])
        self.hashes = self._hash(self.ends)

    def _hash(self, ends: np.ndarray) -> np.ndarray:
        h = (self._sums[ends] - self._sums[self.starts]) * self._inverse[self.starts]
        return h ^ (h >> np.uint64(29))

    def beginnings(self, n_bytes: int) -> tuple[np.ndarray, np.ndarray]:
        """Row and hash of the first ``n_bytes`` bytes of every word longer than that."""
        longer = self.ends - self.starts > n_bytes
        h = self._hash(np.minimum(self.starts + n_bytes, self.ends)) * np.uint64(3) + np.uint64(1)
        return self.row[longer], h[longer]


SPACE_BYTE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def shingles(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of ``words`` words, repeats included; a row with fewer words has one run of them all.

    Words end at spaces and at the controls from tab to carriage return, and A-Z become a-z. Returns
    the words joined by single spaces, each run's start and end in them, and each row's number of runs.
    """
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~SPACE_BYTE[data]
    opens = inside[1:-1] & ~inside[:-2]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    opens[cuts] = inside[cuts + 1]
    inside = inside[1:-1]
    starts = np.flatnonzero(opens)
    place = np.cumsum(inside.astype(np.int64) + opens)[inside] - 2  # a space before every word but the first
    joined = np.full(int(place[-1]) + 1 if len(place) else 0, 32, dtype=np.uint8)
    joined[place] = LOWER[data[inside]]
    first_byte = np.cumsum(inside)[starts] - 1
    begin = place[first_byte]
    end = np.append(begin[1:] - 1, len(joined))
    per_row = np.diff(np.searchsorted(starts, offsets))
    runs = np.where(per_row > 0, np.maximum(per_row - words + 1, 1), 0)
    shift = np.cumsum(per_row) - per_row - np.cumsum(runs) + runs
    first = np.arange(runs.sum()) + np.repeat(shift, runs)
    last = first + np.repeat(np.minimum(per_row, words), runs) - 1
    return joined, begin[first], end[last], runs


_P1, _P2, _P3, _P4, _P5 = (
    np.uint64(p)
    for p in (
        11400714785074694791,
        14029467366897019727,
        1609587929392839161,
        9650029242287828579,
        2870177450012600261,
    )
)  # the primes of XXH64


def _rotated(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def _mixed(lane: np.ndarray, start: np.ndarray | np.uint64 = np.uint64(0)) -> np.ndarray:
    return _rotated(start + lane * _P2, 31) * _P1


def xxh64(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 42) -> np.ndarray:
    """XXH64 of many slices of one byte array at once."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    words8 = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    words4 = np.ndarray(len(data) + 1, dtype="<u4", buffer=padded, strides=(1,))
    at, length = starts.astype(np.int64), (ends - starts).astype(np.uint64)
    seed = np.uint64(seed)
    with np.errstate(over="ignore"):
        h = np.full(len(starts), seed + _P5, dtype=np.uint64)
        far = np.flatnonzero(length >= 32)
        if len(far):
            lanes = np.array([seed + _P1 + _P2, seed + _P2, seed, seed - _P1], dtype=np.uint64)
            state = np.repeat(lanes[:, None], len(far), axis=1)
            live = np.arange(len(far))
            while len(live):
                here = at[far[live]]
                for lane in range(4):
                    state[lane, live] = _mixed(words8[here + 8 * lane], state[lane, live])
                at[far[live]] += 32
                live = live[ends[far[live]] - at[far[live]] >= 32]
            whole = sum(_rotated(state[lane], bits) for lane, bits in enumerate((1, 7, 12, 18)))
            for lane in range(4):
                whole = (whole ^ _mixed(state[lane])) * _P1 + _P4
            h[far] = whole
        h += length
        live = np.flatnonzero(ends - at >= 8)
        while len(live):
            h[live] = _rotated(h[live] ^ _mixed(words8[at[live]]), 27) * _P1 + _P4
            at[live] += 8
            live = live[ends[live] - at[live] >= 8]
        live = np.flatnonzero(ends - at >= 4)
        h[live] = _rotated(h[live] ^ words4[at[live]].astype(np.uint64) * _P1, 23) * _P2 + _P3
        at[live] += 4
        live = np.flatnonzero(ends > at)
        while len(live):
            h[live] = _rotated(h[live] ^ padded[at[live]].astype(np.uint64) * _P5, 11) * _P1
            at[live] += 1
            live = live[ends[live] > at[live]]
        h = (h ^ (h >> np.uint64(33))) * _P2
        h = (h ^ (h >> np.uint64(29))) * _P3
        return h ^ (h >> np.uint64(32))
