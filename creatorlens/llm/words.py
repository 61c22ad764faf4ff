"""Words of whole texts as 64-bit hashes, computed on Arrow buffers without a Python loop over words.

A word is a run of bytes other than space and the control characters tab to
carriage return. Letters A-Z may be folded to lower case; other characters
stay as they are. Equal words have equal hashes; among a billion different
words the chance of any collision is about 3 %.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are hashed at once; longer single texts are still taken whole.
SLICE_BYTES = 300_000

_MULTIPLIER = 0x9E3779B97F4A7C15
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data - np.uint8(0x09)) < 5)


def fold_case(data: np.ndarray) -> np.ndarray:
    """A-Z as a-z; bytes of other characters stay as they are."""
    return data + ((data - np.uint8(ord("A"))) < 26).view(np.uint8) * np.uint8(32)


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, read eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), "<u8", padded, 0, (1,))
    left = ends - starts
    hashes = mix(left.astype(np.uint64) + np.uint64(_MULTIPLIER))
    rows, at = slice(None), starts
    while len(at):
        part = eight[at] & _FIRST_BYTES[np.minimum(left, 8)]
        hashes[rows] = mix(hashes[rows] ^ part) * np.uint64(_MULTIPLIER)
        more = np.flatnonzero(left > 8)
        rows = more if isinstance(rows, slice) else rows[more]
        at, left = at[more] + 8, left[more] - 8
    return hashes


@dataclass
class Words:
    """Words of several texts: word i covers bytes starts[i]:ends[i]; text t has words first[t]:first[t + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and each text's offset in them; null texts are empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(offsets, kind)[column.offset: column.offset + len(column) + 1].astype(np.int64)
    held = np.frombuffer(data, np.uint8)[bounds[0]: bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    return held, bounds - bounds[0]


def split_words(column: pa.Array, fold: bool = True, with_gap: bool = False,
                is_gap: Callable[[np.ndarray], np.ndarray] = is_space) -> Words:
    """Words of each text; ``with_gap`` counts the white space before a word as part of it.

    ``is_gap`` tells which bytes, all ASCII, lie between words.
    """
    data, offsets = text_bytes(column)
    size = len(data)
    if not size:
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(len(offsets), np.int64), np.zeros(0, np.uint64))
    inside = ~is_gap(data)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = inside[heads]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    tails = heads[1:] - 1
    stops[tails] = inside[tails]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    first = np.searchsorted(starts, offsets)
    if with_gap:
        before = np.ones(size + 1, bool)
        before[heads] = False
        starts = starts - before[starts]
    hashes = hash_ranges(fold_case(data) if fold else data, starts, ends)
    return Words(data, starts, ends, first, hashes)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``size`` bytes of text, or of one row."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
            yield batch.slice(at, upto - at)
            at = upto


def signed(x: np.ndarray) -> np.ndarray:
    """Unsigned hashes as Spark's signed longs."""
    return x.view(np.int64)
