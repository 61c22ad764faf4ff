"""Units of work: rows that one task handles together, told apart by a key column."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text for each unit of words or phrases.
UNIT_BYTES = 4_000_000


def by_unit(solve: Callable[[pa.Table], pa.RecordBatch]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Apply ``solve`` to each unit; rows must come ordered by ``unit``, and a unit may span batches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        unit = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            units = batch["unit"].to_numpy()
            cuts = [0, *(np.flatnonzero(units[1:] != units[:-1]) + 1).tolist(), len(units)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if held and units[a] != unit:
                    yield solve(pa.concat_tables(held).combine_chunks())
                    held = []
                unit = units[a]
                held.append(table.slice(a, b - a))
        if held:
            yield solve(pa.concat_tables(held).combine_chunks())
    return run


def units_for(docs: DataFrame) -> int:
    """A number of units, a power of two, that grows with the column ``text``."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return 1 << (size // UNIT_BYTES).bit_length()


def pack(keys: np.ndarray, values: dict[str, np.ndarray], units: int) -> pa.RecordBatch:
    """Sorted 64-bit ``keys`` and the rows of ``values``, as one compressed array for each unit that has any.

    A unit is a range of keys. One row for many keys makes a shuffle far
    smaller and faster than a row for each.
    """
    edges = np.arange(1, units, dtype=np.uint64) * np.uint64((1 << 64) // units if units > 1 else 0)
    cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
    some = [(unit, a, b) for unit, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
    columns = {"keys": keys} | values
    return pa.RecordBatch.from_arrays(
        [pa.array([unit for unit, _, _ in some], pa.int64()), pa.array([b - a for _, a, b in some], pa.int64()),
         *(pa.array([pa.compress(np.ascontiguousarray(v[a:b]).data.cast("B"), "zstd", asbytes=True) for _, a, b in some], pa.binary())
           for v in columns.values())], ["unit", "size", *columns])


def unpack(rows: pa.Table, name: str, kind: type, width: int = 1) -> np.ndarray:
    """The values of one column of packed rows, one after the other, ``width`` numbers for each key."""
    item = np.dtype(kind).itemsize * width
    return np.concatenate([np.frombuffer(pa.decompress(data, size * item, "zstd"), kind) for data, size in zip(
        rows[name].to_pylist(), rows["size"].to_pylist())] or [np.zeros(0, kind)])


class Roots:
    """Union-find over rows; the root of a set is its lowest row."""

    def __init__(self, count: int):
        self.up = np.arange(count)

    def find(self, x: int) -> int:
        while self.up[x] != x:
            self.up[x] = self.up[self.up[x]]
            x = self.up[x]
        return x

    def join(self, a: int, b: int) -> None:
        a, b = self.find(a), self.find(b)
        self.up[max(a, b)] = min(a, b)

    def all(self) -> np.ndarray:
        return np.array([self.find(x) for x in range(len(self.up))], np.int64)
