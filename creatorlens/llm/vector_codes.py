"""Compression of vectors to one byte per part, by exact integer product quantization.

Vectors are scaled to integers and cut into parts; each position has a codebook
of integer entries, refined in rounds of assigning every part to its nearest
entry and moving the entries to the mean of their parts. All arithmetic is
exact, so results don't depend on how Spark splits the rows.

The nearest entry is found in a geometric near-neighbour access tree: a node has
some entries as split points, every other entry belongs to the child of its
nearest split point, and the node stores how near and how far each child's
entries are to each split point. By the triangle inequality these ranges rule
out whole children for a part whose distances to the split points are known.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlens.session import configure, materialize

#: Integer steps in a unit of a vector's component.
SCALE = 1024
#: Split points of a tree's node; a node with at most twice as many entries has no children.
SPLITS = 16
#: Distances are square roots in floating point; this relative slack is more than their rounding.
SLACK = 1e-12


def squared_distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared Euclidean distances between rows of integers."""
    bound = 4 * parts.shape[1] * max(int(np.abs(parts).max(initial=0)), int(np.abs(entries).max(initial=0))) ** 2
    if bound < 1 << 53:  # every sum is a whole number that a double holds
        a, b = parts.astype(np.float64), entries.astype(np.float64)
        return ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)).astype(np.int64)
    if bound >= 1 << 63:
        raise OverflowError("squared distances between these vectors exceed a long")
    return ((parts[:, None] - entries) ** 2).sum(axis=2)


@dataclass
class Node:
    """Entries of a codebook, by ascending index, and children with their distance ranges to each of these entries."""

    indexes: np.ndarray
    entries: np.ndarray
    children: list[tuple[Node, np.ndarray, np.ndarray]] = field(default_factory=list)


def build(entries: np.ndarray, indexes: np.ndarray | None = None) -> Node:
    """The tree over ``entries``; split points are chosen far from each other."""
    indexes = np.arange(len(entries)) if indexes is None else indexes
    if len(indexes) <= 2 * SPLITS:
        return Node(indexes, entries[indexes])
    between = squared_distances(entries[indexes], entries[indexes])
    chosen = [0]
    while len(chosen) < SPLITS:
        apart = between[chosen].min(axis=0)
        apart[chosen] = -1
        chosen.append(int(apart.argmax()))
    chosen = np.sort(chosen)
    node = Node(indexes[chosen], entries[indexes[chosen]])
    others = np.setdiff1d(np.arange(len(indexes)), chosen)
    owner = between[np.ix_(chosen, others)].argmin(axis=0)
    for k in np.unique(owner):
        mine = others[owner == k]
        away = np.sqrt(between[np.ix_(chosen, mine)])
        node.children.append((build(entries, indexes[mine]), away.min(axis=1) * (1 - SLACK), away.max(axis=1) * (1 + SLACK)))
    return node


def nearest(tree: Node, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of the nearest entry to each part; ties go to the lower index."""
    index = np.full(len(parts), np.iinfo(np.int64).max)
    best = index.copy()

    def visit(node: Node, rows: np.ndarray) -> None:
        found = squared_distances(parts[rows], node.entries)
        at = found.argmin(axis=1)
        least, entry = found[np.arange(len(rows)), at], node.indexes[at]
        better = (least < best[rows]) | (least == best[rows]) & (entry < index[rows])
        best[rows[better]], index[rows[better]] = least[better], entry[better]
        away = np.sqrt(found)
        for child, low, high in node.children:
            reach = np.sqrt(best[rows])[:, None] * (1 + SLACK)
            # Only children whose entries are all strictly farther than the best one are left out, so ties are still seen.
            out = (away * (1 - SLACK) - high > reach) | (low - away * (1 + SLACK) > reach)
            if len(near := rows[~out.any(axis=1)]):
                visit(child, near)

    if len(parts):
        visit(tree, np.arange(len(parts)))
    return index, best


def _whole_numbers(column: pa.Array, count: int) -> np.ndarray:
    """Vectors as rows of integers, each component scaled and rounded down."""
    scaled = np.floor(column.flatten().to_numpy(zero_copy_only=False) * SCALE)
    if np.abs(scaled).max(initial=0) >= 1 << 31:
        raise OverflowError("squared distances between these vectors exceed a long")
    return scaled.astype(np.int64).reshape(count, -1)


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id, label and embedding of the vectors that can be coded: not null or empty, all components finite."""
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label",
                          F.col("embedding").cast("array<double>").alias("embedding"))
    return rows.where((F.size("embedding") > 0) & F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))))


def learn_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> np.ndarray:
    """Codebooks for the usable ``vectors``, as integers by part, entry and position.

    They start as the vectors with the ``entries`` smallest vec_ids. Entries
    that no part chooses stay as they are.
    """
    rows = usable(vectors)
    first = rows.orderBy("vec_id", "embedding").limit(entries).select("embedding").toArrow()["embedding"]
    if not len(first):
        return np.zeros((parts, 0, 1), np.int64)
    books = _whole_numbers(first.combine_chunks(), len(first))
    if books.shape[1] % parts:
        raise ValueError(f"vectors of {books.shape[1]} components can't be cut into {parts} equal parts")
    books = np.ascontiguousarray(books.reshape(len(first), parts, -1).swapaxes(0, 1))
    size = books.shape[2]
    names = [f"sum{k}" for k in range(size)]
    for _ in range(rounds):
        shared = rows.sparkSession.sparkContext.broadcast(books)

        def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            trees = [build(book) for book in shared.value]
            counts, sums = np.zeros((parts, len(shared.value[0])), np.int64), np.zeros(shared.value.shape, np.int64)
            for batch in batches:
                cut = _cut(batch, parts, size)
                for k, tree in enumerate(trees):
                    index, _ = nearest(tree, cut[:, k])
                    np.add.at(counts[k], index, 1)
                    np.add.at(sums[k], index, cut[:, k])
            part, entry = np.nonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(part), pa.array(entry), pa.array(counts[part, entry]),
                 *(pa.array(column) for column in np.ascontiguousarray(sums[part, entry].T))], ["part", "entry", "count", *names])

        moved = rows.select("embedding").mapInArrow(
            gather, ", ".join(["part long, entry long, count long", *(f"{n} long" for n in names)])).groupBy("part", "entry").agg(
            F.sum("count").alias("count"), *(F.sum(F.col(n).cast("decimal(20,0)")).alias(n) for n in names)).collect()
        books = books.copy()
        for r in moved:
            books[r["part"], r["entry"]] = [int(r[n]) // r["count"] for n in names]
        shared.unpersist()
    return books


def _cut(batch: pa.RecordBatch, parts: int, size: int) -> np.ndarray:
    """The integer vectors of a batch by row, part and position."""
    lengths = batch["embedding"].value_lengths().to_numpy()
    if (lengths != parts * size).any():
        raise ValueError(f"all vectors must have {parts * size} components")
    return _whole_numbers(batch["embedding"], batch.num_rows).reshape(-1, parts, size)


def encode_vectors(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """vec_id, label, codes (one byte per part) and error (squared distance in integer steps) of each usable vector."""
    rows = usable(vectors)
    shared = rows.sparkSession.sparkContext.broadcast(books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [build(book) for book in shared.value]
        for batch in batches:
            cut = _cut(batch, len(trees), shared.value.shape[2])
            found = [nearest(tree, cut[:, k]) for k, tree in enumerate(trees)]
            codes = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], pa.array([c.tobytes() for c in codes], pa.binary()),
                 pa.array(sum(distance for _, distance in found))], ["vec_id", "label", "codes", "error"])

    schema = f"vec_id long, label {rows.schema['label'].dataType.simpleString()}, codes binary, error long"
    return rows.mapInArrow(run, schema)


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> DataFrame:
    """Learn codebooks (at most 256 entries) from ``vectors`` (vec_id, embedding, label) and code every vector.

    Returns one row per vector: vec_id, code (two hexadecimal digits per
    part), error, label_error (the error of all vectors with that label, null
    labels together) and codebooks_sha256. Vectors that are null, empty or
    hold null or non-finite components are left out; all others must have one
    length, a multiple of ``parts``. Repeated rows are coded one by one, and
    other columns are ignored.
    """
    configure(vectors.sparkSession)
    books = learn_codebooks(vectors, parts, entries, rounds)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = materialize(encode_vectors(vectors, books), "vector-codes")
    totals = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
