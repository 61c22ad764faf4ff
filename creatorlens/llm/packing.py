"""Packing of tokenized documents into training sequences with little padding.

A document's whole windows fill sequences of their own. What is left of it is
cut into short pieces, and the pieces of many documents are spread over
windows by Karmarkar-Karp differencing: each piece starts as a partial
partition with one filled window, and the two partitions with the largest
imbalance are merged, the fullest windows of one onto the emptiest of the
other, until one near-equal partition is left. If a window then exceeds the
sequence length, the same pieces are spread over one window more.

Each task packs the documents that it reads, in groups of bounded size, so
nothing is shuffled and a lost task repeats its own input only.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlens.llm.tokens import Tokenizer
from creatorlens.llm.words import slices
from creatorlens.session import configure

#: Windows that are filled together, and the longest piece that goes into them.
GROUP_WINDOWS = 96
#: A piece is at most this part of a window.
PIECES_PER_WINDOW = 4
#: Tokens left free in a group, so that near-equal windows fit.
SLACK = 1
SCHEMA = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


def difference(sizes: list[int], windows: int) -> list[list[int]]:
    """Spread items over ``windows`` lists of near-equal total size, by multiway differencing."""
    heap = []
    for item, size in enumerate(sizes):
        sums = np.zeros(windows, np.int64)
        sums[-1] = size
        heap.append((-size, item, sums, [[] for _ in range(windows - 1)] + [[item]]))
    heapq.heapify(heap)
    turn = len(sizes)
    while len(heap) > 1:
        _, _, a, in_a = heapq.heappop(heap)
        _, _, b, in_b = heapq.heappop(heap)
        sums = a + b[::-1]
        order = np.argsort(sums, kind="stable")
        sums = sums[order]
        merged = [in_a[k] + in_b[windows - 1 - k] for k in order.tolist()]
        heapq.heappush(heap, (int(sums[0] - sums[-1]), turn, sums, merged))
        turn += 1
    return heap[0][3] if heap else [[] for _ in range(windows)]


def spread(sizes: list[int], capacity: int) -> list[list[int]]:
    """Items in as few near-equal windows of at most ``capacity`` as differencing finds."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        found = difference(sizes, windows)
        if all(sum(sizes[i] for i in window) <= capacity for window in found):
            return found
        windows += 1


def _pack(capacity: int, end_id: int, folder: str | None):
    longest = max(1, capacity // PIECES_PER_WINDOW)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize = Tokenizer(folder or os.environ["TOKENIZER_DIR"])
        sequence = TaskContext.get().partitionId() << 40
        waiting: list[tuple] = []  # doc_id, start, ids, doc_tokens
        size = 0
        rows: list[tuple] = []

        def fill(pieces: list[tuple]) -> None:
            nonlocal sequence
            for window in spread([len(p[2]) for p in pieces], capacity):
                offset = 0
                for i in window:
                    rows.append((*pieces[i], sequence, offset))
                    offset += len(pieces[i][2])
                sequence += bool(window)

        def out() -> pa.RecordBatch:
            ids, starts, parts, totals, sequences, offsets = zip(*rows)
            rows.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(starts, pa.int64()),
                 pa.array([p.astype("<u4").tobytes() for p in parts], pa.binary()),
                 *(pa.array(x, pa.int64()) for x in (totals, sequences, offsets))],
                ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

        full = GROUP_WINDOWS * capacity - SLACK * GROUP_WINDOWS
        for batch in slices(batches):
            ids, offsets = tokenize(batch["text"])
            for doc, a, b in zip(batch["doc_id"].to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist()):
                own = np.append(ids[a:b], np.uint16(end_id))
                total = len(own)
                whole = total - total % capacity
                for at in range(0, whole, capacity):
                    rows.append((doc, at, own[at: at + capacity], total, sequence, 0))
                    sequence += 1
                at = whole
                while at < total:
                    # The piece that completes a group is cut so that the group's windows come out full.
                    upto = min(at + longest, total, at + full - size)
                    waiting.append((doc, at, own[at:upto], total))
                    size += upto - at
                    at = upto
                    if size == full:
                        fill(waiting)
                        waiting, size = [], 0
            if rows:
                yield out()
        if waiting:
            fill(waiting)
            yield out()
    return run


def pack_documents(docs: DataFrame, capacity: int = 1024, end_id: int = 0,
                   tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of tokenized documents and their places in sequences of at most ``capacity`` tokens.

    ``docs`` needs doc_id and text; other columns are ignored. A document is
    the ids of its text and then ``end_id``, so null and empty texts are one
    token. Returns one row per piece: doc_id, start (ids of the document
    before it), ids (little-endian unsigned 32-bit), doc_tokens, sequence_id
    and offset (tokens before it in the sequence). Each id lies in exactly one
    piece. Rows that share a doc_id are packed as documents of their own.
    ``tokenizer_dir`` holds byte_bpe_50k.tiktoken; by default the folder that
    TOKENIZER_DIR names on the executors.
    """
    configure(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _pack(capacity, end_id, tokenizer_dir), SCHEMA)


def with_digests(pieces: DataFrame) -> DataFrame:
    """Pieces with their length and the CRC-32 of their ids in place of the ids."""
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
