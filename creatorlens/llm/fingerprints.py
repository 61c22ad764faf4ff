"""Document fingerprints from closed syncmers.

A k-mer of the text's bytes is an anchor if the smallest of its inner s-mers
lies at its edge. That depends on the k-mer alone, so the same passage yields
the same anchors in every document, and edits disturb only anchors that they
touch. A fingerprint lists the anchors in text order; two fingerprints are
alike as far as they share anchors in the same order.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from creatorlens.llm.words import hash_ranges, mix, slices, text_bytes
from creatorlens.session import configure

#: Bytes of an inner s-mer, and s-mers in a k-mer (a power of two): one k-mer in about four is an anchor,
#: so that half of a short text still holds several.
INNER, WINDOW = 8, 8
SPAN = INNER + WINDOW - 1
#: Characters of an anchor in a fingerprint, six bits each. Fingerprints are shorter than their texts.
DIGITS = 3
_LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_", np.uint8)


def anchors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' anchors in order, and each text's offset in them.

    A text without an anchor, as short ones are, has one for its whole
    content; an empty text has none. Runs of one anchor count once.
    """
    data, offsets = text_bytes(column)
    count = len(offsets) - 1
    owner, hashes = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    if len(data) >= SPAN:
        inner = np.ndarray((len(data) - INNER + 1,), "<u8", np.ascontiguousarray(data), 0, (1,)).astype(np.uint64)
        inner = mix(inner)
        order = (inner >> np.uint64(32)).astype(np.uint32)
        least, width = order, 1
        while width < WINDOW:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        at = np.flatnonzero((least == order[:len(least)]) | (least == order[WINDOW - 1:]))
        owner = np.searchsorted(offsets, at, "right") - 1
        inside = at + SPAN <= offsets[owner + 1]
        at, owner = at[inside], owner[inside]
        for step in (*range(0, SPAN - INNER, INNER), SPAN - INNER):
            hashes = mix((hashes if step else np.zeros(len(at), np.uint64)) + inner[at + step])
    bare = np.setdiff1d(np.flatnonzero(np.diff(offsets)), owner)
    if len(bare):
        owner = np.concatenate([owner, bare])
        hashes = np.concatenate([hashes, hash_ranges(data, offsets[bare], offsets[bare + 1])])
        order = np.argsort(owner, kind="stable")
        owner, hashes = owner[order], hashes[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[fresh], np.searchsorted(owner[fresh], np.arange(count + 1))


def fingerprint_texts(column: pa.Array) -> list[str]:
    """The fingerprint of each text; equal texts have equal ones, null and empty texts an empty one."""
    hashes, offsets = anchors(column)
    parts = hashes[:, None] >> (64 - 6 * np.arange(1, DIGITS + 1, dtype=np.uint64)) & np.uint64(63)
    digits = _LETTERS[parts].tobytes().decode()
    return [digits[a * DIGITS: b * DIGITS] for a, b in zip(offsets.tolist(), offsets[1:].tolist())]


def likeness(a: str, b: str) -> float:
    """Share of anchors, from 0 to 1, on a common chain in the same order; 1 for equal fingerprints."""
    if a == b:
        return 1.0
    places = defaultdict(list)
    for k in range(0, len(b), DIGITS):
        places[b[k: k + DIGITS]].append(k)
    last: dict[str, int] = {}
    chain: list[int] = []  # lowest end of a common chain of each length
    for k in range(0, len(a), DIGITS):
        anchor = a[k: k + DIGITS]
        if found := places.get(anchor):
            turn = bisect_right(found, last.get(anchor, -1))
            if turn < len(found):
                last[anchor] = place = found[turn]
                spot = bisect_left(chain, place)
                chain[spot: spot + 1] = [place]
    return 2 * DIGITS * len(chain) / (len(a) + len(b))


def fingerprint_documents(docs: DataFrame, columns: dict[str, str] | None = None) -> DataFrame:
    """Replace text columns of ``docs`` by their fingerprints, named as ``columns`` maps them.

    By default ``text`` becomes ``fingerprint``. Other columns and repeated
    rows stay as they are.
    """
    configure(docs.sparkSession)
    columns = columns or {"text": "fingerprint"}
    rest = [c for c in docs.columns if c not in columns]
    schema = StructType([docs.schema[c] for c in rest] + [StructField(c, StringType()) for c in columns.values()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, next(iter(columns))):
            prints = [pa.array(fingerprint_texts(batch[name]), pa.string()) for name in columns]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in rest), *prints], [*rest, *columns.values()])

    return docs.select(*rest, *columns).mapInArrow(run, schema)


def compare_batches(batches: Iterator[pa.RecordBatch], others: dict[str, str]) -> Iterator[pa.RecordBatch]:
    """Batches with the fingerprints of ``text`` and of the columns ``others``, and their likeness, in place of the texts.

    ``others`` gives each further text column a short name. Equal texts of a
    batch are fingerprinted once.
    """
    columns = ["text", *others]
    for batch in slices(batches):
        rest = [c for c in batch.schema.names if c not in columns]
        texts = pa.chunked_array([batch[c].cast(pa.string()).fill_null("") for c in columns]).combine_chunks().dictionary_encode()
        known = fingerprint_texts(texts.dictionary)
        own, *rows = np.split(texts.indices.to_numpy(), len(columns))
        prints = {"fingerprint": [known[k] for k in own]}
        near = {}
        for name, other in zip(others.values(), rows):
            prints[f"{name}_fingerprint"] = [known[k] for k in other]
            near[f"near_{name}"] = [likeness(known[a], known[b]) for a, b in zip(own.tolist(), other.tolist())]
        yield pa.RecordBatch.from_arrays(
            [*(batch[c] for c in rest), *(pa.array(v, pa.string()) for v in prints.values()), *(pa.array(v, pa.float64()) for v in near.values())],
            [*rest, *prints, *near])


def compare_documents(docs: DataFrame, others: dict[str, str]) -> DataFrame:
    """Compare ``text`` with other text columns of ``docs``, named in short by ``others``.

    Each text column gives way to its fingerprint: ``fingerprint`` and
    ``<name>_fingerprint``. ``near_<name>`` is the likeness, from 0 to 1, to
    that of ``text``. Null texts count as empty, and empty ones are alike.
    Other columns and repeated rows stay; columns with the new names give way.
    """
    configure(docs.sparkSession)
    new = [StructField(c, StringType()) for c in ("fingerprint", *(f"{n}_fingerprint" for n in others.values()))]
    new += [StructField(f"near_{n}", DoubleType()) for n in others.values()]
    rest = [c for c in docs.columns if c not in ("text", *others, *(f.name for f in new))]
    return docs.select(*rest, "text", *others).mapInArrow(
        lambda batches: compare_batches(batches, others), StructType([*(docs.schema[c] for c in rest), *new]))
