"""Quality scores of documents from random-indexing word vectors and a small neural network.

Every word has a sparse random index vector, drawn from its own hash, and a
context vector: the sum of its neighbours' index vectors over the whole corpus,
less what any word would have there. So words that are used alike have like
vectors, however they are spelled. A document is the mean of its words' context
vectors, with the forms of its words (last bytes, length, case, repetition) and
a few proportions as further inputs. A two-layer network, trained in numpy on a
bounded sample of labelled documents, turns that into a probability, calibrated
by a temperature on labelled documents that the training didn't see.

The vectors of the commonest words are broadcast; all others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creatorlens.llm.units import by_unit, pack, units_for, unpack
from creatorlens.llm.words import Words, mix, signed, slices, split_words
from creatorlens.session import configure, materialize

#: Groups of word forms, numbers in a vector, and entries of an index vector that are not zero.
GROUPS, SIZE, ENTRIES = 1 << 13, 24, 3
NUMBERS = [f"n{k}" for k in range(SIZE)]
#: Words whose vectors are broadcast, at most (32 bytes each); the vectors of others are joined.
COMMON = 1 << 20
#: Words that a task gathers before it sums their neighbours.
GATHERED = 1_000_000
#: Context vectors are kept as directions in steps of 1/127.
STEPS = 127
#: Labelled documents that the network learns from, at most.
SAMPLE = 20_000
HIDDEN = 32
#: A word counts as repeated if it equals one of so many before it.
REACH = 4


def index_entries(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the entries in the index vector of each hash."""
    parts = mix(hashes)[:, None] >> (np.arange(ENTRIES, dtype=np.uint64) * np.uint64(16))
    places = (parts & np.uint64(0x7FFF)) % np.uint64(SIZE)
    return places.astype(np.int64), 1 - 2 * (parts >> np.uint64(15) & np.uint64(1)).astype(np.int32)


def form_vectors() -> np.ndarray:
    """The index vector of each group of word forms."""
    vectors = np.zeros((GROUPS, SIZE), np.float32)
    places, signs = index_entries(np.arange(GROUPS, dtype=np.uint64))
    np.add.at(vectors, (np.arange(GROUPS)[:, None], places), signs)
    return vectors


def word_groups(text: Words) -> tuple[np.ndarray, np.ndarray]:
    """The form group of every word, and whether the word repeats a recent one of its text."""
    data, ends, starts = text.data, text.ends, text.starts
    lengths = ends - starts
    form = data[ends - 1].astype(np.uint64)
    for back in (2, 3):
        form = form << np.uint64(8) | data[np.maximum(ends - back, starts)]
    upper = (data[starts] - np.uint8(65) < 26).astype(np.uint64) + (data[starts + lengths // 2] - np.uint8(65) < 26)
    owner = np.repeat(np.arange(len(text.counts)), text.counts)
    again = np.zeros(len(ends), bool)
    for back in range(1, REACH + 1):
        again[back:] |= (text.hashes[back:] == text.hashes[:-back]) & (owner[back:] == owner[:-back])
    form = form << np.uint64(12) | np.minimum(lengths, 15).astype(np.uint64) << np.uint64(4) | upper << np.uint64(1) | again
    return (mix(form) & np.uint64(GROUPS - 1)).astype(np.int64), again


def _gather(batches: Iterator[pa.RecordBatch], units: int) -> Iterator[pa.RecordBatch]:
    """How often words occur and the sums of their neighbours' index vectors, packed by unit.

    Most words are rare, so nearly all sums fit a byte; others go into rows of
    their own.
    """
    held, size = [], 0

    def out() -> Iterator[pa.RecordBatch]:
        hashes, follows = (np.concatenate(x) for x in zip(*held))
        held.clear()
        words, at = np.unique(hashes, return_inverse=True)
        places, signs = index_entries(words)
        sums = np.zeros(len(words) * SIZE, np.int32)
        now = np.flatnonzero(follows)
        for word, neighbour in ((at[now], at[now - 1]), (at[now - 1], at[now])):
            for k in range(ENTRIES):
                np.add.at(sums, word * SIZE + places[neighbour, k], signs[neighbour, k])
        seen, sums = np.bincount(at, minlength=len(words)).astype(np.uint32), sums.reshape(-1, SIZE)
        wide = (np.abs(sums) > 127).any(axis=1)
        for rows, kind in ((~wide, np.int8), (wide, np.int32)):
            packed = pack(words[rows], {"seen": seen[rows], "sums": sums[rows].astype(kind)}, units)
            yield packed.append_column("wide", pa.array([kind is np.int32] * packed.num_rows, pa.bool_()))

    for batch in slices(batches):
        text = split_words(batch["text"], fold=False)
        follows = np.ones(len(text.hashes), bool)
        follows[text.first[:-1][text.counts > 0]] = False
        held.append((text.hashes, follows))
        size += len(text.hashes)
        if size >= GATHERED:
            yield from out()
            size = 0
    if size:
        yield from out()


def _sum_unit(rows: pa.Table) -> pa.RecordBatch:
    """Each word of a unit once, with its sums over all rows."""
    wide = [rows.filter(rows["wide"] if flag else pc.invert(rows["wide"])) for flag in (False, True)]
    words, seen = (np.concatenate([unpack(part, name, kind) for part in wide]) for name, kind in (("keys", np.uint64), ("seen", np.uint32)))
    sums = np.concatenate([unpack(part, "sums", kind, SIZE).astype(np.int32) for part, kind in zip(wide, (np.int8, np.int32))])
    order = np.argsort(words)
    words, sums = words[order], sums.reshape(-1, SIZE)[order]
    first = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
    totals = np.add.reduceat(sums, first, dtype=np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(signed(words[first])), pa.array(np.add.reduceat(seen[order], first, dtype=np.int64)),
         *map(pa.array, np.ascontiguousarray(totals.T))], ["word", "seen", *NUMBERS])


def _directions(words: DataFrame, usual: np.ndarray) -> DataFrame:
    """word and vector: the direction in which its neighbours differ from the ``usual`` ones, a byte for each number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.stack([batch[n].to_numpy() for n in NUMBERS], axis=1) - batch["seen"].to_numpy()[:, None] * usual
            sums *= STEPS / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
            data = pa.py_buffer(np.rint(sums).astype(np.int8).tobytes())
            vectors = pa.Array.from_buffers(pa.binary(SIZE), batch.num_rows, [None, data]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([batch["word"], vectors], ["word", "vector"])

    return words.mapInArrow(run, "word long, vector binary")


def _bytes(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(vectors.to_pylist()), np.int8).reshape(-1, SIZE)


def learn_vectors(docs: DataFrame) -> tuple[np.ndarray, np.ndarray, DataFrame]:
    """The common words in order, their vectors, and a table of all other words with theirs."""
    units = units_for(docs)
    packed = docs.select("text").mapInArrow(lambda batches: _gather(batches, units), (
        "unit long, size long, keys binary, seen binary, sums binary, wide boolean"))
    words = materialize(packed.repartition("unit").sortWithinPartitions("unit").mapInArrow(
        by_unit(_sum_unit), ", ".join(["word long, seen long", *(f"{n} long" for n in NUMBERS)])), "words")
    # Common words are those above a count that leaves at most COMMON of them.
    level = F.floor(F.log2("seen") * 8).cast("int")
    levels = words.groupBy(level.alias("level")).agg(
        F.count("*").alias("words"), *(F.sum(n).alias(n) for n in ("seen", *NUMBERS))).orderBy(F.desc("level")).collect()
    usual = np.array([sum(r[n] for r in levels) for n in NUMBERS]) / max(sum(r["seen"] for r in levels), 1)
    least, size = 1 << 30, 0
    for r in levels:
        size += r["words"]
        if size > COMMON:
            break
        least = r["level"]
    common = _directions(words.where(level >= least), usual).toArrow()
    keys = common["word"].to_numpy()
    order = np.argsort(keys)
    return keys[order], _bytes(common["vector"])[order], _directions(words.where(level < least), usual)


def document_inputs(text: Words, forms: np.ndarray) -> np.ndarray:
    """Room for the mean context vector of each text, then its mean form vector, length and shares of repeated and distinct words."""
    groups, again = word_groups(text)
    counts = text.counts
    out = np.zeros((len(counts), 2 * SIZE + 3), np.float32)
    some = counts > 0
    if some.any():
        heads, sizes = text.first[:-1][some], counts[some].astype(np.float32)
        out[some, SIZE:-3] = np.add.reduceat(forms[groups], heads, axis=0) / sizes[:, None]
        out[some, -3] = np.log1p(sizes) / 4
        out[some, -2] = np.add.reduceat(again.astype(np.float32), heads) / sizes
        distinct = [len(np.unique(text.hashes[a:b])) for a, b in zip(text.first, text.first[1:]) if a < b]
        out[some, -1] = distinct / sizes
    return out


def _sums(vectors: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of the rows first[k]:first[k + 1]."""
    return np.diff(np.concatenate([np.zeros((1, SIZE), np.int64), np.cumsum(vectors, axis=0, dtype=np.int64)])[first], axis=0)


def pool_documents(docs: DataFrame) -> DataFrame:
    """doc_id, held_out and the network's inputs for each row of ``docs``."""
    words, vectors, others = learn_vectors(docs)
    shared = docs.sparkSession.sparkContext.broadcast((words, np.concatenate([vectors, np.zeros((1, SIZE), np.int8)])))

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, vectors = shared.value
        forms, row = form_vectors(), TaskContext.get().partitionId() << 33
        for batch in slices(batches):
            text = split_words(batch["text"], fold=False)
            keys = signed(text.hashes)
            at = np.searchsorted(words, keys)
            common = np.zeros(len(keys), bool)
            inside = at < len(words)
            common[inside] = words[at[inside]] == keys[inside]
            inputs = document_inputs(text, forms)
            inputs[:, :SIZE] = _sums(vectors[np.where(common, at, len(words))], text.first)
            rare = np.concatenate([[0], np.cumsum(~common)])[text.first]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row + np.arange(batch.num_rows)), batch["doc_id"], batch["text_hash"], batch["held_out"], pa.array(text.counts),
                 pa.array(list(inputs), pa.list_(pa.float32())),
                 pa.ListArray.from_arrays(pa.array(rare.astype(np.int32)), pa.array(keys[~common]))],
                ["row", "doc_id", "text_hash", "held_out", "n_words", "inputs", "rare"])
            row += batch.num_rows

    def complete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = batch["inputs"].flatten().to_numpy().reshape(batch.num_rows, -1).copy()
            first = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(batch["vectors"]), 0).to_numpy())])
            inputs[:, :SIZE] += _sums(_bytes(batch["vectors"].flatten()), first)
            inputs[:, :SIZE] /= STEPS * np.maximum(batch["n_words"].to_numpy(), 1)[:, None]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], batch["held_out"], pa.array(list(inputs), pa.list_(pa.float32()))],
                ["doc_id", "text_hash", "held_out", "inputs"])

    pooled = materialize(docs.mapInArrow(pool, (
        "row long, doc_id long, text_hash long, held_out boolean, n_words long, inputs array<float>, rare array<long>")), "pooled")
    rare = pooled.select("row", F.explode("rare").alias("word")).join(others, "word").groupBy("row").agg(
        F.collect_list("vector").alias("vectors"))
    return materialize(pooled.drop("rare").join(rare, "row", "left").drop("row").mapInArrow(
        complete, "doc_id long, text_hash long, held_out boolean, inputs array<float>"), "inputs")


class Network:
    """Two layers with a temperature; inputs are standardized."""

    def __init__(self, inputs: np.ndarray, labels: np.ndarray, rounds: int = 60, seed: int = 9):
        rng = np.random.default_rng(seed)
        order = rng.permutation(len(inputs))
        held, used = order[: len(order) // 5], order[len(order) // 5:]
        self.mean, self.spread = inputs.mean(axis=0), inputs.std(axis=0) + 1e-3
        x, y = (inputs[used] - self.mean) / self.spread, labels[used]
        self.weights = [rng.normal(0, 1 / np.sqrt(x.shape[1]), (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
                        rng.normal(0, 1 / np.sqrt(HIDDEN), HIDDEN), np.zeros(1)]
        first, second = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        self.temperature, step = 1.0, 0
        for _ in range(rounds):
            for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 256)):
                step += 1
                hidden = np.tanh(x[rows] @ self.weights[0] + self.weights[1])
                miss = (1 / (1 + np.exp(-(hidden @ self.weights[2] + self.weights[3]))) - y[rows]) / len(rows)
                back = miss[:, None] * self.weights[2] * (1 - hidden ** 2)
                slopes = [x[rows].T @ back + 1e-4 * self.weights[0], back.sum(axis=0),
                          hidden.T @ miss + 1e-4 * self.weights[2], miss.sum(keepdims=True)]
                for w, g, m, v in zip(self.weights, slopes, first, second):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    w -= 0.004 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
        if len(held):
            raw, truth = self.raw(inputs[held]), labels[held]
            losses = {t: np.logaddexp(0, np.where(truth > 0, -raw, raw) / t).mean() for t in np.geomspace(0.3, 10, 60)}
            self.temperature = min(losses, key=losses.get)

    def raw(self, inputs: np.ndarray) -> np.ndarray:
        x = (inputs - self.mean) / self.spread
        return np.tanh(x @ self.weights[0] + self.weights[1]) @ self.weights[2] + self.weights[3]

    def __call__(self, inputs: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.raw(inputs) / self.temperature, -500, 500)))


def score_quality(docs: DataFrame, labels: DataFrame, held_out: Column | None = None) -> DataFrame:
    """Probability that each document is of good quality, as ``labels`` (doc_id, quality 0 or 1) marks it.

    Only the texts of ``docs`` (doc_id, text) are inputs of a score. Labels
    are learned where ``held_out``, over ``docs``, is false or absent. Returns
    doc_id, held_out, score, predicted (1 from a score of 0.5 on) and text_hash
    (``xxhash64`` of the text, which tells rows with one doc_id apart), one row
    per row of ``docs``. Null and empty texts are scored as texts without
    words. If no labels are left to learn from, all scores are 0.5.
    """
    configure(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"), F.coalesce(
        held_out if held_out is not None else F.lit(False), F.lit(False)).alias("held_out"))
    pooled = pool_documents(docs)
    marked = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    sample = pooled.where(~F.col("held_out")).join(marked, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        SAMPLE).select("inputs", "quality").toPandas()
    network = None
    if len(sample):
        network = Network(np.stack(sample["inputs"]).astype(np.float64), sample["quality"].to_numpy(np.float64))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = batch["inputs"].flatten().to_numpy().reshape(batch.num_rows, -1)
            scores = network(inputs) if network else np.full(batch.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["held_out"], pa.array(scores), pa.array((scores >= 0.5).astype(np.int32)), batch["text_hash"]],
                ["doc_id", "held_out", "score", "predicted", "text_hash"])

    return pooled.mapInArrow(apply, "doc_id long, held_out boolean, score double, predicted int, text_hash long")
