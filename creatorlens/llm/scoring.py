"""Language-model scores of whole texts.

Words are counted over all training texts. The commonest words are classes of
their own, the others share classes by their last two bytes, which tell
languages and word forms apart. A log-bilinear model gives each token's class
probability from the two tokens before it; a word's share of its class follows
from its count. So every known word, and one unknown word per class, has a
normalised probability.

The model is trained in each task on the texts that the task reads and then
averaged, once over a first part of the texts and again from there over the
rest. The counts of common words are broadcast; all other words are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlens.llm import bilinear
from creatorlens.llm.words import Words, fold_case, mix, signed, slices, split_words
from creatorlens.session import configure, materialize

#: Classes: the end of a text, the commonest words, and 256 groups of other words.
NAMED, GROUPS = 768, 256
CLASSES = NAMED + GROUPS
#: Words whose counts are broadcast, at most (16 bytes each); the counts of others are joined.
COMMON = 1 << 18
#: Hashes that a task gathers before it counts them.
GATHERED = 2_000_000
#: The end of a text, counted as a word.
END = -1
_GROUP = np.uint64(GROUPS - 1)


def word_keys(text: Words) -> np.ndarray:
    """A 64-bit key of each word whose lowest byte is the word's group; A-Z count as a-z in both."""
    last = fold_case(text.data[text.ends - 1]).astype(np.uint64)
    before = fold_case(text.data[np.maximum(text.ends - 2, text.starts)]).astype(np.uint64)
    return (text.hashes & ~_GROUP) | (mix(last << np.uint64(8) | before) & _GROUP)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0

    def out() -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(held), return_counts=True)
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array(signed(keys)), pa.array(counts)], ["word", "count"])

    for batch in slices(batches):
        text = split_words(batch["text"])
        held += [word_keys(text), np.full(batch.num_rows, END, np.int64).view(np.uint64)]
        size += len(text.hashes) + batch.num_rows
        if size >= GATHERED:
            yield out()
            size = 0
    if held:
        yield out()


class Lexicon:
    """Common words with their counts, and the class of every word."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, group_mass: np.ndarray):
        order = np.argsort(words)
        self.words, self.counts = words[order], counts[order]
        rank = np.lexsort((self.words, -self.counts))
        rank = rank[self.words[rank] != END][: NAMED - 1]
        self.named = np.zeros(len(words), np.uint16)
        self.named[rank] = np.arange(1, len(rank) + 1)
        self.alone = np.zeros(NAMED)  # class 0 is the end of a text
        self.alone[1: len(rank) + 1] = self.counts[rank]
        self.group_mass = group_mass.astype(float)
        np.subtract.at(self.group_mass, (self.words[rank] & (GROUPS - 1)).astype(int), self.counts[rank] + 0.5)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's count, or -1 for a word that is not common, and its class."""
        words = signed(keys)
        group = (NAMED + (keys & _GROUP).astype(np.int64)).astype(np.uint16)
        if not len(self.words):
            return np.full(len(keys), -1), group
        at = np.searchsorted(self.words, words).clip(0, len(self.words) - 1)
        common = self.words[at] == words
        named = np.where(common, self.named[at], 0)
        return np.where(common, self.counts[at], -1), np.where(named > 0, named, group).astype(np.uint16)


def _stream(text: Words, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Classes of all tokens, texts one after the other with their ends, after two ends; and each word's place."""
    counts = text.counts
    place = np.arange(len(classes)) + np.repeat(np.arange(len(counts)), counts) + 2
    stream = np.zeros(len(classes) + len(counts) + 2, np.uint16)
    stream[place] = classes
    return stream, place


def _train(lexicon, model, chances: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def streams() -> Iterator[np.ndarray]:
            for batch in slices(batches):
                text = split_words(batch["text"])
                yield _stream(text, lexicon.value.find(word_keys(text))[1])[0]

        trained, seen = bilinear.train(model.value, chances, streams())
        if seen:
            width = trained.rows.shape[1]
            scale = np.zeros((2, width), np.float32)
            scale[:, : trained.scale.shape[1]] = trained.scale
            values = np.concatenate([trained.rows, scale]).astype(np.float64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(values))), pa.array(list(values), pa.list_(pa.float64())),
                 pa.array(np.full(len(values), seen))], ["row", "numbers", "seen"])
    return run


def _averaged(trained: DataFrame, model: bilinear.Bilinear) -> bilinear.Bilinear:
    """Mean of the tasks' models, weighted by the tokens that each has seen."""
    width = model.rows.shape[1]
    sums = trained.groupBy("row").agg(F.sum("seen").alias("seen"), *(
        F.sum(F.col("numbers")[k] * F.col("seen")).alias(f"n{k}") for k in range(width))).orderBy("row").collect()
    if not sums:
        return model
    values = np.array([[r[k + 2] / r[1] for k in range(width)] for r in sums], np.float32)
    return bilinear.Bilinear(values[:-2], values[-2:, : model.scale.shape[1]])


def _score(lexicon, tables):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near, far, total, group_log = tables.value
        row = TaskContext.get().partitionId() << 33
        for batch in slices(batches):
            text = split_words(batch["text"])
            keys = word_keys(text)
            counts, classes = lexicon.value.find(keys)
            stream, place = _stream(text, classes)
            now, before, earlier = stream[2:], stream[1:-1].copy(), stream[:-2].copy()
            earlier[before == 0] = 0  # nothing before the start of a text counts
            logs = (near[before, now] + far[earlier, now] - total[before, earlier]).astype(np.float64)
            known = counts >= 0
            word_logs = np.where(known, np.log10(np.maximum(counts, 0) + 0.5), 0.0)
            grouped = classes >= NAMED
            share = np.where(grouped, word_logs - group_log[np.where(grouped, classes - NAMED, 0)], 0.0)
            ends = text.first[1:] + np.arange(1, batch.num_rows + 1)

            def sums(values: np.ndarray) -> np.ndarray:
                return np.diff(np.concatenate([[0], np.cumsum(values)])[np.concatenate([[0], ends])])

            at_words = np.zeros((3, len(now)))
            at_words[:, place - 2] = word_logs, share, known
            rare = np.concatenate([[0], np.cumsum(~known)])[text.first]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row + np.arange(batch.num_rows)), batch["doc_id"], batch["held_out"],
                 pa.array(text.counts + 1), pa.array(np.rint(sums(at_words[2])).astype(np.int64)),
                 pa.array(sums(at_words[0])), pa.array(sums(logs) / np.log(10) + sums(at_words[1])),
                 pa.ListArray.from_arrays(pa.array(rare.astype(np.int32)), pa.array(signed(keys[~known])))],
                ["row", "doc_id", "held_out", "n_tokens", "n_common", "word_logs", "model_logs", "rare"])
            row += batch.num_rows
    return run


def score_texts(docs: DataFrame, held_out) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) with a model learned from rows where ``held_out`` is false.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens
    that occur in the training texts), train_tokens, base_score (log10
    probability under smoothed word counts) and score (under the model), one
    row per row of ``docs``. Null and empty texts consist of their end.
    Letters A-Z count as a-z. Other columns are ignored.
    """
    spark = configure(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = docs.where(~F.col("held_out"))
    words = materialize(training.select("text").mapInArrow(_count_words, "word long, count long")
                        .groupBy("word").agg(F.sum("count").alias("count")), "words")

    # Common words are those above a count that leaves at most COMMON of them.
    level = F.floor(F.log2("count") * 8).cast("int")
    group = F.col("word").bitwiseAND(GROUPS - 1).cast("int")
    levels = words.groupBy(level.alias("level")).agg(F.count("*").alias("words")).orderBy(F.desc("level")).collect()
    least, size = 1 << 30, 0
    for r in levels:
        size += r["words"]
        if size > COMMON:
            break
        least = r["level"]
    common = words.where(level >= least).toPandas()
    masses = {r[0]: r for r in words.where(F.col("word") != END).groupBy(group.alias("group")).agg(
        F.sum("count").alias("tokens"), F.count("*").alias("words")).collect()}
    mass = np.array([masses[g][1] + 0.5 * masses[g][2] + 0.5 if g in masses else 0.5 for g in range(GROUPS)])
    ends = training.count()
    tokens = sum(r[1] for r in masses.values()) + ends
    kinds = sum(r[2] for r in masses.values()) + (ends > 0)

    known = Lexicon(common["word"].to_numpy(np.int64), common["count"].to_numpy(np.int64), mass)
    chances = np.concatenate([known.alone + 0.5, np.maximum(known.group_mass, 0.5)])
    chances[0] += ends
    chances /= chances.sum()
    lexicon = spark.sparkContext.broadcast(known)
    model = bilinear.Bilinear.start(chances)
    first = F.pmod(F.xxhash64("doc_id"), F.lit(8)) == 0
    for part in (first, ~F.coalesce(first, F.lit(False))):
        shared = spark.sparkContext.broadcast(model)
        model = _averaged(training.where(part).select("text").mapInArrow(
            _train(lexicon, shared, chances), "row long, numbers array<double>, seen long"), model)

    tables = spark.sparkContext.broadcast((*model.tables(), np.log10(np.maximum(known.group_mass, 0.5))))
    scored = materialize(docs.mapInArrow(_score(lexicon, tables), (
        "row long, doc_id long, held_out boolean, n_tokens long, n_common long, word_logs double, model_logs double, "
        "rare array<long>")), "scored")
    count = F.coalesce("count", F.lit(0))
    rare = (scored.select("row", F.explode("rare").alias("word")).join(words, "word", "left").groupBy("row").agg(
        F.sum(F.log10(count + 0.5)).alias("rare_logs"), F.count("count").alias("n_rare")))
    rare_logs, n_rare = F.coalesce("rare_logs", F.lit(0.0)), F.coalesce("n_rare", F.lit(0))
    end_log, scale = float(np.log10(ends + 0.5)), float(np.log10(tokens + 0.5 * (kinds + 1)))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_common") + n_rare + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("word_logs") + rare_logs + end_log - F.col("n_tokens") * scale).alias("base_score"),
        (F.col("model_logs") + rare_logs).alias("score"))
