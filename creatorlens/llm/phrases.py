"""Collocations: phrases whose words occur together more often than apart, mined by sampling.

Frequent phrases are found as Toivonen proposed. A sample of the documents
proposes phrases. A pass over all documents then counts the proposals and their
negative border: the phrases just outside, whose parts are all proposed. Border
phrases that turn out frequent are failures of the sample; each further pass
adds them to the proposals and counts what they newly admit, until none is
left. So the result doesn't depend on the sample, which only saves passes.

Phrases are counted as 64-bit keys first. Proposals reach the tasks as a bitmap
of fixed size, which may admit too many phrases but never too few. The phrases
found frequent are at last counted again by their text, so keys that fall
together do no harm.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creatorlens.llm.units import by_unit, pack, units_for, unpack
from creatorlens.llm.words import Words, fold_case, hash_ranges, mix, signed, slices, split_words, text_bytes
from creatorlens.session import configure, materialize

#: Bytes that only part words, and bytes that part pieces of a text; no phrase spans two pieces.
GAPS, BREAKS = b"\t ", b".,;:!?\n\x0b\x0c\r"
_KIND = np.zeros(256, np.uint8)
_KIND[list(GAPS)], _KIND[list(BREAKS)] = 1, 2
#: Share of the documents that proposes phrases.
SHARE = 0.125
#: Bits of the map of proposed phrases. A larger map keeps more of the rare phrases of huge corpora from being counted.
BITS = 1 << 27
#: A phrase's two bits lie in one stretch of so many.
NEAR = 512
#: Bytes of text that are counted together.
TOGETHER = 1_000_000
#: Different phrases of a batch that a task gathers before it passes their counts on.
HELD = 3_000_000


class Texts:
    """Words of several texts, their pieces, and a key for each phrase.

    ``keys[n - 1]`` holds the keys of n-word phrases by first word; a key's
    two lowest bits are n - 1. Keys of different languages differ.
    """

    def __init__(self, batch: pa.RecordBatch, longest: int):
        self.words: Words = split_words(batch["text"], is_gap=lambda data: _KIND[data] > 0)
        self.owner = np.repeat(np.arange(batch.num_rows), self.words.counts)
        breaks = np.cumsum(_KIND[self.words.data] == 2)
        self.piece = breaks[self.words.starts] + self.owner if len(breaks) else self.owner
        names, bounds = text_bytes(batch["lang"])
        keys = mix(self.words.hashes ^ hash_ranges(names, bounds[:-1], bounds[1:])[self.owner]) & ~np.uint64(3)
        self.keys = [keys]
        for n in range(1, longest):
            keys = mix(keys[:-1] * np.uint64(31) + self.words.hashes[n:]) & ~np.uint64(3) | np.uint64(n)
            self.keys.append(keys)

    def whole(self, n: int) -> np.ndarray:
        """Whether the n words from each one on lie in one piece."""
        return self.piece[: len(self.piece) - n + 1] == self.piece[n - 1:]


def _holds(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the map holds each key: two bits, which lie close together so that memory is read once."""
    place = keys >> np.uint64(2) & np.uint64(8 * len(bitmap) - 1)
    found = np.ones(len(keys), bool)
    for at in (place, place ^ (keys >> np.uint64(34) & np.uint64(NEAR - 1))):
        found &= (bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
    return found


def make_bitmap(keys: DataFrame, bits: int) -> np.ndarray:
    """A map of ``bits`` bits (a power of two) that holds the column ``key``."""
    place = F.shiftrightunsigned("key", 2).bitwiseAND(F.lit(bits - 1))
    other = place.bitwiseXOR(F.shiftrightunsigned("key", 34).bitwiseAND(F.lit(NEAR - 1)))
    parts = keys.select(F.explode(F.array(place + 1, other + 1)).alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("part")).collect()
    out = np.zeros(bits // 8, np.uint8)
    for r in parts:
        part = np.frombuffer(r["part"], np.uint8)
        start = (r["bucket"] - 1) * len(part)
        out[start: start + len(part)] = part[: len(out) - start]
    return out


def _sum_unit(least: int) -> Callable[[pa.Table], pa.RecordBatch]:
    """Keys of one unit that were seen ``least`` times in all its rows."""
    def solve(rows: pa.Table) -> pa.RecordBatch:
        keys, seen = unpack(rows, "keys", np.uint64), unpack(rows, "seen", np.uint32)
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        enough = np.add.reduceat(seen[order], first, dtype=np.int64) >= least
        return pa.RecordBatch.from_arrays([pa.array(signed(keys[first[enough]]))], ["key"])
    return solve


def count_keys(docs: DataFrame, lengths: range, least: int, units: int, proposed: np.ndarray,
               fresh: np.ndarray | None = None) -> DataFrame:
    """Keys of the phrases that occur ``least`` times, among those whose first and last words but one are ``proposed``.

    Single words are always counted. With ``fresh``, only phrases are counted
    of which such a part is in that map. The counts of each batch of texts
    travel as sorted arrays, one for each of ``units`` (a power of two) ranges
    of keys.
    """
    shared = docs.sparkSession.sparkContext.broadcast((proposed, fresh))

    def merged(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys, seen = (np.concatenate(part) for part in zip(*held))
        held.clear()
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
        return pack(keys[first], {"seen": np.add.reduceat(seen[order], first, dtype=np.uint32) if len(keys) else seen}, units)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        proposed, fresh = shared.value
        waiting: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in slices(batches, size=TOGETHER):
            texts = Texts(batch, lengths[-1])
            chosen = []
            for n in lengths:
                keys, parts = texts.keys[n - 1], texts.keys[max(n - 2, 0)]
                if n == 1:
                    chosen += [keys] if fresh is None else []
                elif fresh is None:
                    held = _holds(proposed, parts)
                    chosen.append(keys[held[:-1] & held[1:] & texts.whole(n)])
                else:
                    new = _holds(fresh, parts)
                    rows = np.flatnonzero((new[:-1] | new[1:]) & texts.whole(n))
                    chosen.append(keys[rows[_holds(proposed, parts[rows]) & _holds(proposed, parts[rows + 1])]])
            keys, seen = np.unique(np.concatenate(chosen), return_counts=True)
            waiting.append((keys, seen.astype(np.uint32)))
            if sum(len(keys) for keys, _ in waiting) >= HELD:
                yield merged(waiting)
        if waiting:
            yield merged(waiting)

    counted = docs.mapInArrow(run, "unit long, size long, keys binary, seen binary")
    return counted.repartition("unit").sortWithinPartitions("unit").mapInArrow(by_unit(_sum_unit(least)), "key long")


def frequent_keys(docs: DataFrame, least: int, longest: int, share: float, bits: int) -> DataFrame:
    """Keys of all phrases of up to ``longest`` words that occur ``least`` times in a language."""
    units = units_for(docs)
    sample = docs.sample(share, seed=17)
    # Proposing somewhat rarer phrases too makes failures few.
    enough = max(2, int(least * share * 0.5))
    proposed, known = np.zeros(bits // 8, np.uint8), []
    for n in range(1, longest):
        known.append(materialize(count_keys(sample, range(n, n + 1), enough, units, proposed), "proposed"))
        proposed = proposed | make_bitmap(known[-1], bits)
    found, fresh = [], None
    extends = F.col("key").bitwiseAND(F.lit(3)) < longest - 1
    while True:
        found.append(materialize(count_keys(docs, range(1, longest + 1), least, units, proposed, fresh), "frequent"))
        failures = materialize(found[-1].where(extends).join(reduce(DataFrame.union, known), "key", "left_anti"), "failures")
        if failures.isEmpty():
            return reduce(DataFrame.union, found)
        known.append(failures)
        proposed, fresh = proposed | make_bitmap(failures, bits), make_bitmap(failures, max(bits >> 5, 1 << 15))


def count_texts(docs: DataFrame, frequent: np.ndarray, longest: int) -> DataFrame:
    """lang, phrase and seen of all phrases that the map ``frequent`` holds; the empty phrase counts all words."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=TOGETHER):
            texts = Texts(batch, longest)
            words = texts.words
            # All words in order, each followed by one space, so that phrases are ranges of bytes.
            sizes = words.ends - words.starts + 1
            ends = np.cumsum(sizes)
            joined = np.append(fold_case(words.data), np.uint8(0x20))
            at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(words.starts - ends + sizes, sizes)
            at[ends - 1] = len(joined) - 1
            joined = joined[at]
            firsts, lasts, owners, seen = [], [], [], []
            for n, keys in enumerate(texts.keys, 1):
                rows = np.flatnonzero(_holds(shared.value, keys) & texts.whole(n))
                _, first, counts = np.unique(keys[rows], return_index=True, return_counts=True)
                rows = rows[first]
                firsts.append(ends[rows] - sizes[rows])
                lasts.append(ends[rows + n - 1] - 1)
                owners.append(texts.owner[rows])
                seen.append(counts)
            some = np.flatnonzero(words.counts)
            for part, value in ((firsts, 0 * some), (lasts, 0 * some), (owners, some), (seen, words.counts[some])):
                part.append(value)
            start, stop = np.concatenate(firsts), np.concatenate(lasts)
            offsets = np.concatenate([[0], np.cumsum(stop - start)])
            data = joined[np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], stop - start)]
            phrase = pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch["lang"].take(pa.array(np.concatenate(owners))), phrase, pa.array(np.concatenate(seen))],
                ["lang", "phrase", "seen"])

    return docs.mapInArrow(run, "lang string, phrase string, seen long").groupBy("lang", "phrase").agg(F.sum("seen").alias("seen"))


def count_phrases(docs: DataFrame, least: int = 30, longest: int = 4, share: float = SHARE, bits: int = BITS) -> DataFrame:
    """lang, phrase (words joined by spaces), words and seen of every frequent phrase, and each language's total.

    A phrase is frequent if it occurs ``least`` times in texts of one
    language. The total number of words is the count of the empty phrase.
    """
    configure(docs.sparkSession)
    if not 2 <= longest <= 4:
        raise ValueError("phrases have two to four words")
    docs = docs.select("text", F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    frequent = make_bitmap(frequent_keys(docs, least, longest, share, bits), bits)
    words = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    return materialize(count_texts(docs, frequent, longest).where((F.col("seen") >= least) | (F.col("phrase") == "")).select(
        "lang", "phrase", words.alias("words"), "seen"), "phrases")


def _part(first: Column | int, size: Column | int) -> Column:
    """``size`` words of a phrase from word ``first`` on."""
    return F.array_join(F.slice(F.split("phrase", " "), first, size), " ")


def mine_phrases(docs: DataFrame, top: int = 2000, least: int = 30, longest: int = 4, inside: int = 80,
                 share: float = SHARE, bits: int = BITS) -> DataFrame:
    """The ``top`` collocations of each language in ``docs`` (text, lang).

    Texts are lower-cased (A-Z) and cut into pieces at ``BREAKS`` and words at
    ``GAPS``. A phrase of 2 to ``longest`` words that occurs ``least`` times
    is cut where that gives the lowest floor(2,000,000 * a / (l + r)): a, l
    and r count the phrase and both parts. It is left out if a longer frequent
    phrase that contains it occurs at least ``inside`` percent as often.
    Returns lang, rank, phrase, a, l, r, n (all words of the language) and
    score; ties go to the more frequent, then to the first phrase in byte
    order. Null languages count as ``und``, null texts as empty. Repeated rows
    count one by one, and other columns are ignored.
    """
    counts = count_phrases(docs, least, longest, share, bits)
    phrases = counts.where("words > 1")
    left, right = (counts.select("lang", F.col("phrase").alias(f"{side}_phrase"), F.col("seen").alias(side)) for side in "lr")
    cut = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    score = F.expr("cast(seen as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")
    scored = cut.withColumns({"l_phrase": _part(1, F.col("k")), "r_phrase": _part(F.col("k") + 1, F.col("words") - F.col("k"))}).join(
        left, ["lang", "l_phrase"]).join(right, ["lang", "r_phrase"]).groupBy("lang", "phrase").agg(
        F.first("seen").alias("a"), F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("best"))
    places = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("words") - size + 1), lambda first: _part(first, size))))
    longer = phrases.where("words > 2").select("lang", F.explode(places).alias("phrase"), "seen").groupBy("lang", "phrase").agg(
        F.max("seen").alias("longer"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    totals = counts.where("words = 0").select("lang", F.col("seen").alias("n"))
    return scored.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer").cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * inside)).select(
        "lang", "phrase", "a", "best.l", "best.r", "best.score").withColumn("rank", F.row_number().over(order).cast("long")).where(
        F.col("rank") <= top).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
