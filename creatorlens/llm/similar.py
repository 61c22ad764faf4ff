"""Exact Jaccard join of documents on word n-grams, by universe partitioning and the pigeonhole principle.

A document is the set of its distinct word n-grams ("shingles"). Two sets that
are similar enough differ in at most ``H`` members, and ``H`` follows from
their sizes. All possible members are hashed into segments; if the segments
can absorb more than ``H`` differences, two similar sets must agree on one of
them. So each set is indexed under the content of its segments, and only sets
that share an index key are compared.

Two kinds of segments exist. An exact segment absorbs one difference and has
one key. A wide segment absorbs two: it is indexed under its content and under
its content less any one member (the one-deletion neighbourhood), which pays
for small sets, whose exact segments would often be empty. ``allocation``
picks the cheapest mix for each band of sizes. Segments with very few members,
not counting those of passages that many documents share, are not selective
and are skipped where the others suffice.

Sets of one size band that share keys form groups. A group is compared in blocks of bounded
size: each pair of blocks is one unit of work, which returns for every set its
number of links and one link to a representative, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creatorlens.llm.components import components
from creatorlens.llm.units import Roots, by_unit
from creatorlens.llm.words import mix, signed, slices, split_words
from creatorlens.session import configure, materialize

#: Upper to lower size of a band of set sizes.
BAND_RATIO = 1.4
#: Cost of indexing all segments of a set, in keys per difference that it may have: such sets all meet.
UNSELECTIVE = 3_000
#: The lowest bits of a set's id make room for a size band.
BAND_BITS = 63
#: Members of one block of a group; a unit of work holds two blocks.
BLOCK_MEMBERS = 1_000_000
#: One document in so many is read to find common members, and how many of those are kept (8 bytes each).
SAMPLED, COMMON = 16, 1 << 16
#: Buckets of the broadcast filter that spares most unlinked texts a shuffle (8 bytes each).
FILTER_BUCKETS = 1 << 17


def shingle_sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts and each text's offset in them.

    A text of fewer words is one shingle; a text without words has none.
    """
    text = split_words(column)
    counts = text.counts
    hashed = text.hashes
    full = max(len(hashed) - words + 1, 0)
    rolling = np.zeros(full, np.uint64)
    for k in range(words):
        rolling = (rolling + hashed[k: k + full]) * np.uint64(0x9FB21C651E98DF25)
    rolling = mix(rolling)
    members = np.where(counts >= words, counts - words + 1, (counts > 0).astype(np.int64))
    offsets = np.concatenate([[0], np.cumsum(members)])
    out = np.empty(offsets[-1], np.uint64)
    for t, n in enumerate(counts):
        at = text.first[t]
        if n >= words:
            part = out[offsets[t]: offsets[t + 1]]
            part[:] = rolling[at: at + n - words + 1]
            part.sort()
        elif n:
            whole = np.uint64(n)
            for h in hashed[at: at + n]:
                whole = mix(np.array([whole ^ h]))[0]
            out[offsets[t]] = whole
    fresh = np.ones(len(out), bool)
    fresh[1:] = out[1:] != out[:-1]
    fresh[offsets[:-1][members > 0]] = True
    kept = np.concatenate([[0], np.cumsum(fresh)])
    return out[fresh], kept[offsets]


def most_differences(size: int, other: int, percent: int) -> int:
    """Members in which two sets of these sizes may differ when they are still similar."""
    return (100 - percent) * (size + other) // (100 + percent)


def _poisson_cdf(mean: float, upto: int) -> float:
    if upto < 0:
        return 0.0
    return sum(math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in range(upto + 1)) if mean else 1.0


def _tail(mean: float, over: int) -> float:
    """Chance that a count of this mean is above ``over``."""
    return 1 - _poisson_cdf(mean, over) if mean < 500 else 0.5 * math.erfc((over - mean) / math.sqrt(2 * mean))


@lru_cache(maxsize=None)
def allocation(least: int, differences: int) -> tuple[int, int, int]:
    """(exact segments, wide segments, members up to which a segment is skipped) at the lowest expected cost.

    Cost counts the index keys of a set of ``least`` members. Sets whose
    selective segments don't suffice index all segments, which is right but
    unselective, so their chance weighs heavily.
    """
    need = differences + 1
    best = (math.inf, (need, 0, 0))
    for skip in (2, 1, 0):
        for extra in sorted({0, 1, 2, 3, *(math.ceil(need * x / 100) for x in range(1, 40, 2))}):
            exact = need + extra
            mean = least / exact
            weak = exact * _poisson_cdf(mean, skip)
            cost = (exact - weak) * (1 + 0.1 * (2 - skip)) + UNSELECTIVE * need * _tail(weak, extra)
            best = min(best, (cost, (exact, 0, skip)))
        for wide in range((need + 1) // 2, (need + 1) // 2 + 3) if need <= 12 else ():
            mean = least / wide
            weak = 2 * wide * _poisson_cdf(mean, skip + 1)
            cost = wide * (1 + mean) * (1 + 0.1 * (2 - skip)) + UNSELECTIVE * need * _tail(weak, 2 * wide - need)
            best = min(best, (cost, (0, wide, skip)))
    return best[1]


@lru_cache(maxsize=None)
def size_bands(percent: int) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """Lowest size of each band, and the band's allocation; sizes of similar sets are in the same or the next band."""
    lows = [1]
    while lows[-1] < 1 << 32:
        lows.append(max(lows[-1] + 1, math.ceil(lows[-1] * max(BAND_RATIO, 100 / percent))))
    plans = []
    for low, after in zip(lows, lows[1:]):
        top = after - 1
        plans.append(allocation(max(1, math.ceil(low * percent / 100)), most_differences(top, top, percent)))
    return np.array(lows[:-1]), plans


def index_keys(members: np.ndarray, offsets: np.ndarray, percent: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index keys of each set, as (key, row of the set, band).

    A set is indexed in its own band, and in the next where a similar set may be.
    ``common`` lists members, in order, that don't make a segment selective; it
    changes the number of keys that unrelated sets share, never the result.
    """
    lows, plans = size_bands(percent)
    sizes = np.diff(offsets)
    rows = np.flatnonzero(sizes)
    own = np.searchsorted(lows, sizes[rows], "right") - 1
    reach = sizes[rows] * 100 // percent
    up = reach >= lows[own + 1]
    row = np.concatenate([rows, rows[up]])
    band = np.concatenate([own, own[up] + 1])
    top = np.minimum(sizes[row] * 100 // percent, lows[band + 1] - 1)
    differences = (100 - percent) * (sizes[row] + top) // (100 + percent)
    use = differences > 0  # else only equal sets are similar, and those are one class already
    row, band, differences = row[use], band[use], differences[use]
    if not len(row):
        return np.zeros(0, np.uint64), row, band
    exact, wide, skip = np.array([plans[b] for b in band]).T
    segments = exact + wide
    lengths = sizes[row]
    entry = np.repeat(np.arange(len(row)), lengths)
    begin = np.cumsum(lengths) - lengths
    source = np.arange(len(entry)) - np.repeat(begin - offsets[row], lengths)
    value, telling = members[source], np.ones(len(entry), np.int64)
    if len(common):
        telling = (common[np.searchsorted(common, members).clip(0, len(common) - 1)] != members).astype(np.int64)[source]
    value = mix(value ^ (band.astype(np.uint64) + np.uint64(1))[entry])
    base = np.cumsum(segments) - segments
    place = base[entry] + ((value >> np.uint64(32)) * segments.astype(np.uint64)[entry] >> np.uint64(32)).astype(np.int64)
    content = np.zeros(segments.sum(), np.uint64)
    np.add.at(content, place, value)
    held = np.bincount(place, weights=telling, minlength=len(content)).astype(np.int64)
    owner = np.repeat(np.arange(len(row)), segments)
    number = (np.arange(len(content)) - base[owner]).astype(np.uint64)
    is_wide = wide[owner] > 0
    room = np.where(is_wide, np.clip(held - skip[owner], 0, 2), held > skip[owner])
    poor = np.add.reduceat(room, base) <= differences
    name = mix((number << np.uint64(8)) ^ band.astype(np.uint64)[owner])
    shown = poor[owner] | (held > skip[owner])
    keys, owners = [mix(content[shown] ^ name[shown])], [owner[shown]]
    if is_wide.any():
        less = is_wide[place] & (poor[entry] | (held[place] - telling > skip[entry]))
        keys.append(mix((content[place[less]] - value[less]) ^ name[place[less]]))
        owners.append(entry[less])
    owners = np.concatenate(owners)
    return np.concatenate(keys), row[owners], band[owners]


def _digests(members: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A digest of each set with its lowest bits clear; 0 for an empty one."""
    digests = np.zeros(len(offsets) - 1, np.uint64)
    some = np.diff(offsets) > 0
    if some.any():
        digests[some] = mix(np.add.reduceat(mix(members ^ np.uint64(0x5851F42D4C957F2D)), offsets[:-1][some]))
    return digests & ~np.uint64(BAND_BITS)


def linked(members: np.ndarray, offsets: np.ndarray, side: np.ndarray, guest: np.ndarray, weight: np.ndarray,
           percent: int) -> tuple[np.ndarray, np.ndarray]:
    """For each set: the summed weight of similar sets, and the lowest row that links reach.

    ``side`` is 0 or 1 where only sets of different sides are compared, else -1.
    Two guests, sets of a smaller size band, are compared in their own band.
    Walks an inverted index of the members, so sets that share nothing cost nothing.
    """
    count = len(offsets) - 1
    sizes = np.diff(offsets)
    owner = np.repeat(np.arange(count), sizes)
    order = np.argsort(members, kind="stable")
    ordered = members[order]
    head = np.ones(len(ordered), bool)
    head[1:] = ordered[1:] != ordered[:-1]
    at = np.flatnonzero(head)
    length = np.diff(np.append(at, len(ordered)))
    posting = np.empty(len(members), np.int64)
    posting[order] = np.cumsum(head) - 1
    holders = owner[order]
    total, roots = np.zeros(count, np.int64), Roots(count)
    for row in range(count):
        lists = posting[offsets[row]: offsets[row + 1]]
        lists = lists[length[lists] > 1]
        if not len(lists):
            continue
        spans = length[lists]
        index = np.arange(spans.sum()) + np.repeat(at[lists] - np.cumsum(spans) + spans, spans)
        common = np.bincount(holders[index], minlength=count)
        near = np.flatnonzero((100 + percent) * common >= percent * (sizes + sizes[row]))
        near = near[(near != row) & ((side[near] != side[row]) | (side[row] < 0)) & ~(guest[near] & guest[row])]
        if len(near):
            total[row] = weight[near].sum()
            for other in {roots.find(x) for x in near.tolist()}:
                roots.join(row, other)
    return total, roots.all()


def _sampled(words: int):
    """Members of each different set of a slice."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            members, offsets = shingle_sets(batch["text"], words)
            yield pa.RecordBatch.from_arrays([pa.array(signed(members))], ["member"])
    return run


def common_members(docs: DataFrame, words: int) -> np.ndarray:
    """Members that several documents of a sample share, the commonest COMMON at most, in order."""
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0).select("text").distinct()
    counted = sample.mapInArrow(_sampled(words), "member long").groupBy("member").agg(F.count("*").alias("n"))
    found = counted.where("n > 2").orderBy(F.desc("n"), "member").limit(COMMON).toPandas()["member"]
    return np.sort(found.to_numpy(np.int64).view(np.uint64))


def _index(words: int, percent: int, common):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            members, offsets = shingle_sets(batch["text"], words)
            digests = _digests(members, offsets)
            _, first = np.unique(digests, return_index=True)
            once = np.zeros(len(digests), bool)
            once[first] = True
            keys, rows, bands = index_keys(members, offsets, percent, common.value)
            mine = once[rows]  # copies within a slice have equal keys
            place = digests[rows[mine]] | bands[mine].astype(np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(signed(keys[mine])), pa.array(signed(place))], ["key", "place"])
    return run


def _measure(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lows = size_bands(percent)[0]
        for batch in slices(batches):
            members, offsets = shingle_sets(batch["text"], words)
            sizes = np.diff(offsets)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes), pa.array(np.searchsorted(lows, sizes, "right") - 1),
                 pa.array(signed(_digests(members, offsets)))], ["doc_id", "n_shingles", "band", "set_id"])
    return run


def _compare(words: int, percent: int):
    """Links among the sets of one unit."""
    def solve(rows: pa.Table) -> pa.RecordBatch:
        members, offsets = shingle_sets(rows["text"].combine_chunks(), words)
        ids = rows["doc_id"].to_numpy()
        total, root = linked(members, offsets, rows["side"].to_numpy(),
                             rows["guest"].to_numpy(zero_copy_only=False), rows["copies"].to_numpy(), percent)
        least = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(least, root, ids)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids), pa.array(least[root]), pa.array(total)], ["doc_id", "peer", "n_links"])
    return by_unit(solve)


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, repeats_once: bool = False) -> DataFrame:
    """Groups of documents whose sets of ``words``-grams have a Jaccard similarity of ``percent`` % or more.

    ``docs`` needs doc_id and text; other columns are ignored. Returns one row
    per document: doc_id, n_shingles, n_links (other documents similar to it)
    and component_id (the smallest doc_id that links reach, itself included).
    Null and empty texts have no shingles and no links. Rows with equal text
    are linked to each other. Rows without a doc_id are left out; if rows
    share a doc_id, they are one node whose links join. ``repeats_once``
    compares rows that repeat both doc_id and text once, which pays where one
    row occurs very often; n_links then counts fewer links of such rows.
    """
    spark = configure(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    sets = materialize(docs.mapInArrow(_measure(words, percent), "doc_id long, n_shingles long, band long, set_id long"), "sets")
    classes = sets.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("head"), F.count("*").alias("copies"), F.first("n_shingles").alias("n_shingles"),
        F.first("band").alias("band"))

    # A place is a set in a size band; keys of different bands never meet.
    common = spark.sparkContext.broadcast(common_members(docs, words))
    keys = docs.select("text").mapInArrow(_index(words, percent, common), "key long, place long")
    shared = (keys.withColumn("low", F.min("place").over(Window.partitionBy("key"))).where("place <> low")
              .select("place", "low").distinct())
    groups = components(shared, "place", "low")
    places = groups.unionByName(groups.select(F.col("component").alias("node"), "component").distinct()).select(
        "component", F.col("node").bitwiseAND(~BAND_BITS).alias("set_id"), F.col("node").bitwiseAND(BAND_BITS).alias("in_band"))

    # Groups are cut into blocks of a bounded number of members; every pair of blocks is a unit.
    candidates = materialize(
        classes.join(places, "set_id").withColumn("guest", F.col("band") != F.col("in_band")), "candidates")
    blocks = candidates.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_MEMBERS).cast("int").alias("blocks"))
    placed = candidates.join(blocks, "component").withColumn(
        "block", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BUCKETS)).cast("int")
    likely = candidates.select(F.col("head").alias("doc_id")).select(bucket.alias("bucket")).distinct()
    texts = (docs.withColumn("bucket", bucket).join(F.broadcast(likely), "bucket", "left_semi")
             .drop("bucket").join(placed.withColumnRenamed("head", "doc_id"), "doc_id"))
    # A doc_id that occurs twice brings the texts of both rows; each is compared as its own set.
    if repeats_once:
        texts = texts.select("doc_id", "text", "copies", "guest", "component", "block", "blocks").distinct()
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    units = texts.withColumn("other", other).select(
        "doc_id", "text", "copies", "guest",
        F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other")).alias("unit"),
        F.when(F.col("block") == F.col("other"), -1).when(F.col("block") < F.col("other"), 0)
        .otherwise(1).alias("side"))
    found = materialize(
        units.repartition("unit").sortWithinPartitions("unit")
        .mapInArrow(_compare(words, percent), "doc_id long, peer long, n_links long"), "found")

    joined = components(found, "doc_id", "peer").withColumnRenamed("node", "head")
    links = found.groupBy(F.col("doc_id").alias("head")).agg(F.sum("n_links").alias("n_links"))
    classes = classes.drop("n_shingles", "band").join(links, "head", "left").join(joined, "head", "left")
    return sets.join(classes, "set_id", "left").select(
        "doc_id", "n_shingles",
        (F.coalesce("n_links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        F.coalesce("component", "head", "doc_id").alias("component_id"))
