"""Near-duplicate embeddings by iterative quantization and multi-index Hamming tables.

Iterative quantization learns rotations after which the signs of a vector's
coordinates are balanced binary codes that keep neighbours close. Each code is
cut into substrings, one per table; near-duplicates agree on at least one
substring with high probability. Vectors in one bucket are reranked by the
cosine of the original vectors in double precision, so no false link is made.

Equal vectors are one class from the start. Large buckets are cut into blocks,
and each pair of blocks is a unit of work of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creatorlens.llm.components import components
from creatorlens.llm.units import Roots, by_unit
from creatorlens.session import configure, materialize

#: Vectors that the rotations are learned from, at most.
SAMPLE = 20_000
#: Substrings of a code, each looked up in its own table, and bits of each.
TABLES, BITS = 10, 12
#: Vectors in a block of a bucket.
BLOCK = 1_000


def learn_rotations(sample: np.ndarray, bits: int, rounds: int = 30, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Mean of the sample and a projection to ``bits`` balanced signs.

    Each rotation gives as many bits as the sample has dimensions; more bits
    come from further rotations with other starts.
    """
    rng = np.random.default_rng(seed)
    mean = sample.mean(axis=0)
    centred = sample - mean
    _, _, axes = np.linalg.svd(centred, full_matrices=False)
    reduced = centred @ axes.T
    parts: list[np.ndarray] = []
    while sum(p.shape[1] for p in parts) < bits:
        rotation, _ = np.linalg.qr(rng.normal(size=(len(axes), len(axes))))
        for _ in range(rounds):
            codes = np.where(reduced @ rotation >= 0, 1.0, -1.0)
            left, _, right = np.linalg.svd(codes.T @ reduced)
            rotation = (left @ right).T
        parts.append(axes.T @ rotation)
    return mean, np.concatenate(parts, axis=1)[:, :bits]


def substrings(vectors: np.ndarray, mean: np.ndarray, projection: np.ndarray, tables: int) -> np.ndarray:
    """The code of each vector as one integer per table."""
    signs = ((vectors - mean) @ projection >= 0).reshape(len(vectors), tables, -1)
    return signs @ (1 << np.arange(signs.shape[2]))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Unit vectors in double precision from a list column."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    vectors = flat.reshape(len(column), -1)
    return vectors / np.linalg.norm(vectors / np.abs(vectors).max(axis=1, keepdims=True), axis=1, keepdims=True) \
        / np.abs(vectors).max(axis=1, keepdims=True)


def _rerank(least: float):
    def solve(rows: pa.Table) -> pa.RecordBatch:
        vectors = _matrix(rows["embedding"])
        codes = np.stack(rows["codes"].combine_chunks().to_numpy(zero_copy_only=False))
        table, side = rows["table"][0].as_py(), rows["side"].to_numpy()
        near = vectors @ vectors.T >= least
        near &= (side[:, None] != side[None, :]) | (side[:, None] < 0)
        a, b = np.nonzero(np.triu(near, 1))
        # A pair that also meets in an earlier table is counted there.
        first = ~(codes[a, :table] == codes[b, :table]).any(axis=1)
        copies, ids = rows["copies"].to_numpy(), rows["vec_id"].to_numpy()
        total, roots = np.zeros(len(ids), np.int64), Roots(len(ids))
        np.add.at(total, a[first], copies[b[first]])
        np.add.at(total, b[first], copies[a[first]])
        for x, y in zip(a[first].tolist(), b[first].tolist()):
            roots.join(x, y)
        root = roots.all()
        lowest = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(lowest, root, ids)
        some = total > 0
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[some]), pa.array(lowest[root][some]), pa.array(total[some])], ["vec_id", "peer", "n_links"])
    return by_unit(solve)


def near_duplicates(vectors: DataFrame, cosine: float = 0.98, tables: int = TABLES, bits: int = BITS) -> DataFrame:
    """Groups of vectors (vec_id, embedding, label) whose cosine is at least ``cosine`` within one label.

    Returns one row per vector: vec_id, n_links (other vectors linked to it),
    component_id (the smallest vec_id that links reach, itself included) and
    kept (it is that vector). Null labels, and vectors that are null, empty,
    zero or hold null or non-finite numbers, link with nothing. Vectors of
    different lengths are never compared. Other columns are ignored.
    """
    spark = configure(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("int").alias("label"),
                          F.col("embedding").cast("array<double>").alias("embedding"))
    usable = F.col("label").isNotNull() & F.coalesce(
        F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        & F.exists("embedding", lambda x: x != 0), F.lit(False))
    classes = materialize(rows.where(usable).groupBy("label", "embedding").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "classes")

    models = {}
    for size in [r[0] for r in classes.select(F.size("embedding")).distinct().collect()]:
        sample = classes.where(F.size("embedding") == size).orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("embedding")
        models[size] = learn_rotations(_matrix(sample.toArrow()["embedding"]), tables * bits)
    learned = spark.sparkContext.broadcast(models)

    def encode(batches):
        for batch in batches:
            sizes = batch["embedding"].value_lengths().to_numpy()
            codes = np.zeros((len(sizes), tables), np.int64)
            for size in np.unique(sizes):
                mine = np.flatnonzero(sizes == size)
                codes[mine] = substrings(_matrix(batch["embedding"].take(pa.array(mine))), *learned.value[size], tables)
            yield batch.append_column("codes", pa.array(list(codes), pa.list_(pa.int64())))

    coded = classes.mapInArrow(encode, "label int, embedding array<double>, vec_id long, copies long, codes array<long>")
    entries = coded.select("*", F.posexplode("codes").alias("table", "code")).withColumn(
        "bucket", F.xxhash64("label", "table", "code", F.size("embedding")))
    blocks = F.ceil(F.count("*").over(Window.partitionBy("bucket")) / BLOCK).cast("int")
    crowded = entries.withColumn("held", F.count("*").over(Window.partitionBy("bucket"))).withColumn(
        "blocks", blocks).where("held > 1")
    block = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    units = crowded.withColumn("block", block).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "vec_id", "embedding", "copies", "codes", "table",
        F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")).alias("unit"),
        F.when(F.col("block") == F.col("other"), -1).when(F.col("block") < F.col("other"), 0).otherwise(1).alias("side"))
    found = materialize(units.repartition("unit").sortWithinPartitions("unit").mapInArrow(
        _rerank(cosine), "vec_id long, peer long, n_links long"), "links")

    joined = components(found, "vec_id", "peer").withColumnRenamed("node", "head")
    links = found.groupBy(F.col("vec_id").alias("head")).agg(F.sum("n_links").alias("n_links"))
    heads = (classes.withColumnRenamed("vec_id", "head").join(links, "head", "left").join(joined, "head", "left"))
    component = F.coalesce("component", "head", "vec_id")
    return rows.withColumn("usable", usable).join(
        heads.withColumn("usable", F.lit(True)), ["label", "embedding", "usable"], "left").select(
        "vec_id", (F.coalesce("n_links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
