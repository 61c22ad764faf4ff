"""Reusable Column expressions.

Everything here stays inside Catalyst (no Python UDFs), so expressions fuse
into whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creatorlens.session import materialize

Col = Column | str


def col(c: Col) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true; null counts as not."""
    return F.count(F.when(cond, F.lit(1)))


def ratio_rounded(num: Col, den: Col, places: int = 4) -> Column:
    """``num / den`` of whole numbers from 0 on, rounded half up once, in integer arithmetic.

    Returns null when the denominator is zero or null.
    """
    n, d = col(num).cast("decimal(30,0)"), col(den).cast("decimal(30,0)")
    twice = F.when(d > 0, d * 2)
    return (F.call_function("div", n * (2 * 10 ** places) + d, twice) / F.lit(float(10 ** places))).cast("double")


def round_exact(value: Col, places: int) -> Column:
    """Round a double half away from zero at its decimal representation."""
    return F.round(col(value).cast("decimal(38,18)"), places).cast("double")


def nearest_decimal(value: Col, places: int) -> Column:
    """The decimal text nearest to a double's exact binary value, ties to even.

    ``round`` works on the shortest decimal that reads back as the double,
    which may lie on a tie where the double itself does not. Values closer to
    zero than one unit of the last place may come out as zero.
    """
    return F.call_function("format_number", col(value), F.lit("0." + "0" * places))


def safe_div(num: Col, den: Col) -> Column:
    """Double division that yields null for a zero or null divisor."""
    d = col(den).cast("double")
    return F.try_divide(col(num).cast("double"), F.when(d != 0, d))


def nonblank(c: Col) -> Column:
    """The value when it is a non-empty string, else null."""
    c = col(c)
    return F.when(c.isNotNull() & (c != F.lit("")), c)


def discrete_percentile(value: str, p: float) -> Column:
    """First value in ascending order whose cumulative share reaches ``p``."""
    return F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY `{value}`)")


def _cumulative_counts(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Distinct (keys, value) rows with ``_c`` rows, ``_lo``/``_hi`` counts below and through them, ``_n`` per key.

    Rows are first reduced to (key, value, count) so repeated values travel
    once. The distinct values are then range-partitioned in (key, value)
    order, so one key with many values spreads over many tasks; each task
    runs its share of a key's cumulative count, and the counts of the key in
    earlier partitions (a table bounded by partitions times keys) shift it to
    the key's cumulative count. Null values are ignored.
    """
    def window(*cols):
        return Window.partitionBy(*cols) if cols else Window.partitionBy(F.lit(0))

    vals = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    sorted_df = _range_sorted(vals, [*[F.col(k).asc() for k in keys], F.col(value).asc()])
    local = sorted_df.withColumn("_run", F.sum("_c").over(
        window("_pid", *keys).orderBy("_local").rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    shares = sorted_df.groupBy(*keys, "_pid").agg(F.sum("_c").alias("_share"))
    offsets = (shares
               .withColumn("_before", F.coalesce(F.sum("_share").over(
                   window(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .withColumn("_n", F.sum("_share").over(window(*keys)))
               .select(*keys, "_pid", "_before", "_n"))
    return (local.join(offsets, [*keys, "_pid"])
            .withColumn("_hi", F.col("_before") + F.col("_run"))
            .withColumn("_lo", F.col("_hi") - F.col("_c")))


def index_percentiles(df: DataFrame, keys: list[str], value: str, ps: dict[str, float]) -> DataFrame:
    """Sorted value at zero-based index ``round((n - 1) * p)``, halves to even.

    Exact and distributed (see ``_cumulative_counts``). Returns one row per
    key that has values. Values are returned unrounded, so callers can apply
    the rounding rule their report states.
    """
    ranked = _cumulative_counts(df, keys, value)
    outs = []
    for name, p in ps.items():
        idx = F.bround((F.col("_n") - 1).cast("double") * F.lit(p), 0)
        hit = (idx >= F.col("_lo")) & (idx < F.col("_hi"))
        outs.append(F.max(F.when(hit, F.col(value))).cast("double").alias(name))
    return ranked.groupBy(*keys).agg(*outs)


def discrete_percentiles(df: DataFrame, keys: list[str], value: str, ps: dict[str, float],
                         extra: Iterable[Column] = ()) -> DataFrame:
    """SQL ``percentile_disc``: the first value in order whose cumulative share reaches ``p``.

    Exact and distributed (see ``_cumulative_counts``), so no task holds
    every distinct value. ``extra`` aggregates are evaluated in the same pass
    over the distinct rows, which carry ``value`` and its row count ``_c``.
    Without keys the result is one row, with nulls when there are no values.
    """
    ranked = _cumulative_counts(df, keys, value)
    outs = []
    for name, p in ps.items():
        target = F.col("_n").cast("double") * F.lit(float(p))
        hit = (F.col("_hi") >= target) & ((F.col("_lo") < target) | (F.col("_lo") == 0))
        outs.append(F.max(F.when(hit, F.col(value))).alias(name))
    return ranked.groupBy(*keys).agg(*outs, *extra)


def add_rank(df: DataFrame, order: Iterable[Column], limit: int | None = None,
             name: str = "rank") -> DataFrame:
    """Order rows, optionally keep the first ``limit``, and number them from 1.

    With a limit Spark plans a top-k (``TakeOrderedAndProject``) and only
    ``limit`` rows reach the numbering step. Without a limit the rows are
    globally sorted by range partitioning, numbered inside each partition, and
    shifted by the sizes of the partitions before them, so no single task
    holds the whole result.
    """
    order = list(order)
    if limit is not None:
        top = df.orderBy(*order).limit(limit)
        return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return global_rank(df, order, name)


def _range_sorted(df: DataFrame, order: list[Column]) -> DataFrame:
    """``df`` sorted by ``order`` with its partition id ``_pid`` and 1-based position ``_local`` in it.

    The sort range-partitions the rows, so each partition holds one key
    range; the id's low 33 bits count rows within the partition in order.
    The numbered rows are written once, so callers that read them twice (rows
    and partition sizes) see the same partitions.
    """
    return materialize(df.orderBy(*order).withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), 33) + 1), "ranked")


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Number rows 1..n in ``order`` without moving them into one task.

    Each range partition of the sort numbers its own rows, and a table of
    partition sizes (one row per partition, so its size is bounded by the
    partition count) gives every partition its offset.
    """
    sorted_df = _range_sorted(df, order)
    sizes = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    out = sorted_df.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid")
    return (out.withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
            .drop("_pid", "_local", "_offset"))
