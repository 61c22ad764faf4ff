"""Column helpers: distributed ranks and exact index percentiles against plain Python."""

import random

import pytest

from creatorlens.functions.columns import global_rank, index_percentiles


def python_index_percentile(values, p):
    values = sorted(values)
    return values[round((len(values) - 1) * p)]


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_index_percentiles_with_a_hot_key(spark, partitions):
    rng = random.Random(7)
    # Made-up latencies: one key holds most rows, with repeats; one key has a single row; nulls are skipped.
    rows = [("hot", rng.randint(0, 400) / 7) for _ in range(3000)]
    rows += [("cold", float(v)) for v in (5.0, 1.0, 3.0, 3.0)]
    rows += [("single", 2.5), ("single", None), ("nulls_only", None)]
    rng.shuffle(rows)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        df = spark.createDataFrame(rows, "k string, v double").repartition(5)
        got = {r.k: (r.p50, r.p95) for r in index_percentiles(df, ["k"], "v", {"p50": 0.5, "p95": 0.95}).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    expected = {}
    for key in ("hot", "cold", "single"):
        vals = [v for k, v in rows if k == key and v is not None]
        expected[key] = (python_index_percentile(vals, 0.5), python_index_percentile(vals, 0.95))
    assert got == expected


def test_global_rank_numbers_every_row_once(spark):
    rows = [(i % 13, f"id{i:05d}") for i in range(2000)]
    df = spark.createDataFrame(rows, "g int, id string").repartition(6)
    ranked = global_rank(df, [df.g.asc(), df.id.asc()], "r").collect()
    expected = {id_: n + 1 for n, (_, id_) in enumerate(sorted(rows))}
    assert {r.id: r.r for r in ranked} == expected


def test_discrete_percentiles_match_spark_percentile_disc(spark):
    from creatorlens.functions.columns import discrete_percentile, discrete_percentiles

    ps = {"p00": 0.0, "p07": 0.07, "p25": 0.25, "p29": 0.29, "p50": 0.5, "p57": 0.57, "p90": 0.9, "p99": 0.99,
          "p100": 1.0}
    rng = random.Random(11)
    # Made-up groups of many sizes, with repeats and nulls.
    rows = []
    for size in list(range(1, 40)) + [99, 100, 101, 257]:
        rows += [(size, rng.randint(0, size // 3 + 1)) for _ in range(size)] + [(size, None)]
    df = spark.createDataFrame(rows, "g int, v int").repartition(4)
    got = {r.g: tuple(r[n] for n in ps) for r in discrete_percentiles(df, ["g"], "v", ps).collect()}
    expected = {r.g: tuple(r[n] for n in ps) for r in df.groupBy("g").agg(
        *[discrete_percentile("v", p).cast("int").alias(n) for n, p in ps.items()]).collect()}
    assert got == expected


def test_ratios_round_once(spark):
    from decimal import ROUND_HALF_UP, Decimal, getcontext

    from creatorlens.functions.columns import ratio_rounded

    getcontext().prec = 60
    pairs = spark.range(401).selectExpr("id n").crossJoin(spark.range(401).selectExpr("id d"))
    for r in pairs.select("n", "d", ratio_rounded("n", "d").alias("x")).collect():
        want = float((Decimal(r.n) / r.d).quantize(Decimal("0.0001"), ROUND_HALF_UP)) if r.d else None
        assert r.x == want, (r.n, r.d)


def test_global_rank_of_a_large_table_has_no_gaps(spark):
    from pyspark.sql import functions as F

    from creatorlens.functions.columns import global_rank

    rows = spark.range(0, 400_000, 1, 16).select(F.xxhash64("id").alias("k"), F.repeat(F.lit("x"), 60).alias("text"))
    got = global_rank(rows, [F.col("k")]).agg(F.min("rank"), F.max("rank"), F.count_distinct("rank")).first()
    assert tuple(got) == (1, 400_000, 400_000)


def test_decimals_are_nearest_to_the_exact_binary_value(spark):
    import random
    from decimal import ROUND_HALF_EVEN, Decimal

    from creatorlens.functions.columns import nearest_decimal

    rng = random.Random(2)
    values = [0.03 * 3 * 1.3 * 0.45, 0.03125, 0.09375, 2.00005, 1234567.00015, 0.0, -0.03125, *(k / 10_000 + 0.00005 for k in range(1, 3000)),
              *(0.0001 + rng.random() * 20 for _ in range(1000))]
    for r in spark.createDataFrame([(v,) for v in values], "v double").select(
            "v", nearest_decimal("v", 4).cast("decimal(18,4)").alias("d")).collect():
        assert r.d == Decimal(r.v).quantize(Decimal("0.0001"), ROUND_HALF_EVEN), r.v
