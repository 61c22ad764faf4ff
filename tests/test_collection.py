
import pytest

from creatorlens.operators import quality
from creatorlens.plans import collection
from tests.helpers import assert_matches_sql, assert_rows_equal, duck


@pytest.mark.parametrize("query,sql", [
    (collection.collection_freshness, collection.COLLECTION_FRESHNESS_SQL),
    (collection.collection_run_rollup, collection.COLLECTION_RUN_ROLLUP_SQL),
], ids=["freshness", "run_rollup"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_collection_queries_match_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_matches_sql(query(spark, base), base, sql)


@pytest.mark.parametrize("which", ["sf001", "odd", "sf0001"])
def test_seed_plan_keeps_to_its_bounds(spark, request, which):
    base = request.getfixturevalue(which)
    got = [tuple(r) for r in collection.seed_plan_quota(spark, base).collect()]
    stored = dict(duck(base).execute("SELECT source_hashtag, count(*) FROM post_sources GROUP BY 1").fetchall())
    assert {tag: links for tag, _, _, links in got} == stored
    assert all(25 <= size <= 200 for _, size, _, _ in got)
    assert sum(size for _, size, _, _ in got) <= 100 * len(got)


def test_request_sizes_follow_the_last_run(spark):
    from creatorlens.operators.collection import adaptive_quota

    # Made-up runs: full, far too few, slightly too few, at the largest size, and none; an older run does not count.
    runs = spark.createDataFrame(
        [("full", 100, 100, 2), ("full", 25, 0, 1), ("few", 100, 40, 2), ("near", 100, 80, 2), ("most", 200, 230, 2)],
        "hashtag string, k_requested int, items_collected int, day int").selectExpr(
        "hashtag", "k_requested", "items_collected", "date_add(date'2025-01-01', day) run_date",
        "timestamp'2025-01-09' logged_at", "'ig_collect_daily' dag_id")
    links = spark.createDataFrame([("full", 3), ("few", 2)], "hashtag string, stored_links long")
    seeds = runs.select("hashtag").distinct().union(spark.createDataFrame([("new",)], "hashtag string"))
    got = {r.hashtag: tuple(r)[1:] for r in adaptive_quota(seeds, runs, links).collect()}
    assert got == {"full": (125, "scale_up", 3), "few": (75, "scale_down", 2), "near": (100, "hold", 0),
                   "most": (200, "scale_up", 0), "new": (50, "initial_default", 0)}


def test_budget_trim_cuts_scale_down_first(spark):
    from creatorlens.operators.collection import trim_to_budget

    # Made-up plan: 3 seeds, budget 300, total 400 -> four cuts.
    plan = spark.createDataFrame(
        [("a", 200, "scale_up", 5), ("b", 100, "scale_down", 1), ("c", 100, "hold", 9)],
        "hashtag string, next_k int, strategy string, stored_links long")
    out = {r.hashtag: (r.next_k, r.strategy) for r in trim_to_budget(plan).collect()}
    assert out["b"] == (25, "scale_down_budget_scaled_budget_scaled_budget_scaled")
    assert out["a"] == (175, "scale_up_budget_scaled")
    assert out["c"] == (100, "hold")


def brute_force_quality(con):
    rows = []
    for table, cols in quality.NOT_NULL.items():
        for c in cols:
            n = con.execute(f"SELECT count(*) FROM {table} WHERE {c} IS NULL").fetchone()[0]
            rows.append((table, "not_null", c, n))
        names = [r[0] for r in con.execute(f"DESCRIBE {table}").fetchall()]
        for c, values in quality.ACCEPTED.items():
            if c in names:
                lst = ", ".join(f"'{v}'" for v in values)
                n = con.execute(f"SELECT count(*) FROM {table} WHERE {c} IS NOT NULL AND {c} NOT IN ({lst})").fetchone()[0]
                rows.append((table, "accepted_values", c, n))
    for table, keys in quality.UNIQUE.items():
        for key in keys:
            k = ", ".join(key)
            cond = " AND ".join(f"{c} IS NOT NULL" for c in key)
            n = con.execute(f"SELECT coalesce(sum(n), 0) FROM (SELECT count(*) n FROM {table} WHERE {cond} "
                            f"GROUP BY {k} HAVING count(*) > 1)").fetchone()[0]
            rows.append((table, "unique", k, int(n)))
    for child, col, parent, key in quality.REFERENCES:
        n = con.execute(f"SELECT count(*) FROM {child} c WHERE c.{col} IS NOT NULL AND NOT EXISTS "
                        f"(SELECT 1 FROM {parent} p WHERE p.{key} = c.{col})").fetchone()[0]
        rows.append((child, "references", col, n))
    return [(t, r, c, n, "pass" if n == 0 else "fail") for t, r, c, n in rows]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quality_report_counts(spark, request, which):
    base = request.getfixturevalue(which)
    got = collection.data_quality_report(spark, base).collect()
    assert_rows_equal([tuple(r) for r in got], brute_force_quality(duck(base)))
