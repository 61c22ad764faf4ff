"""Collection monitoring and the data-quality report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creatorlens.operators import collection, quality
from creatorlens.sources.tables import Tables


def collection_freshness(spark: SparkSession, base: str, as_of: str = "2025-12-26",
                         min_ratio: float = 0.3) -> DataFrame:
    return collection.freshness(Tables(spark, base).ig_posts, as_of, min_ratio)


def seed_plan_quota(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return collection.seed_plan(t.post_sources, t.collect_runs)


def collection_run_rollup(spark: SparkSession, base: str) -> DataFrame:
    return collection.run_rollup(Tables(spark, base).collect_runs)


def data_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Failure count and status per declared rule over the loaded tables."""
    return quality.quality_report(Tables(spark, base))


# DuckDB statements that state what the collection queries return, used as tests.
COLLECTION_FRESHNESS_SQL = """
WITH c AS (
    SELECT count(*) FILTER (WHERE CAST(collected_at AS DATE) = DATE '2025-12-26')::BIGINT AS today_count,
           count(*) FILTER (WHERE CAST(collected_at AS DATE) BETWEEN DATE '2025-12-20' AND DATE '2025-12-26')::BIGINT
               AS week_count
    FROM ig_posts
)
SELECT DATE '2025-12-26' AS as_of, today_count, week_count, week_count / 7.0 AS avg_daily,
       CASE WHEN today_count = 0 THEN 'fail' WHEN today_count < 0.3 * (week_count / 7.0) THEN 'warn' ELSE 'ok' END
           AS status
FROM c
"""

COLLECTION_RUN_ROLLUP_SQL = """
WITH lines AS (SELECT DISTINCT * FROM collect_runs)
SELECT run_id, max(dag_id) AS dag_id, count(DISTINCT hashtag)::BIGINT AS seeds,
       sum(k_requested)::BIGINT AS requested, sum(items_collected)::BIGINT AS collected,
       sum(inserted)::BIGINT AS inserted, sum(updated)::BIGINT AS updated,
       sum(source_links_inserted)::BIGINT AS linked,
       list_sort(list(DISTINCT run_date)) AS run_dates,
       coalesce(list_sort(list(DISTINCT backfill_reason) FILTER (WHERE backfill_reason IS NOT NULL)), [])
           AS reasons
FROM lines GROUP BY run_id
"""
