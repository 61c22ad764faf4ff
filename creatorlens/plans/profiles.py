"""Raw post, source and payload profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creatorlens.operators import profiling
from creatorlens.sources.tables import Tables


def profile_overview(spark: SparkSession, base: str) -> DataFrame:
    return profiling.profile_overview(Tables(spark, base).ig_posts)


def profile_percentiles(spark: SparkSession, base: str) -> DataFrame:
    return profiling.profile_percentiles(Tables(spark, base).ig_posts)


def profile_engagement(spark: SparkSession, base: str) -> DataFrame:
    return profiling.profile_engagement(Tables(spark, base).ig_posts)


def approx_engagement_percentiles(spark: SparkSession, base: str) -> DataFrame:
    return profiling.approx_engagement_percentiles(Tables(spark, base).ig_posts)


def post_type_mix(spark: SparkSession, base: str) -> DataFrame:
    return profiling.post_type_mix(Tables(spark, base).ig_posts)


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    return profiling.source_mix(Tables(spark, base).post_sources)


def payload_field_availability(spark: SparkSession, base: str) -> DataFrame:
    return profiling.field_availability(Tables(spark, base).ig_posts)


def payload_key_census(spark: SparkSession, base: str) -> DataFrame:
    return profiling.payload_key_census(Tables(spark, base).ig_posts)


def raw_quality(spark: SparkSession, base: str) -> DataFrame:
    return profiling.raw_quality(Tables(spark, base).ig_posts)


def caption_patterns(spark: SparkSession, base: str) -> DataFrame:
    return profiling.caption_patterns(Tables(spark, base).ig_posts)


def raw_quality_by_source(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return profiling.raw_quality_by_source(t.ig_posts, t.post_sources)


def repeat_authors(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return profiling.repeat_authors(t.ig_posts, t.post_sources)


def daily_post_volume(spark: SparkSession, base: str, as_of: str = "2025-12-26", days: int = 7) -> DataFrame:
    return profiling.daily_volume(Tables(spark, base).ig_posts, as_of, days)


PROFILE_OVERVIEW_SQL = """
SELECT count(*)::BIGINT AS raw_posts, count(likes_count)::BIGINT AS likes_present,
       count(*) FILTER (WHERE likes_count = -1)::BIGINT AS likes_hidden,
       count(comments_count)::BIGINT AS comments_present,
       min(posted_at) AS min_posted_at, max(posted_at) AS max_posted_at
FROM ig_posts
"""

PROFILE_PERCENTILES_SQL = """
WITH q AS (
    SELECT quantile_disc(nullif(likes_count, -1), [0.25, 0.5, 0.75, 0.9, 0.99]) AS likes,
           quantile_disc(comments_count, [0.25, 0.5, 0.75, 0.9, 0.99]) AS comments
    FROM ig_posts
)
SELECT ([0.25, 0.5, 0.75, 0.9, 0.99])[i]::DOUBLE AS p, likes[i]::INT AS likes_percentile,
       comments[i]::INT AS comments_percentile
FROM q, range(1, 6) t(i)
"""

PROFILE_ENGAGEMENT_SQL = """
WITH base AS (
    SELECT greatest(coalesce(nullif(likes_count, -1), 0), 0)::BIGINT + coalesce(comments_count, 0) AS e
    FROM ig_posts
)
SELECT quantile_disc(e, 0.25)::BIGINT AS p25, quantile_disc(e, 0.5)::BIGINT AS p50,
       quantile_disc(e, 0.75)::BIGINT AS p75, quantile_disc(e, 0.9)::BIGINT AS p90,
       quantile_disc(e, 0.99)::BIGINT AS p99, min(e)::BIGINT AS min_engagement_count,
       max(e)::BIGINT AS max_engagement_count,
       round(sum(e)::DECIMAL(38,0) / count(e), 2)::DECIMAL(10,2) AS avg_engagement_count
FROM base
"""

POST_TYPE_MIX_SQL = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, post_type ASC NULLS LAST, product_type ASC NULLS LAST))::INT
           AS rank,
       post_type, product_type, count(*)::BIGINT AS posts
FROM ig_posts GROUP BY post_type, product_type
"""

SOURCE_MIX_SQL = """
SELECT source_hashtag, count(*)::BIGINT AS source_rows, count(DISTINCT post_id)::BIGINT AS distinct_posts
FROM post_sources GROUP BY source_hashtag
"""

RAW_QUALITY_SQL = """
SELECT count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE caption IS NULL OR trim(caption, ' ') = '')::BIGINT AS empty_captions,
       count(*) FILTER (WHERE likes_count = -1)::BIGINT AS hidden_likes,
       count(*) FILTER (WHERE posted_at IS NULL)::BIGINT AS missing_posted_at,
       count(DISTINCT owner_username)::BIGINT AS distinct_owners
FROM ig_posts
"""

CAPTION_PATTERNS_SQL = """
SELECT count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE regexp_matches(caption, '(광고|협찬|제품제공|제품지원|AD|sponsored)', 'i'))::BIGINT
           AS ad_keyword_posts,
       count(*) FILTER (WHERE contains(caption, '#'))::BIGINT AS hashtag_posts,
       count(*) FILTER (WHERE contains(caption, '@'))::BIGINT AS mention_posts
FROM ig_posts
"""

RAW_QUALITY_BY_SOURCE_SQL = """
SELECT s.source_hashtag, count(*)::BIGINT AS links,
       count(*) FILTER (WHERE p.caption IS NULL OR trim(p.caption, ' ') = '')::BIGINT AS empty_captions,
       count(*) FILTER (WHERE p.likes_count = -1)::BIGINT AS hidden_likes,
       count(*) FILTER (WHERE regexp_matches(p.caption, '(광고|협찬|제품제공|제품지원|AD|sponsored)', 'i'))::BIGINT
           AS ad_keyword_posts,
       count(DISTINCT p.owner_username)::BIGINT AS distinct_owners
FROM post_sources s JOIN ig_posts p ON p.id = s.post_id
GROUP BY s.source_hashtag
"""

REPEAT_AUTHORS_SQL = """
SELECT p.owner_username, count(*)::BIGINT AS links, list_sort(list(DISTINCT s.source_hashtag)) AS hashtags
FROM post_sources s JOIN ig_posts p ON p.id = s.post_id
WHERE p.owner_username IS NOT NULL
GROUP BY p.owner_username HAVING count(*) > 1
"""

DAILY_POST_VOLUME_SQL = """
SELECT CAST(collected_at AS DATE) AS collected_date, count(*)::BIGINT AS posts
FROM ig_posts
WHERE CAST(collected_at AS DATE) BETWEEN DATE '2025-12-26' - 6 AND DATE '2025-12-26'
GROUP BY 1
"""

PAYLOAD_KEY_CENSUS_SQL = """
SELECT key, count(*)::BIGINT AS rows_with_key
FROM (SELECT unnest(json_keys(raw_payload)) AS key FROM ig_posts WHERE json_type(raw_payload) = 'OBJECT')
GROUP BY key
"""

PAYLOAD_FIELD_AVAILABILITY_SQL = """
SELECT count(*) FILTER (WHERE list_contains(json_keys(raw_payload), 'videoViewCount'))::BIGINT
           AS video_view_count_rows,
       count(*) FILTER (WHERE list_contains(json_keys(raw_payload), 'viewCount'))::BIGINT AS view_count_rows,
       count(*) FILTER (WHERE list_contains(json_keys(raw_payload), 'viewsCount'))::BIGINT AS views_count_rows,
       count(*) FILTER (WHERE list_contains(json_keys(raw_payload), 'impressions'))::BIGINT AS impressions_rows,
       count(*) FILTER (WHERE list_contains(json_keys(raw_payload), 'paidPartnership'))::BIGINT
           AS paid_partnership_key_rows,
       count(*) FILTER (WHERE coalesce(TRY_CAST(raw_payload ->> 'paidPartnership' AS BOOLEAN), false))::BIGINT
           AS paid_partnership_true_rows
FROM ig_posts
"""
