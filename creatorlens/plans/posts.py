"""Post mart: staged posts, hashtag quality, creator activity and creator questions.

Each query function takes ``(spark, base)`` where ``base`` is the folder that
holds the stored tables, and returns a lazy DataFrame. ``run_post_mart``
materializes the mart tables and publishes the creator view.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlens.operators import insights, marts, staging
from creatorlens.plans.publish import materialize
from creatorlens.session import shared_scratch
from creatorlens.sources.tables import Tables


def staged_posts(spark: SparkSession, base: str, extra: list[str] | None = None) -> DataFrame:
    t = Tables(spark, base)
    return staging.stage_posts(t.ig_posts, t.post_sources, extra=extra)


def creator_view_frame(spark: SparkSession, base: str) -> DataFrame:
    return marts.creator_view(marts.creator_summary(marts.creator_activity(staged_posts(spark, base))))


def stage_posts(spark: SparkSession, base: str) -> DataFrame:
    """One row per post with caption, likes, media, sponsor flags and hashtags."""
    return staged_posts(spark, base)


def sponsored_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Posts flagged as sponsored candidates with engagement, signal and keyword group."""
    return staging.sponsored_candidates(staged_posts(spark, base, extra=["caption"]))


def hashtag_quality(spark: SparkSession, base: str) -> DataFrame:
    """Per source hashtag: counts, rates and usefulness for sponsored analysis."""
    return marts.hashtag_quality(staged_posts(spark, base))


def creator_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per creator: counts, mean engagement, rates, signal and review flag."""
    return marts.creator_summary(marts.creator_activity(staged_posts(spark, base)))


def creator_view(spark: SparkSession, base: str) -> DataFrame:
    """Business-facing creator view."""
    return creator_view_frame(spark, base)


def creators_to_review(spark: SparkSession, base: str) -> DataFrame:
    return insights.creators_to_review(creator_view_frame(spark, base))


def creators_with_sponsored(spark: SparkSession, base: str) -> DataFrame:
    return insights.creators_with_sponsored(creator_view_frame(spark, base))


def top_sponsored_rate(spark: SparkSession, base: str) -> DataFrame:
    return insights.top_sponsored_rate(creator_view_frame(spark, base))


def top_hidden_likes(spark: SparkSession, base: str) -> DataFrame:
    return insights.top_hidden_likes(creator_view_frame(spark, base))


def top_commented(spark: SparkSession, base: str) -> DataFrame:
    return insights.top_commented(creator_view_frame(spark, base))


def creators_with_signal(spark: SparkSession, base: str) -> DataFrame:
    return insights.creators_with_signal(creator_view_frame(spark, base))


def organic_creators(spark: SparkSession, base: str) -> DataFrame:
    return insights.organic_creators(creator_view_frame(spark, base))


def run_post_mart(spark: SparkSession, base: str, out: str) -> dict[str, str]:
    """Build and write the post mart tables; publish the creator view.

    Staged posts are written once and every mart reads the written table, so
    the regex-heavy staging step runs a single time.
    """
    staged = materialize(staged_posts(spark, base, extra=["caption"]), f"{out}/stg_posts", "table")
    activity = materialize(marts.creator_activity(staged), f"{out}/creator_activity", "table")
    summary = materialize(marts.creator_summary(activity), f"{out}/creator_summary", "table")
    materialize(marts.hashtag_quality(staged), f"{out}/hashtag_quality", "table")
    materialize(staging.sponsored_candidates(staged), f"{out}/sponsored_candidates", "table")
    materialize(marts.creator_view(summary), "creator_view", "view")
    return {name: f"{out}/{name}" for name in
            ("stg_posts", "creator_activity", "creator_summary", "hashtag_quality", "sponsored_candidates")}


def post_mart_tables(spark: SparkSession, base: str) -> DataFrame:
    """Run the post mart job into a fresh folder and list what its tables hold, one row per stored row."""
    paths = run_post_mart(spark, base, shared_scratch(spark, "post-mart"))
    tables = [("staged_posts", "stg_posts", "post_id", F.lit(1), F.col("is_sponsored_candidate").cast("int")),
              ("hashtag_quality", "hashtag_quality", "source_hashtag", F.col("posts"), F.col("sponsored_candidate_posts")),
              ("creator_activity", "creator_activity", "owner_username", F.col("posts"), F.col("sponsored_candidate_posts")),
              ("creator_summary", "creator_summary", "owner_username", F.col("posts"), F.col("sponsored_candidate_posts")),
              ("sponsored_candidates", "sponsored_candidates", "post_id", F.lit(1), F.lit(1))]
    parts = [spark.read.parquet(paths[stored]).select(
        F.lit(name).alias("table_name"), F.col(key).alias("row_key"), posts.cast("long").alias("posts"),
        F.coalesce(sponsored, F.lit(0)).cast("long").alias("sponsored_candidate_posts"))
        for name, stored, key, posts, sponsored in tables]
    return reduce(DataFrame.unionByName, parts)


# DuckDB statements over the stored tables that state what the post queries
# return, used as tests.
STAGED_POSTS_SQL_BODY = r"""
WITH tags AS (
    SELECT post_id, list_sort(list(DISTINCT source_hashtag)) AS source_hashtags
    FROM post_sources GROUP BY post_id
), staged AS (
    SELECT p.id AS post_id, p.url AS post_url, p.posted_at AS posted_at_utc, CAST(p.posted_at AS DATE) AS posted_date,
           p.owner_username, p.owner_full_name,
           (p.caption IS NULL OR trim(p.caption, ' ') = '') AS caption_is_empty,
           coalesce(len(regexp_extract_all(p.caption, '#[\p{L}\p{Nd}_]+')), 0)::INT AS caption_hashtag_count,
           coalesce(len(regexp_extract_all(p.caption, '@[A-Za-z0-9._]+')), 0)::INT AS mention_count,
           p.likes_count AS likes_count_raw, coalesce(p.likes_count = -1, false) AS likes_hidden,
           nullif(p.likes_count, -1) AS likes_count_clean, p.comments_count,
           (p.post_type = 'Sidecar' OR p.product_type = 'carousel_container') AS is_carousel,
           (p.post_type = 'Video' OR p.product_type = 'clips') AS is_video,
           coalesce(regexp_matches(p.caption, '(광고|협찬|제품제공|제품지원|AD|sponsored|gift)', 'i'), false)
               AS is_sponsored_candidate,
           coalesce(t.source_hashtags, []::VARCHAR[]) AS source_hashtags,
           len(coalesce(t.source_hashtags, []::VARCHAR[]))::BIGINT AS source_hashtag_count,
           p.caption
    FROM ig_posts p LEFT JOIN tags t ON t.post_id = p.id
), creators AS (
    SELECT owner_username, max(owner_full_name) AS owner_full_name, count(*)::BIGINT AS posts,
           count(*) FILTER (WHERE is_sponsored_candidate)::BIGINT AS sponsored_candidate_posts,
           count(*) FILTER (WHERE likes_hidden)::BIGINT AS hidden_likes_posts,
           count(*) FILTER (WHERE is_carousel)::BIGINT AS carousel_posts,
           count(*) FILTER (WHERE is_video)::BIGINT AS video_posts,
           avg(likes_count_clean) AS avg_likes_count_clean, avg(comments_count) AS avg_comments_count
    FROM staged WHERE owner_username IS NOT NULL GROUP BY owner_username
), summary AS (
    SELECT *,
           round(sponsored_candidate_posts::DECIMAL(38,0) / posts, 4)::DOUBLE AS sponsored_candidate_rate,
           round(hidden_likes_posts::DECIMAL(38,0) / posts, 4)::DOUBLE AS hidden_likes_rate,
           (avg_likes_count_clean IS NOT NULL OR avg_comments_count > 0) AS has_engagement_signal,
           (posts >= 2 OR sponsored_candidate_posts >= 1) AS included_in_creator_review
    FROM creators
), view AS (
    SELECT owner_username AS creator_username, owner_full_name AS creator_display_name, posts AS total_posts,
           sponsored_candidate_posts, hidden_likes_posts, carousel_posts, video_posts, avg_likes_count_clean,
           avg_comments_count, sponsored_candidate_rate, hidden_likes_rate, has_engagement_signal,
           included_in_creator_review
    FROM summary
)
"""

STAGE_POSTS_SQL = STAGED_POSTS_SQL_BODY + """
SELECT * EXCLUDE (caption) FROM staged
"""

SPONSORED_CANDIDATES_SQL = STAGED_POSTS_SQL_BODY + """
SELECT post_id, owner_username, posted_date, likes_count_clean, comments_count,
       (coalesce(likes_count_clean, 0) + coalesce(comments_count, 0))::INT AS engagement_count,
       (likes_count_clean IS NOT NULL OR coalesce(comments_count > 0, false)) AS has_engagement_signal,
       CASE WHEN regexp_matches(caption, '(제품제공|제품지원|gift)', 'i') THEN 'product_provided'
            WHEN regexp_matches(caption, '(광고|협찬|AD|sponsored)', 'i') THEN 'ad_disclosure'
            ELSE 'other_keyword' END AS sponsored_keyword_group,
       source_hashtags
FROM staged WHERE is_sponsored_candidate
"""

HASHTAG_QUALITY_SQL = STAGED_POSTS_SQL_BODY + """
, links AS (SELECT unnest(source_hashtags) AS source_hashtag, * EXCLUDE (source_hashtags) FROM staged)
SELECT source_hashtag, count(*)::BIGINT AS posts, count(DISTINCT post_id)::BIGINT AS distinct_posts,
       count(DISTINCT owner_username)::BIGINT AS distinct_owners,
       count(*) FILTER (WHERE caption_is_empty)::BIGINT AS empty_caption_posts,
       count(*) FILTER (WHERE likes_hidden)::BIGINT AS hidden_likes_posts,
       count(*) FILTER (WHERE is_sponsored_candidate)::BIGINT AS sponsored_candidate_posts,
       count(*) FILTER (WHERE is_carousel)::BIGINT AS carousel_posts,
       count(*) FILTER (WHERE is_video)::BIGINT AS video_posts,
       round((count(*) FILTER (WHERE caption_is_empty))::DECIMAL(38,0) / count(*), 4)::DOUBLE AS empty_caption_rate,
       round((count(*) FILTER (WHERE likes_hidden))::DECIMAL(38,0) / count(*), 4)::DOUBLE AS hidden_likes_rate,
       round((count(*) FILTER (WHERE is_sponsored_candidate))::DECIMAL(38,0) / count(*), 4)::DOUBLE
           AS sponsored_candidate_rate,
       avg(likes_count_clean) AS avg_likes_count_clean, avg(comments_count) AS avg_comments_count,
       count(*) >= 20 AS has_minimum_sample,
       count(*) >= 20 AND (count(*) FILTER (WHERE is_sponsored_candidate))::DOUBLE / count(*) >= 0.3
           AS useful_for_sponsored_analysis
FROM links GROUP BY source_hashtag
"""

CREATOR_SUMMARY_SQL = STAGED_POSTS_SQL_BODY + """
SELECT owner_username, owner_full_name, posts, sponsored_candidate_posts, hidden_likes_posts, carousel_posts,
       video_posts, avg_likes_count_clean, avg_comments_count, sponsored_candidate_rate, hidden_likes_rate,
       has_engagement_signal, included_in_creator_review
FROM summary
"""

CREATOR_VIEW_SQL = STAGED_POSTS_SQL_BODY + "SELECT * FROM view"

CREATORS_TO_REVIEW_SQL = STAGED_POSTS_SQL_BODY + """
SELECT (row_number() OVER (ORDER BY sponsored_candidate_posts DESC, sponsored_candidate_rate DESC NULLS FIRST,
                                    creator_username))::INT AS rank,
       creator_username, sponsored_candidate_posts, sponsored_candidate_rate, included_in_creator_review
FROM view WHERE included_in_creator_review ORDER BY rank LIMIT 20
"""

CREATORS_WITH_SPONSORED_SQL = STAGED_POSTS_SQL_BODY + """
SELECT (row_number() OVER (ORDER BY sponsored_candidate_posts DESC, creator_username))::INT AS rank,
       creator_username, sponsored_candidate_posts
FROM view WHERE sponsored_candidate_posts >= 1 ORDER BY rank LIMIT 20
"""

TOP_SPONSORED_RATE_SQL = STAGED_POSTS_SQL_BODY + """
SELECT (row_number() OVER (ORDER BY sponsored_candidate_rate DESC NULLS FIRST, total_posts DESC,
                                    creator_username))::INT AS rank,
       creator_username, sponsored_candidate_rate, total_posts
FROM view ORDER BY rank LIMIT 10
"""

TOP_HIDDEN_LIKES_SQL = STAGED_POSTS_SQL_BODY + """
SELECT (row_number() OVER (ORDER BY hidden_likes_rate DESC NULLS FIRST, hidden_likes_posts DESC,
                                    creator_username))::INT AS rank,
       creator_username, hidden_likes_rate, hidden_likes_posts
FROM view ORDER BY rank LIMIT 10
"""

TOP_COMMENTED_SQL = STAGED_POSTS_SQL_BODY + """
SELECT (row_number() OVER (ORDER BY avg_comments_count DESC NULLS FIRST, creator_username))::INT AS rank,
       creator_username, avg_comments_count
FROM view ORDER BY rank LIMIT 10
"""

CREATORS_WITH_SIGNAL_SQL = STAGED_POSTS_SQL_BODY + """
SELECT (row_number() OVER (ORDER BY creator_username))::INT AS rank, creator_username, has_engagement_signal
FROM view WHERE has_engagement_signal ORDER BY rank LIMIT 20
"""

ORGANIC_CREATORS_SQL = STAGED_POSTS_SQL_BODY + """
SELECT (row_number() OVER (ORDER BY total_posts DESC, creator_username))::INT AS rank,
       creator_username, total_posts, sponsored_candidate_posts
FROM view WHERE total_posts >= 2 AND sponsored_candidate_posts = 0
"""
