"""Staging: typed, flagged, one-row-per-key views of the raw tables.

Staged posts carry caption, likes, media and sponsor flags plus the post's
sorted source hashtags. Staged campaigns, attributions and payments add the
budget, engagement and signed-amount columns the marts aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creatorlens.functions.columns import count_if

# Caption keywords that mark a post as a sponsorship candidate, matched
# case-insensitively anywhere in the caption ("AD" has no word boundary).
SPONSOR_KEYWORDS = ["광고", "협찬", "제품제공", "제품지원", "AD", "sponsored", "gift"]
# Keyword groups for sponsored candidates, checked in this order.
PRODUCT_PROVIDED_KEYWORDS = ["제품제공", "제품지원", "gift"]
AD_DISCLOSURE_KEYWORDS = ["광고", "협찬", "AD", "sponsored"]

# A hashtag is '#' then letters of any script, decimal digits or underscores;
# a mention is '@' then ASCII letters, digits, dots or underscores.
HASHTAG_PATTERN = r"#[\p{L}\p{Nd}_]+"
MENTION_PATTERN = r"@[A-Za-z0-9._]+"

HIGH_TIERS = ["high", "viral"]


def keyword_pattern(keywords: list[str]) -> str:
    """Case-insensitive alternation of literal keywords."""
    import re

    return "(?i)(" + "|".join(re.escape(k) for k in keywords) + ")"


def contains_any(text: Column, keywords: list[str]) -> Column:
    """True when ``text`` contains any keyword ignoring case; false for null text."""
    return F.coalesce(text.rlike(keyword_pattern(keywords)), F.lit(False))


def caption_features(posts: DataFrame) -> DataFrame:
    caption = F.col("caption")
    return (posts
            .withColumn("caption_is_empty", caption.isNull() | (F.trim(caption) == F.lit("")))
            .withColumn("caption_hashtag_count",
                        F.coalesce(F.regexp_count(caption, F.lit(HASHTAG_PATTERN)), F.lit(0)).cast("int"))
            .withColumn("mention_count",
                        F.coalesce(F.regexp_count(caption, F.lit(MENTION_PATTERN)), F.lit(0)).cast("int")))


def clean_likes(posts: DataFrame) -> DataFrame:
    """-1 means the owner hid the like count; it becomes null, other values stay."""
    likes = F.col("likes_count")
    return (posts
            .withColumn("likes_count_raw", likes)
            .withColumn("likes_hidden", F.coalesce(likes == -1, F.lit(False)))
            .withColumn("likes_count_clean", F.when(likes == -1, F.lit(None).cast("int")).otherwise(likes)))


def media_flags(posts: DataFrame) -> DataFrame:
    """Carousel and video flags keep SQL's three-valued logic for null types."""
    t, p = F.col("post_type"), F.col("product_type")
    return (posts
            .withColumn("is_carousel", (t == "Sidecar") | (p == "carousel_container"))
            .withColumn("is_video", (t == "Video") | (p == "clips"))
            .withColumn("posted_date", F.to_date(F.col("posted_at"))))


def flag_sponsored(posts: DataFrame, keywords: list[str] = SPONSOR_KEYWORDS) -> DataFrame:
    return posts.withColumn("is_sponsored_candidate", contains_any(F.col("caption"), keywords))


def source_hashtag_sets(sources: DataFrame) -> DataFrame:
    """Per post, its distinct source hashtags in binary order.

    Aggregated before the join to posts so the link table never multiplies
    post rows.
    """
    return (sources.groupBy("post_id")
            .agg(F.sort_array(F.collect_set("source_hashtag")).alias("source_hashtags")))


def attach_sources(posts: DataFrame, sources: DataFrame) -> DataFrame:
    tags = source_hashtag_sets(sources).withColumnRenamed("post_id", "_sid")
    joined = posts.join(tags, posts["id"] == tags["_sid"], "left").drop("_sid")
    return (joined
            .withColumn("source_hashtags",
                        F.coalesce(F.col("source_hashtags"), F.array().cast("array<string>")))
            .withColumn("source_hashtag_count", F.size("source_hashtags").cast("long")))


STAGED_POST_COLUMNS = [
    "post_id", "post_url", "posted_at_utc", "posted_date", "owner_username", "owner_full_name",
    "caption_is_empty", "caption_hashtag_count", "mention_count", "likes_count_raw", "likes_hidden",
    "likes_count_clean", "comments_count", "is_carousel", "is_video", "is_sponsored_candidate",
    "source_hashtags", "source_hashtag_count",
]


def stage_posts(posts: DataFrame, sources: DataFrame, keywords: list[str] = SPONSOR_KEYWORDS,
                extra: list[str] | None = None) -> DataFrame:
    """One row per post with caption, likes, media and sponsor flags and its hashtags."""
    keep = ["id", "url", "posted_at", "owner_username", "owner_full_name", "caption",
            "likes_count", "comments_count", "post_type", "product_type", *(extra or [])]
    staged = attach_sources(
        flag_sponsored(media_flags(clean_likes(caption_features(posts.select(*keep)))), keywords),
        sources)
    return (staged
            .withColumnRenamed("id", "post_id")
            .withColumnRenamed("url", "post_url")
            .withColumnRenamed("posted_at", "posted_at_utc")
            .select(*STAGED_POST_COLUMNS, *(extra or [])))


def sponsored_candidates(staged_posts: DataFrame, caption: DataFrame | None = None) -> DataFrame:
    """Flagged posts with engagement, signal and the first matching keyword group.

    The keyword group needs the caption; pass staged posts built with
    ``extra=["caption"]``.
    """
    likes, comments, cap = F.col("likes_count_clean"), F.col("comments_count"), F.col("caption")
    group = (F.when(contains_any(cap, PRODUCT_PROVIDED_KEYWORDS), "product_provided")
             .when(contains_any(cap, AD_DISCLOSURE_KEYWORDS), "ad_disclosure")
             .otherwise("other_keyword"))
    return (staged_posts.where(F.col("is_sponsored_candidate"))
            .select(
                "post_id", "owner_username", "posted_date", "likes_count_clean", "comments_count",
                (F.coalesce(likes, F.lit(0)) + F.coalesce(comments, F.lit(0))).cast("int").alias("engagement_count"),
                (likes.isNotNull() | F.coalesce(comments > 0, F.lit(False))).alias("has_engagement_signal"),
                group.alias("sponsored_keyword_group"),
                "source_hashtags"))


def stage_campaigns(campaigns: DataFrame, as_of: dt.date | str = "2025-09-01") -> DataFrame:
    as_of_col = F.lit(as_of).cast("date")
    budget = F.col("campaign_budget_krw")
    return campaigns.select(
        "campaign_id", "region", "category", "objective", "campaign_budget_krw",
        "start_date", "end_date", "duration_days",
        (budget >= 1_000_000).alias("is_budget_over_1m"),
        (budget >= 5_000_000).alias("is_budget_over_5m"),
        ((F.col("start_date") <= as_of_col) & (as_of_col <= F.col("end_date"))).alias("is_active"))


def stage_attributions(attributions: DataFrame) -> DataFrame:
    tier = F.col("observed_engagement_tier")
    return attributions.select(
        "post_campaign_attribution_id", "post_id", "creator_username", "campaign_id", "post_date",
        "category", "observed_engagement_count", "observed_engagement_tier", "paid_partnership_observed",
        tier.isin(HIGH_TIERS).alias("is_high_engagement"),
        (tier == "viral").alias("is_viral_engagement"))


def stage_payments(payments: DataFrame) -> DataFrame:
    amount = F.col("payment_amount_krw")
    return payments.select(
        "payment_event_id", "post_campaign_attribution_id", "campaign_id", "creator_username",
        F.col("event_ts").alias("event_ts_utc"),
        F.to_date("event_ts").alias("event_date"),
        "payment_amount_krw", "is_refunded",
        F.when(F.col("is_refunded"), -amount).otherwise(amount).cast("decimal(18,2)")
        .alias("net_payment_amount_krw"))


__all__ = [
    "SPONSOR_KEYWORDS", "caption_features", "clean_likes", "media_flags", "flag_sponsored",
    "attach_sources", "stage_posts", "sponsored_candidates", "stage_campaigns",
    "stage_attributions", "stage_payments", "count_if", "contains_any", "keyword_pattern",
]
