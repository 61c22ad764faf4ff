"""Attribution jobs: newest source, category, engagement tier, campaign and payment expectations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creatorlens.operators import attribution as attr
from creatorlens.sources.tables import Tables


def latest_post_source(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return attr.latest_source(t.ig_posts, t.post_sources)


def categorize_posts(spark: SparkSession, base: str) -> DataFrame:
    return attr.categorize(latest_post_source(spark, base)).select("post_id", "source_hashtag", "category")


def engagement_tiers(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    tiers = attr.engagement_tiers(attr.latest_source(t.ig_posts, t.post_sources), t.ig_posts)
    return tiers.select("post_id", "likes_count_clean", "likes_hidden",
                        tiers["comments_count_clean"].alias("comments_count"),
                        "observed_engagement_count", "observed_engagement_tier")


def assign_campaigns(spark: SparkSession, base: str) -> DataFrame:
    """Attribution rows: each attributable post assigned to one campaign of its category."""
    t = Tables(spark, base)
    posts = attr.engagement_tiers(attr.categorize(attr.latest_source(t.ig_posts, t.post_sources)), t.ig_posts)
    return attr.attribution_rows(attr.assign_campaigns(posts, t.campaigns))


def expected_payments(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return attr.expected_payments(t.attributions, t.campaigns)


def localize_amounts(spark: SparkSession, base: str) -> DataFrame:
    return attr.localize_amounts(Tables(spark, base).payment_events)


# DuckDB statements that state what the attribution queries return, used as tests.
LATEST_SQL_BODY = """
WITH newest AS (
    SELECT post_id, source_hashtag FROM (
        SELECT post_id, source_hashtag,
               row_number() OVER (PARTITION BY post_id ORDER BY collected_at DESC, source_hashtag) AS r
        FROM post_sources) WHERE r = 1
), latest AS (
    SELECT p.id AS post_id, p.owner_username, p.posted_at, n.source_hashtag,
           coalesce(TRY_CAST(p.raw_payload ->> 'paidPartnership' AS BOOLEAN), false) AS paid_partnership,
           p.likes_count, p.comments_count
    FROM ig_posts p JOIN newest n ON n.post_id = p.id
    WHERE p.owner_username IS NOT NULL AND p.posted_at IS NOT NULL
), cuts AS (
    SELECT quantile_disc(e, 0.5) AS p50, quantile_disc(e, 0.75) AS p75, quantile_disc(e, 0.9) AS p90
    FROM (SELECT greatest(coalesce(nullif(likes_count, -1), 0), 0)::BIGINT + coalesce(comments_count, 0) AS e
          FROM ig_posts)
), tiers AS (
    SELECT l.*, CASE WHEN likes_count >= 0 THEN likes_count ELSE 0 END AS likes_count_clean,
           coalesce(likes_count < 0, false) AS likes_hidden,
           greatest(coalesce(comments_count, 0), 0) AS comments_clean
    FROM latest l
), engaged AS (
    SELECT t.*, (likes_count_clean + comments_clean)::INT AS observed_engagement_count
    FROM tiers t
)
"""

LATEST_POST_SOURCE_SQL = LATEST_SQL_BODY + "SELECT * FROM latest"

CATEGORIZE_POSTS_SQL = LATEST_SQL_BODY + """
SELECT post_id, source_hashtag,
       CASE WHEN source_hashtag IN ('ootd', '꾸안꾸', '요즘패션', 'grwm') THEN 'fashion' ELSE 'beauty' END AS category
FROM latest
"""

ENGAGEMENT_TIERS_SQL = LATEST_SQL_BODY + """
SELECT post_id, likes_count_clean::INT AS likes_count_clean, likes_hidden, comments_clean::INT AS comments_count,
       observed_engagement_count,
       CASE WHEN observed_engagement_count >= (SELECT p90 FROM cuts) THEN 'viral'
            WHEN observed_engagement_count >= (SELECT p75 FROM cuts) THEN 'high'
            WHEN observed_engagement_count >= (SELECT p50 FROM cuts) THEN 'medium' ELSE 'low' END
           AS observed_engagement_tier
FROM engaged
"""

LOCALIZE_AMOUNTS_SQL = """
SELECT payment_event_id, region, CASE WHEN region = 'JP' THEN 'JPY' ELSE 'KRW' END AS currency,
       (CASE WHEN region = 'JP' THEN 9.5 ELSE 1.0 END)::DECIMAL(18,6) AS fx_rate_to_krw, payment_amount_krw,
       round(payment_amount_krw / (CASE WHEN region = 'JP' THEN 9.5 ELSE 1.0 END)::DECIMAL(18,6), 2)::DECIMAL(18,2)
           AS payment_amount_local
FROM payment_events
"""

# The text of a double with four places is rounded from its exact binary value.
EXPECTED_PAYMENTS_SQL = """
SELECT a.post_campaign_attribution_id, a.campaign_id, c.region, c.objective, c.campaign_budget_krw,
       format('{:.4f}', (coalesce(CASE a.observed_engagement_tier WHEN 'low' THEN 0.03::DOUBLE WHEN 'medium' THEN 0.12
                                                      WHEN 'high' THEN 0.45 WHEN 'viral' THEN 1.5 END, 0.03)
              + 0.035 * ln(1 + greatest(a.observed_engagement_count, 0)::DOUBLE))
             * least(greatest(sqrt(greatest(c.campaign_budget_krw, 1)::DOUBLE / 1000000), 0.35), 3.0)
             * coalesce(CASE a.category WHEN 'beauty' THEN 1.8::DOUBLE WHEN 'fashion' THEN 1.3 WHEN 'food' THEN 1.1 END, 1.0)
             * coalesce(CASE c.objective WHEN 'conversion' THEN 1.25::DOUBLE WHEN 'traffic' THEN 0.85
                                         WHEN 'awareness' THEN 0.45 END, 1.0)
             * CASE WHEN a.paid_partnership_observed THEN 1.15::DOUBLE ELSE 1.0 END)::DECIMAL(18,4) AS expected_payment_count
FROM attributions a JOIN campaigns c USING (campaign_id)
"""

ASSIGN_CAMPAIGNS_SQL = LATEST_SQL_BODY + """
, categorized AS (
    SELECT e.*, CASE WHEN source_hashtag IN ('ootd', '꾸안꾸', '요즘패션', 'grwm') THEN 'fashion' ELSE 'beauty' END
                    AS category
    FROM engaged e
), numbered AS (
    SELECT campaign_id, category, (row_number() OVER (PARTITION BY category ORDER BY campaign_id)) - 1 AS cat_idx,
           (row_number() OVER (ORDER BY campaign_id)) - 1 AS all_idx,
           count(*) OVER (PARTITION BY category) AS n_cat, count(*) OVER () AS n_all
    FROM campaigns
), sizes AS (SELECT DISTINCT category, n_cat FROM numbered), total AS (SELECT max(n_all) AS n_all FROM numbered),
hashed AS (
    SELECT c.*, s.n_cat, ('0x' || substr(md5(c.post_id), 1, 8))::BIGINT AS h FROM categorized c
    LEFT JOIN sizes s USING (category)
)
SELECT 'pca_' || h.post_id AS post_campaign_attribution_id, h.post_id, h.owner_username AS creator_username,
       n.campaign_id, CAST(h.posted_at AS DATE) AS post_date, h.source_hashtag, h.category,
       h.observed_engagement_count,
       CASE WHEN observed_engagement_count >= (SELECT p90 FROM cuts) THEN 'viral'
            WHEN observed_engagement_count >= (SELECT p75 FROM cuts) THEN 'high'
            WHEN observed_engagement_count >= (SELECT p50 FROM cuts) THEN 'medium' ELSE 'low' END
           AS observed_engagement_tier,
       h.paid_partnership AS paid_partnership_observed
FROM hashed h JOIN numbered n
  ON (h.n_cat IS NOT NULL AND n.category = h.category AND n.cat_idx = h.h % h.n_cat)
  OR (h.n_cat IS NULL AND n.all_idx = h.h % (SELECT n_all FROM total))
"""
