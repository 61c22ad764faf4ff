"""Campaign mart: staged facts, rollups, performance, ROI mart and campaign questions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from creatorlens.operators import insights, marts, quality, staging
from creatorlens.plans.publish import materialize
from creatorlens.session import shared_scratch
from creatorlens.sources.tables import Tables

PERFORMANCE_COLUMNS = [
    "campaign_id", "campaign_name", "region", "category", "objective", "campaign_budget_krw", "duration_days",
    "attributed_posts", "distinct_creators", "avg_observed_engagement_count", "payment_events",
    "refunded_events", "gross_payment_amount_krw", "net_payment_amount_krw", "first_payment_ts_utc", "roas",
    "cost_per_payment_event_krw", "payment_events_per_attributed_post",
]

ROI_COLUMNS = [
    "campaign_id", "objective", "region", "payment_events", "net_payment_amount_krw", "roas",
    "has_positive_net_payment", "is_roas_over_1x", "is_roas_over_2x", "included_in_campaign_roi_review",
    "roas_performance_tier",
]


def performance_frame(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return marts.campaign_performance(t.campaigns, t.attributions, t.payment_events)


def roi_frame(spark: SparkSession, base: str) -> DataFrame:
    return marts.campaign_roi(performance_frame(spark, base))


def view_frame(spark: SparkSession, base: str) -> DataFrame:
    return marts.campaign_view(roi_frame(spark, base))


def stage_campaigns(spark: SparkSession, base: str, as_of: dt.date | str = "2025-09-01") -> DataFrame:
    return staging.stage_campaigns(Tables(spark, base).campaigns, as_of)


def stage_attributions(spark: SparkSession, base: str) -> DataFrame:
    return staging.stage_attributions(Tables(spark, base).attributions)


def stage_payments(spark: SparkSession, base: str) -> DataFrame:
    return staging.stage_payments(Tables(spark, base).payment_events)


def campaign_attribution_rollup(spark: SparkSession, base: str) -> DataFrame:
    return marts.attribution_rollup(Tables(spark, base).attributions)


def campaign_payment_rollup(spark: SparkSession, base: str) -> DataFrame:
    return marts.payment_rollup(Tables(spark, base).payment_events)


def campaign_performance(spark: SparkSession, base: str) -> DataFrame:
    return performance_frame(spark, base).select(*PERFORMANCE_COLUMNS)


def campaign_roi(spark: SparkSession, base: str) -> DataFrame:
    return roi_frame(spark, base).select(*ROI_COLUMNS)


def campaign_view(spark: SparkSession, base: str) -> DataFrame:
    return view_frame(spark, base)


def top_roas(spark: SparkSession, base: str) -> DataFrame:
    """Top 5 campaigns by ROAS, then net amount."""
    return insights.top_roas(view_frame(spark, base))


def roas_by_objective(spark: SparkSession, base: str) -> DataFrame:
    return insights.roas_by_objective(view_frame(spark, base))


def top_conversion_roas(spark: SparkSession, base: str) -> DataFrame:
    return insights.top_conversion_roas(view_frame(spark, base))


def paying_review_campaigns(spark: SparkSession, base: str) -> DataFrame:
    return insights.paying_review_campaigns(view_frame(spark, base))


def roas_by_objective_tier(spark: SparkSession, base: str) -> DataFrame:
    return insights.roas_by_objective_tier(view_frame(spark, base))


def review_by_region(spark: SparkSession, base: str) -> DataFrame:
    return insights.review_by_region(view_frame(spark, base))


def run_campaign_mart(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Check the inputs, rebuild the ROI mart as a table and publish the campaign view.

    Raises when a data-quality rule on the mart's inputs fails, so a broken
    load never reaches the mart. The mart is written under ``out``, or a
    fresh folder on the session's shared storage. Returns the mart.
    """
    report = quality.quality_report(Tables(spark, base))
    quality.require_pass(report)
    root = out or shared_scratch(spark, "campaign-mart")
    roi = materialize(roi_frame(spark, base), f"{root}/campaign_roi", "table")
    materialize(marts.campaign_view(roi), "campaign_view", "view")
    return roi


# DuckDB statements over the stored tables (registered as views under their
# names) that state what the campaign queries return, used as tests.
CAMPAIGN_ROI_SQL_BODY = """
WITH att AS (
    SELECT campaign_id, count(*) AS attributed_posts, count(DISTINCT post_id) AS distinct_posts,
           count(DISTINCT creator_username) AS distinct_creators,
           count(*) FILTER (WHERE paid_partnership_observed) AS paid_partnership_posts,
           avg(observed_engagement_count) AS avg_observed_engagement_count,
           count(*) FILTER (WHERE observed_engagement_tier IN ('high', 'viral')) AS high_engagement_posts,
           count(*) FILTER (WHERE observed_engagement_tier = 'viral') AS viral_engagement_posts
    FROM attributions GROUP BY campaign_id
), pay AS (
    SELECT campaign_id, count(*) AS payment_events,
           count(DISTINCT post_campaign_attribution_id) AS attributed_posts_with_payment,
           count(DISTINCT creator_username) AS paying_creators,
           count(*) FILTER (WHERE is_refunded) AS refunded_events,
           sum(payment_amount_krw) AS gross_payment_amount_krw,
           sum(CASE WHEN is_refunded THEN -payment_amount_krw ELSE payment_amount_krw END) AS net_payment_amount_krw,
           min(event_ts) AS first_payment_ts_utc, max(event_ts) AS last_payment_ts_utc
    FROM payment_events GROUP BY campaign_id
), perf AS (
    SELECT c.campaign_id, c.campaign_name, c.region, c.category, c.objective, c.campaign_budget_krw,
           c.start_date, c.end_date, c.duration_days,
           coalesce(a.attributed_posts, 0)::BIGINT AS attributed_posts,
           coalesce(a.distinct_posts, 0)::BIGINT AS distinct_posts,
           coalesce(a.distinct_creators, 0)::BIGINT AS distinct_creators,
           coalesce(a.paid_partnership_posts, 0)::BIGINT AS paid_partnership_posts,
           coalesce(a.avg_observed_engagement_count, 0)::DOUBLE AS avg_observed_engagement_count,
           coalesce(a.high_engagement_posts, 0)::BIGINT AS high_engagement_posts,
           coalesce(a.viral_engagement_posts, 0)::BIGINT AS viral_engagement_posts,
           coalesce(p.payment_events, 0)::BIGINT AS payment_events,
           coalesce(p.attributed_posts_with_payment, 0)::BIGINT AS attributed_posts_with_payment,
           coalesce(p.paying_creators, 0)::BIGINT AS paying_creators,
           coalesce(p.refunded_events, 0)::BIGINT AS refunded_events,
           coalesce(p.gross_payment_amount_krw, 0)::DECIMAL(38,2) AS gross_payment_amount_krw,
           coalesce(p.net_payment_amount_krw, 0)::DECIMAL(38,2) AS net_payment_amount_krw,
           coalesce(p.gross_payment_amount_krw::DOUBLE / nullif(p.payment_events, 0), 0) AS avg_payment_amount_krw,
           p.first_payment_ts_utc, p.last_payment_ts_utc,
           CASE WHEN c.campaign_budget_krw <> 0
                THEN coalesce(p.net_payment_amount_krw, 0)::DOUBLE / c.campaign_budget_krw END AS roas,
           (c.campaign_budget_krw // nullif(coalesce(p.payment_events, 0), 0))::BIGINT AS cost_per_payment_event_krw,
           (coalesce(p.payment_events, 0) // nullif(coalesce(a.attributed_posts, 0), 0))::BIGINT
               AS payment_events_per_attributed_post
    FROM campaigns c LEFT JOIN att a USING (campaign_id) LEFT JOIN pay p USING (campaign_id)
), roi AS (
    SELECT *, net_payment_amount_krw > 0 AS has_positive_net_payment,
           roas >= 1 AS is_roas_over_1x, roas >= 2 AS is_roas_over_2x,
           (attributed_posts >= 5 OR payment_events >= 1) AS included_in_campaign_roi_review,
           CASE WHEN payment_events = 0 THEN 'no_payment' WHEN net_payment_amount_krw < 0 THEN 'negative_net'
                WHEN roas < 1 THEN 'under_1x' WHEN roas < 2 THEN 'one_to_two_x' ELSE 'two_x_plus' END
               AS roas_performance_tier
    FROM perf
), view AS (
    SELECT campaign_id, campaign_name, region AS campaign_region, category AS product_category,
           objective AS campaign_objective, campaign_budget_krw, start_date AS campaign_start_date,
           end_date AS campaign_end_date, duration_days AS campaign_duration_days,
           attributed_posts AS total_attributed_posts, distinct_posts AS unique_attributed_posts,
           distinct_creators AS unique_creators, paid_partnership_posts, avg_observed_engagement_count,
           high_engagement_posts, viral_engagement_posts, payment_events AS total_payment_events,
           attributed_posts_with_payment, paying_creators, refunded_events, gross_payment_amount_krw,
           net_payment_amount_krw, avg_payment_amount_krw, first_payment_ts_utc, last_payment_ts_utc, roas,
           cost_per_payment_event_krw, payment_events_per_attributed_post, has_positive_net_payment,
           is_roas_over_1x, is_roas_over_2x, included_in_campaign_roi_review, roas_performance_tier
    FROM roi
)
"""

CAMPAIGN_PERFORMANCE_SQL = CAMPAIGN_ROI_SQL_BODY + """
SELECT campaign_id, campaign_name, region, category, objective, campaign_budget_krw, duration_days,
       attributed_posts, distinct_creators, avg_observed_engagement_count, payment_events, refunded_events,
       gross_payment_amount_krw, net_payment_amount_krw, first_payment_ts_utc, roas,
       cost_per_payment_event_krw, payment_events_per_attributed_post
FROM perf
"""

CAMPAIGN_ROI_SQL = CAMPAIGN_ROI_SQL_BODY + """
SELECT campaign_id, objective, region, payment_events, net_payment_amount_krw, roas, has_positive_net_payment,
       is_roas_over_1x, is_roas_over_2x, included_in_campaign_roi_review, roas_performance_tier
FROM roi
"""

TOP_ROAS_SQL = CAMPAIGN_ROI_SQL_BODY + """
SELECT (row_number() OVER (ORDER BY roas DESC NULLS FIRST, net_payment_amount_krw DESC NULLS FIRST,
                                    campaign_id))::INT AS rank,
       campaign_id, campaign_name, roas, net_payment_amount_krw
FROM view
ORDER BY rank LIMIT 5
"""

ROAS_BY_OBJECTIVE_SQL = CAMPAIGN_ROI_SQL_BODY + """
SELECT campaign_objective, count(*)::BIGINT AS campaign_count, avg(roas) AS avg_roas,
       avg(net_payment_amount_krw::DOUBLE) AS avg_net_payment_amount_krw
FROM view GROUP BY campaign_objective
"""

TOP_CONVERSION_ROAS_SQL = CAMPAIGN_ROI_SQL_BODY + """
SELECT (row_number() OVER (ORDER BY roas DESC NULLS FIRST, total_payment_events DESC, campaign_id))::INT AS rank,
       campaign_id, campaign_name, campaign_objective, roas, total_payment_events
FROM view WHERE campaign_objective = 'conversion'
ORDER BY rank LIMIT 10
"""

PAYING_REVIEW_CAMPAIGNS_SQL = CAMPAIGN_ROI_SQL_BODY + """
SELECT (row_number() OVER (ORDER BY roas DESC NULLS FIRST, campaign_id))::INT AS rank,
       campaign_id, campaign_name, roas, has_positive_net_payment, included_in_campaign_roi_review
FROM view WHERE has_positive_net_payment AND included_in_campaign_roi_review
"""

ROAS_BY_OBJECTIVE_TIER_SQL = CAMPAIGN_ROI_SQL_BODY + """
SELECT campaign_objective, roas_performance_tier, count(*)::BIGINT AS campaign_count, avg(roas) AS avg_roas
FROM view GROUP BY ALL
"""

REVIEW_BY_REGION_SQL = CAMPAIGN_ROI_SQL_BODY + """
SELECT campaign_region, count(*)::BIGINT AS review_campaign_count, avg(roas) AS avg_roas
FROM view WHERE included_in_campaign_roi_review GROUP BY campaign_region
"""

CAMPAIGN_VIEW_SQL = CAMPAIGN_ROI_SQL_BODY + """
SELECT * FROM view
"""

STAGE_CAMPAIGNS_SQL = """
SELECT campaign_id, region, category, objective, campaign_budget_krw, start_date, end_date, duration_days,
       campaign_budget_krw >= 1000000 AS is_budget_over_1m, campaign_budget_krw >= 5000000 AS is_budget_over_5m,
       DATE '2025-09-01' BETWEEN start_date AND end_date AS is_active
FROM campaigns
"""

STAGE_ATTRIBUTIONS_SQL = """
SELECT post_campaign_attribution_id, post_id, creator_username, campaign_id, post_date, category,
       observed_engagement_count, observed_engagement_tier, paid_partnership_observed,
       observed_engagement_tier IN ('high', 'viral') AS is_high_engagement,
       observed_engagement_tier = 'viral' AS is_viral_engagement
FROM attributions
"""

STAGE_PAYMENTS_SQL = """
SELECT payment_event_id, post_campaign_attribution_id, campaign_id, creator_username, event_ts AS event_ts_utc,
       CAST(event_ts AS DATE) AS event_date, payment_amount_krw, is_refunded,
       CASE WHEN is_refunded THEN -payment_amount_krw ELSE payment_amount_krw END AS net_payment_amount_krw
FROM payment_events
"""

CAMPAIGN_ATTRIBUTION_ROLLUP_SQL = CAMPAIGN_ROI_SQL_BODY + """
SELECT campaign_id, attributed_posts, distinct_posts, distinct_creators, paid_partnership_posts,
       avg_observed_engagement_count, high_engagement_posts, viral_engagement_posts
FROM att
"""

CAMPAIGN_PAYMENT_ROLLUP_SQL = CAMPAIGN_ROI_SQL_BODY + """
SELECT campaign_id, payment_events, attributed_posts_with_payment, paying_creators, refunded_events,
       gross_payment_amount_krw, net_payment_amount_krw, gross_payment_amount_krw::DOUBLE / payment_events
           AS avg_payment_amount_krw,
       first_payment_ts_utc, last_payment_ts_utc
FROM pay
"""

RUN_CAMPAIGN_MART_SQL = CAMPAIGN_ROI_SQL_BODY + """
SELECT * FROM roi
"""


def campaign_payback(spark: SparkSession, base: str) -> DataFrame:
    """When each campaign earned its budget back."""
    t = Tables(spark, base)
    return marts.campaign_payback(t.campaigns, t.payment_events)


def creator_payments(spark: SparkSession, base: str) -> DataFrame:
    """What each creator's attributed posts earned, to decide whom to book again."""
    t = Tables(spark, base)
    return marts.creator_payments(t.attributions, t.payment_events)


CAMPAIGN_PAYBACK_SQL = """
WITH days AS (
    SELECT campaign_id, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day,
           sum(CASE WHEN is_refunded THEN -payment_amount_krw ELSE payment_amount_krw END) AS net
    FROM payment_events GROUP BY ALL
), running AS (SELECT *, sum(net) OVER (PARTITION BY campaign_id ORDER BY day) AS so_far FROM days)
SELECT c.campaign_id, c.campaign_budget_krw,
       min(r.day) FILTER (WHERE c.campaign_budget_krw > 0 AND r.so_far >= c.campaign_budget_krw) AS payback_date,
       date_diff('day', any_value(c.start_date), min(r.day) FILTER (
           WHERE c.campaign_budget_krw > 0 AND r.so_far >= c.campaign_budget_krw))::INT AS days_to_payback,
       coalesce(sum(r.net), 0)::DECIMAL(38,2) AS net_payment_amount_krw,
       CASE WHEN c.campaign_budget_krw <> 0 THEN coalesce(sum(r.net), 0) >= c.campaign_budget_krw END AS is_covered
FROM campaigns c LEFT JOIN running r USING (campaign_id) GROUP BY c.campaign_id, c.campaign_budget_krw
"""

CREATOR_PAYMENTS_SQL = """
SELECT a.creator_username, count(DISTINCT a.post_id) AS attributed_posts, count(DISTINCT a.campaign_id) AS campaigns,
       count(DISTINCT a.post_id) FILTER (WHERE p.payment_event_id IS NOT NULL) AS paying_posts,
       count(p.payment_event_id) AS payment_events, count(*) FILTER (WHERE p.is_refunded) AS refunded_events,
       coalesce(sum(p.payment_amount_krw), 0)::DECIMAL(38,2) AS gross_payment_amount_krw,
       coalesce(sum(CASE WHEN p.is_refunded THEN -p.payment_amount_krw ELSE p.payment_amount_krw END), 0)::DECIMAL(38,2)
           AS net_payment_amount_krw,
       net_payment_amount_krw::DOUBLE / attributed_posts AS net_per_post_krw
FROM attributions a LEFT JOIN payment_events p USING (post_campaign_attribution_id) GROUP BY a.creator_username
"""
