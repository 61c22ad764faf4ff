"""Marts: per-hashtag, per-creator and per-campaign aggregates and the monitor.

Facts are always aggregated to the campaign (or creator, hashtag) grain before
they are joined to anything, so a join never multiplies fact rows and the
shuffles carry partial aggregates rather than raw events. Sums and counts use
Spark's partial (map-side) aggregation, which also absorbs hot keys: a
campaign holding a third of all payments still reaches the final aggregate as
one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creatorlens.functions.columns import count_if, ratio_rounded, round_exact, safe_div

MONEY_SUM = "decimal(38,2)"


def hashtag_quality(staged_posts: DataFrame, min_sample: int = 20, min_sponsored_share: float = 0.3) -> DataFrame:
    """Per source hashtag: link counts, flag counts, rates and usefulness.

    Each staged post lists its distinct hashtags, so after the explode every
    (post, hashtag) pair appears once and ``posts`` equals the distinct posts.
    """
    links = staged_posts.select(
        F.explode("source_hashtags").alias("source_hashtag"), "post_id", "owner_username",
        "caption_is_empty", "likes_hidden", "is_sponsored_candidate", "is_carousel", "is_video",
        "likes_count_clean", "comments_count")
    agg = links.groupBy("source_hashtag").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_distinct("post_id").alias("distinct_posts"),
        F.count_distinct("owner_username").alias("distinct_owners"),
        count_if(F.col("caption_is_empty")).alias("empty_caption_posts"),
        count_if(F.col("likes_hidden")).alias("hidden_likes_posts"),
        count_if(F.col("is_sponsored_candidate")).alias("sponsored_candidate_posts"),
        count_if(F.col("is_carousel")).alias("carousel_posts"),
        count_if(F.col("is_video")).alias("video_posts"),
        F.avg("likes_count_clean").alias("avg_likes_count_clean"),
        F.avg("comments_count").alias("avg_comments_count"))
    share_num, share_den = _share_as_fraction(min_sponsored_share)
    return agg.select(
        "source_hashtag", "posts", "distinct_posts", "distinct_owners", "empty_caption_posts",
        "hidden_likes_posts", "sponsored_candidate_posts", "carousel_posts", "video_posts",
        ratio_rounded("empty_caption_posts", "posts").alias("empty_caption_rate"),
        ratio_rounded("hidden_likes_posts", "posts").alias("hidden_likes_rate"),
        ratio_rounded("sponsored_candidate_posts", "posts").alias("sponsored_candidate_rate"),
        "avg_likes_count_clean", "avg_comments_count",
        (F.col("posts") >= min_sample).alias("has_minimum_sample"),
        ((F.col("posts") >= min_sample)
         & (F.col("sponsored_candidate_posts") * share_den >= F.col("posts") * share_num))
        .alias("useful_for_sponsored_analysis"))


def _share_as_fraction(share: float) -> tuple[int, int]:
    """Exact integer fraction for a decimal threshold such as 0.3 -> (3, 10)."""
    from fractions import Fraction

    f = Fraction(str(share))
    return f.numerator, f.denominator


def creator_activity(staged_posts: DataFrame) -> DataFrame:
    """Per non-null owner: counts, mean engagement, rates and signal."""
    agg = (staged_posts.where(F.col("owner_username").isNotNull())
           .groupBy("owner_username").agg(
               F.max("owner_full_name").alias("owner_full_name"),
               F.count(F.lit(1)).alias("posts"),
               count_if(F.col("is_sponsored_candidate")).alias("sponsored_candidate_posts"),
               count_if(F.col("likes_hidden")).alias("hidden_likes_posts"),
               count_if(F.col("is_carousel")).alias("carousel_posts"),
               count_if(F.col("is_video")).alias("video_posts"),
               F.avg("likes_count_clean").alias("avg_likes_count_clean"),
               F.avg("comments_count").alias("avg_comments_count")))
    return agg.select(
        "owner_username", "owner_full_name", "posts", "sponsored_candidate_posts", "hidden_likes_posts",
        "carousel_posts", "video_posts", "avg_likes_count_clean", "avg_comments_count",
        ratio_rounded("sponsored_candidate_posts", "posts").alias("sponsored_candidate_rate"),
        ratio_rounded("hidden_likes_posts", "posts").alias("hidden_likes_rate"),
        (F.col("avg_likes_count_clean").isNotNull() | (F.col("avg_comments_count") > 0))
        .alias("has_engagement_signal"))


def creator_summary(activity: DataFrame) -> DataFrame:
    return activity.withColumn(
        "included_in_creator_review",
        (F.col("posts") >= 2) | (F.col("sponsored_candidate_posts") >= 1))


def creator_view(summary: DataFrame) -> DataFrame:
    """Business-facing creator columns used by the question catalog."""
    return summary.select(
        F.col("owner_username").alias("creator_username"),
        F.col("owner_full_name").alias("creator_display_name"),
        F.col("posts").alias("total_posts"),
        "sponsored_candidate_posts", "hidden_likes_posts", "carousel_posts", "video_posts",
        "avg_likes_count_clean", "avg_comments_count", "sponsored_candidate_rate", "hidden_likes_rate",
        "has_engagement_signal", "included_in_creator_review")


def attribution_rollup(attributions: DataFrame) -> DataFrame:
    tier = F.col("observed_engagement_tier")
    return attributions.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("attributed_posts"),
        F.count_distinct("post_id").alias("distinct_posts"),
        F.count_distinct("creator_username").alias("distinct_creators"),
        count_if(F.col("paid_partnership_observed")).alias("paid_partnership_posts"),
        F.avg("observed_engagement_count").alias("avg_observed_engagement_count"),
        count_if(tier.isin("high", "viral")).alias("high_engagement_posts"),
        count_if(tier == "viral").alias("viral_engagement_posts"))


def payment_rollup(payments: DataFrame) -> DataFrame:
    """Per campaign with payments. Refunds count in gross and subtract in net."""
    amount = F.col("payment_amount_krw")
    net = F.when(F.col("is_refunded"), -amount).otherwise(amount)
    agg = payments.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("payment_events"),
        F.count_distinct("post_campaign_attribution_id").alias("attributed_posts_with_payment"),
        F.count_distinct("creator_username").alias("paying_creators"),
        count_if(F.col("is_refunded")).alias("refunded_events"),
        F.sum(amount).cast(MONEY_SUM).alias("gross_payment_amount_krw"),
        F.sum(net).cast(MONEY_SUM).alias("net_payment_amount_krw"),
        F.min("event_ts").alias("first_payment_ts_utc"),
        F.max("event_ts").alias("last_payment_ts_utc"))
    return agg.select(
        "campaign_id", "payment_events", "attributed_posts_with_payment", "paying_creators",
        "refunded_events", "gross_payment_amount_krw", "net_payment_amount_krw",
        safe_div("gross_payment_amount_krw", "payment_events").alias("avg_payment_amount_krw"),
        "first_payment_ts_utc", "last_payment_ts_utc")


PERFORMANCE_ZERO_FILL = {
    "attributed_posts": "0", "distinct_posts": "0", "distinct_creators": "0",
    "paid_partnership_posts": "0", "avg_observed_engagement_count": "0D", "high_engagement_posts": "0",
    "viral_engagement_posts": "0", "payment_events": "0", "attributed_posts_with_payment": "0",
    "paying_creators": "0", "refunded_events": "0",
    "gross_payment_amount_krw": "CAST(0 AS DECIMAL(38,2))", "net_payment_amount_krw": "CAST(0 AS DECIMAL(38,2))",
    "avg_payment_amount_krw": "0D",
}


def campaign_performance(campaigns: DataFrame, attributions: DataFrame, payments: DataFrame) -> DataFrame:
    """Every campaign with its attribution and payment rollups and ROAS.

    Both fact tables are rolled up to one row per campaign first; the two
    left joins then run at campaign grain.
    """
    base = campaigns.select("campaign_id", "campaign_name", "region", "category", "objective",
                            "campaign_budget_krw", "start_date", "end_date", "duration_days")
    joined = (base.join(attribution_rollup(attributions), "campaign_id", "left")
              .join(payment_rollup(payments), "campaign_id", "left"))
    filled = {c: F.coalesce(F.col(c), F.expr(PERFORMANCE_ZERO_FILL[c])) for c in PERFORMANCE_ZERO_FILL}
    budget, events, posts = F.col("campaign_budget_krw"), filled["payment_events"], filled["attributed_posts"]
    derived = {
        "roas": safe_div(filled["net_payment_amount_krw"], budget),
        "cost_per_payment_event_krw": F.when(events != 0, F.floor(budget.cast("long") / events)).cast("long"),
        "payment_events_per_attributed_post": F.when(posts != 0, F.floor(events / posts)).cast("long"),
    }
    return joined.select(*[filled[c].alias(c) if c in filled else F.col(c) for c in joined.columns],
                         *[v.alias(k) for k, v in derived.items()])


def campaign_roi(performance: DataFrame) -> DataFrame:
    """ROI mart: performance plus profit and ROAS flags, review inclusion and tier."""
    roas, net, events = F.col("roas"), F.col("net_payment_amount_krw"), F.col("payment_events")
    tier = (F.when(events == 0, "no_payment")
            .when(net < 0, "negative_net")
            .when(roas < 1, "under_1x")
            .when(roas < 2, "one_to_two_x")
            .otherwise("two_x_plus"))
    return performance.select(
        "*",
        (net > 0).alias("has_positive_net_payment"),
        (roas >= 1).alias("is_roas_over_1x"),
        (roas >= 2).alias("is_roas_over_2x"),
        ((F.col("attributed_posts") >= 5) | (events >= 1)).alias("included_in_campaign_roi_review"),
        tier.alias("roas_performance_tier"))


CAMPAIGN_VIEW_COLUMNS = [
    ("campaign_id", "campaign_id"), ("campaign_name", "campaign_name"), ("region", "campaign_region"),
    ("category", "product_category"), ("objective", "campaign_objective"),
    ("campaign_budget_krw", "campaign_budget_krw"), ("start_date", "campaign_start_date"),
    ("end_date", "campaign_end_date"), ("duration_days", "campaign_duration_days"),
    ("attributed_posts", "total_attributed_posts"), ("distinct_posts", "unique_attributed_posts"),
    ("distinct_creators", "unique_creators"), ("paid_partnership_posts", "paid_partnership_posts"),
    ("avg_observed_engagement_count", "avg_observed_engagement_count"),
    ("high_engagement_posts", "high_engagement_posts"), ("viral_engagement_posts", "viral_engagement_posts"),
    ("payment_events", "total_payment_events"), ("attributed_posts_with_payment", "attributed_posts_with_payment"),
    ("paying_creators", "paying_creators"), ("refunded_events", "refunded_events"),
    ("gross_payment_amount_krw", "gross_payment_amount_krw"), ("net_payment_amount_krw", "net_payment_amount_krw"),
    ("avg_payment_amount_krw", "avg_payment_amount_krw"), ("first_payment_ts_utc", "first_payment_ts_utc"),
    ("last_payment_ts_utc", "last_payment_ts_utc"), ("roas", "roas"),
    ("cost_per_payment_event_krw", "cost_per_payment_event_krw"),
    ("payment_events_per_attributed_post", "payment_events_per_attributed_post"),
    ("has_positive_net_payment", "has_positive_net_payment"), ("is_roas_over_1x", "is_roas_over_1x"),
    ("is_roas_over_2x", "is_roas_over_2x"),
    ("included_in_campaign_roi_review", "included_in_campaign_roi_review"),
    ("roas_performance_tier", "roas_performance_tier"),
]


def campaign_view(roi: DataFrame) -> DataFrame:
    """The 33 business-facing campaign columns used by the question catalog."""
    return roi.select(*[F.col(src).alias(dst) for src, dst in CAMPAIGN_VIEW_COLUMNS])


def prediction_monitor(predictions: DataFrame, roi: DataFrame) -> DataFrame:
    """Every stored prediction beside the campaign's current ROAS and tier.

    The ROI side has one row per campaign (dimension grain), so the left join
    keeps exactly one output row per prediction. Campaign attributes ride
    along so the monitor questions need no further join.
    """
    actual = roi.select("campaign_id", "campaign_name", "region", "category", "objective",
                        "campaign_budget_krw", F.col("roas").alias("actual_roas"),
                        "net_payment_amount_krw", "payment_events",
                        F.col("roas_performance_tier").alias("actual_roas_performance_tier"))
    err = F.col("actual_roas") - F.col("predicted_roas")
    return (predictions.join(actual, "campaign_id", "left")
            .select("scoring_snapshot_date", "campaign_id", "model_name", "campaign_name", "region",
                    "category", "objective", "campaign_budget_krw", "predicted_roas", "actual_roas",
                    err.alias("roas_prediction_error"), F.abs(err).alias("absolute_roas_prediction_error"),
                    "net_payment_amount_krw", "payment_events", "actual_roas_performance_tier",
                    "prediction_reason", "training_rows_used", "prediction_generated_at_utc"))


def monitor_summary(monitor: DataFrame) -> DataFrame:
    """One row over every monitored prediction; measures rounded to 4 places."""
    agg = monitor.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("scoring_snapshot_date").alias("min_snapshot_date"),
        F.max("scoring_snapshot_date").alias("max_snapshot_date"),
        F.avg("absolute_roas_prediction_error").alias("mae"),
        F.avg("roas_prediction_error").alias("bias"),
        F.min("predicted_roas").alias("predicted_roas_min"),
        F.avg("predicted_roas").alias("predicted_roas_avg"),
        F.max("predicted_roas").alias("predicted_roas_max"))
    return agg.select("rows", "min_snapshot_date", "max_snapshot_date",
                      *[round_exact(c, 4).alias(c) for c in
                        ("mae", "bias", "predicted_roas_min", "predicted_roas_avg", "predicted_roas_max")])


def prediction_drift(monitor: DataFrame) -> DataFrame:
    """Per snapshot and model: error against today's actual ROAS."""
    return monitor.groupBy("scoring_snapshot_date", "model_name").agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(F.col("roas_prediction_error").isNull()).alias("rows_without_actual"),
        F.avg("absolute_roas_prediction_error").alias("mae"),
        F.avg("roas_prediction_error").alias("bias"))


def prediction_snapshot_summary(predictions: DataFrame) -> DataFrame:
    return predictions.groupBy("scoring_snapshot_date", "model_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("predicted_roas").alias("predicted_roas_min"),
        F.avg("predicted_roas").alias("predicted_roas_avg"),
        F.max("predicted_roas").alias("predicted_roas_max"))


def _signed() -> Column:
    amount = F.col("payment_amount_krw").cast("decimal(28,2)")
    return F.when(F.col("is_refunded"), -amount).otherwise(amount)


def campaign_payback(campaigns: DataFrame, payments: DataFrame) -> DataFrame:
    """Per campaign, the first UTC day on which its net payments so far cover the budget.

    Payments are first added up by day, so a campaign's window holds at most
    one row for each day. Later refunds leave the day but undo the cover.
    """
    budgets = campaigns.select("campaign_id", "campaign_budget_krw", "start_date")
    days = payments.groupBy("campaign_id", F.to_date("event_ts").alias("day")).agg(F.sum(_signed()).alias("net"))
    so_far = F.sum("net").over(Window.partitionBy("campaign_id").orderBy("day"))
    covered = (F.col("campaign_budget_krw") > 0) & (F.col("so_far") >= F.col("campaign_budget_krw"))
    paid = days.withColumn("so_far", so_far).join(budgets.drop("start_date"), "campaign_id").groupBy("campaign_id").agg(
        F.min(F.when(covered, F.col("day"))).alias("payback_date"), F.sum("net").alias("net"))
    net = F.coalesce("net", F.lit(0)).cast("decimal(38,2)")
    return budgets.join(paid, "campaign_id", "left").select(
        "campaign_id", "campaign_budget_krw", "payback_date", F.date_diff("payback_date", "start_date").alias("days_to_payback"),
        net.alias("net_payment_amount_krw"),
        F.when(F.col("campaign_budget_krw") != 0, net >= F.col("campaign_budget_krw")).alias("is_covered"))


def creator_payments(attributions: DataFrame, payments: DataFrame) -> DataFrame:
    """Per creator, what the attributed posts earned; a payment belongs to the creator of its attribution.

    Payments are added up by attribution before they meet the attributions,
    so they don't multiply with a creator's posts.
    """
    key, amount = "post_campaign_attribution_id", F.col("payment_amount_krw").cast("decimal(28,2)")
    paid = payments.groupBy(key).agg(F.count("*").alias("events"), count_if(F.col("is_refunded")).alias("refunds"),
                                     F.sum(amount).alias("gross"), F.sum(_signed()).alias("net"))
    posts = attributions.select(key, "creator_username", "post_id", "campaign_id").join(paid, key, "left")
    money = {name: F.coalesce(F.sum(source), F.lit(0)).cast("decimal(38,2)") for name, source in (
        ("gross_payment_amount_krw", "gross"), ("net_payment_amount_krw", "net"))}
    return posts.groupBy("creator_username").agg(
        F.count_distinct("post_id").alias("attributed_posts"), F.count_distinct("campaign_id").alias("campaigns"),
        F.count_distinct(F.when(F.col("events") > 0, F.col("post_id"))).alias("paying_posts"),
        *(F.coalesce(F.sum(source), F.lit(0)).alias(name) for name, source in (("payment_events", "events"), ("refunded_events", "refunds"))),
        *(value.alias(name) for name, value in money.items())).withColumn(
        "net_per_post_krw", F.col("net_payment_amount_krw").cast("double") / F.col("attributed_posts"))
