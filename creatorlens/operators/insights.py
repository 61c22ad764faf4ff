"""The curated business questions over the creator view, campaign view and monitor.

Each question is a ``DataFrame -> DataFrame`` function with its thresholds as
arguments. Orderings spell out where nulls go (descending puts nulls first) and
always end on a key, so ties resolve the same way on every run. Capped
questions plan as a top-k; uncapped ones number rows with a distributed global
rank.

"Latest" means the greatest snapshot date over the whole monitor, found with
one global aggregate and applied as a scalar filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlens.functions.columns import add_rank


def _ranked(df: DataFrame, order, limit, cols) -> DataFrame:
    return add_rank(df, order, limit).select("rank", *cols)


# Creator questions

def creators_to_review(view: DataFrame, n: int = 20) -> DataFrame:
    rows = view.where(F.col("included_in_creator_review"))
    order = [F.col("sponsored_candidate_posts").desc_nulls_first(),
             F.col("sponsored_candidate_rate").desc_nulls_first(), F.col("creator_username").asc()]
    return _ranked(rows, order, n, ["creator_username", "sponsored_candidate_posts",
                                     "sponsored_candidate_rate", "included_in_creator_review"])


def creators_with_sponsored(view: DataFrame, n: int = 20, min_posts: int = 1) -> DataFrame:
    rows = view.where(F.col("sponsored_candidate_posts") >= min_posts)
    order = [F.col("sponsored_candidate_posts").desc_nulls_first(), F.col("creator_username").asc()]
    return _ranked(rows, order, n, ["creator_username", "sponsored_candidate_posts"])


def top_sponsored_rate(view: DataFrame, n: int = 10) -> DataFrame:
    order = [F.col("sponsored_candidate_rate").desc_nulls_first(), F.col("total_posts").desc_nulls_first(),
             F.col("creator_username").asc()]
    return _ranked(view, order, n, ["creator_username", "sponsored_candidate_rate", "total_posts"])


def top_hidden_likes(view: DataFrame, n: int = 10) -> DataFrame:
    order = [F.col("hidden_likes_rate").desc_nulls_first(), F.col("hidden_likes_posts").desc_nulls_first(),
             F.col("creator_username").asc()]
    return _ranked(view, order, n, ["creator_username", "hidden_likes_rate", "hidden_likes_posts"])


def top_commented(view: DataFrame, n: int = 10) -> DataFrame:
    order = [F.col("avg_comments_count").desc_nulls_first(), F.col("creator_username").asc()]
    return _ranked(view, order, n, ["creator_username", "avg_comments_count"])


def creators_with_signal(view: DataFrame, n: int = 20) -> DataFrame:
    rows = view.where(F.col("has_engagement_signal"))
    return _ranked(rows, [F.col("creator_username").asc()], n, ["creator_username", "has_engagement_signal"])


def organic_creators(view: DataFrame, min_posts: int = 2) -> DataFrame:
    rows = view.where((F.col("total_posts") >= min_posts) & (F.col("sponsored_candidate_posts") == 0))
    order = [F.col("total_posts").desc_nulls_first(), F.col("creator_username").asc()]
    return _ranked(rows, order, None, ["creator_username", "total_posts", "sponsored_candidate_posts"])


# Campaign questions

def top_roas(view: DataFrame, n: int = 5) -> DataFrame:
    order = [F.col("roas").desc_nulls_first(), F.col("net_payment_amount_krw").desc_nulls_first(),
             F.col("campaign_id").asc()]
    return _ranked(view, order, n, ["campaign_id", "campaign_name", "roas", "net_payment_amount_krw"])


def roas_by_objective(view: DataFrame) -> DataFrame:
    return view.groupBy("campaign_objective").agg(
        F.count(F.lit(1)).alias("campaign_count"),
        F.avg("roas").alias("avg_roas"),
        F.avg(F.col("net_payment_amount_krw").cast("double")).alias("avg_net_payment_amount_krw"))


def top_conversion_roas(view: DataFrame, n: int = 10, objective: str = "conversion") -> DataFrame:
    rows = view.where(F.col("campaign_objective") == objective)
    order = [F.col("roas").desc_nulls_first(), F.col("total_payment_events").desc_nulls_first(),
             F.col("campaign_id").asc()]
    return _ranked(rows, order, n, ["campaign_id", "campaign_name", "campaign_objective", "roas",
                                     "total_payment_events"])


def paying_review_campaigns(view: DataFrame) -> DataFrame:
    rows = view.where(F.col("has_positive_net_payment") & F.col("included_in_campaign_roi_review"))
    order = [F.col("roas").desc_nulls_first(), F.col("campaign_id").asc()]
    return _ranked(rows, order, None, ["campaign_id", "campaign_name", "roas", "has_positive_net_payment",
                                        "included_in_campaign_roi_review"])


def roas_by_objective_tier(view: DataFrame) -> DataFrame:
    return view.groupBy("campaign_objective", "roas_performance_tier").agg(
        F.count(F.lit(1)).alias("campaign_count"), F.avg("roas").alias("avg_roas"))


def review_by_region(view: DataFrame) -> DataFrame:
    return (view.where(F.col("included_in_campaign_roi_review")).groupBy("campaign_region")
            .agg(F.count(F.lit(1)).alias("review_campaign_count"), F.avg("roas").alias("avg_roas")))


# Monitor questions

def latest_snapshot(monitor: DataFrame) -> DataFrame:
    """Monitor rows at the greatest snapshot date of the whole monitor."""
    latest = monitor.agg(F.max("scoring_snapshot_date").alias("_latest"))
    # A one-row aggregate: broadcasting it is bounded by construction.
    return (monitor.join(F.broadcast(latest), F.col("scoring_snapshot_date") == F.col("_latest"))
            .drop("_latest"))


def largest_errors(monitor: DataFrame, n: int = 5) -> DataFrame:
    rows = latest_snapshot(monitor)
    order = [F.col("absolute_roas_prediction_error").desc_nulls_first(), F.col("campaign_id").asc(),
             F.col("model_name").asc()]
    return _ranked(rows, order, n, ["campaign_id", "model_name", "campaign_name", "actual_roas",
                                     "predicted_roas", "absolute_roas_prediction_error"])


def under_predicted(monitor: DataFrame) -> DataFrame:
    rows = latest_snapshot(monitor).where(F.col("roas_prediction_error") > 0)
    order = [F.col("roas_prediction_error").desc_nulls_first(), F.col("campaign_id").asc(),
             F.col("model_name").asc()]
    return _ranked(rows, order, None, ["campaign_id", "model_name", "campaign_name", "actual_roas",
                                        "predicted_roas", "roas_prediction_error"])


def actual_vs_predicted(monitor: DataFrame) -> DataFrame:
    rows = latest_snapshot(monitor)
    return rows.groupBy("objective").agg(
        F.count(F.lit(1)).alias("campaign_count"),
        F.avg("actual_roas").alias("avg_actual_roas"),
        F.avg("predicted_roas").alias("avg_predicted_roas"),
        F.avg("roas_prediction_error").alias("avg_roas_prediction_error"))


def model_error(monitor: DataFrame) -> DataFrame:
    return latest_snapshot(monitor).groupBy("model_name").agg(
        F.count(F.lit(1)).alias("prediction_rows"),
        F.avg("absolute_roas_prediction_error").alias("mae"),
        F.avg("roas_prediction_error").alias("bias"))


def _with_tier(rows: DataFrame) -> DataFrame:
    """Predictions of campaigns in the ROI mart, with the campaign's current tier."""
    return rows.withColumnRenamed("actual_roas_performance_tier", "roas_performance_tier").where(
        "roas_performance_tier is not null")


def errors_with_tier(monitor: DataFrame, n: int = 10) -> DataFrame:
    rows = _with_tier(latest_snapshot(monitor))
    order = [F.col("absolute_roas_prediction_error").desc_nulls_first(), F.col("campaign_id").asc(),
             F.col("model_name").asc()]
    return _ranked(rows, order, n, ["campaign_id", "model_name", "campaign_name", "roas_performance_tier",
                                     "actual_roas", "predicted_roas", "absolute_roas_prediction_error"])


def mae_by_objective(monitor: DataFrame) -> DataFrame:
    rows = latest_snapshot(monitor)
    agg = rows.groupBy("objective").agg(
        F.count(F.lit(1)).alias("campaign_count"),
        F.avg("absolute_roas_prediction_error").alias("mae"))
    order = [F.col("mae").desc_nulls_first(), F.col("objective").asc()]
    return _ranked(agg, order, None, ["objective", "campaign_count", "mae"])


def errors_over_threshold(monitor: DataFrame, threshold: float = 0.05) -> DataFrame:
    rows = latest_snapshot(monitor).where(F.col("absolute_roas_prediction_error") >= threshold)
    return _with_tier(rows).select("campaign_id", "model_name", "campaign_name",
                                         "roas_performance_tier", "absolute_roas_prediction_error")


def error_by_tier(monitor: DataFrame) -> DataFrame:
    rows = _with_tier(latest_snapshot(monitor))
    return rows.groupBy("roas_performance_tier").agg(
        F.count(F.lit(1)).alias("campaign_count"),
        F.avg("absolute_roas_prediction_error").alias("mae"),
        F.avg("roas_prediction_error").alias("bias"))


def worst_predictions(monitor: DataFrame, n: int = 1000) -> DataFrame:
    order = [F.col("absolute_roas_prediction_error").desc_nulls_first(), F.col("scoring_snapshot_date").asc(),
             F.col("campaign_id").asc(), F.col("model_name").asc()]
    return _ranked(monitor, order, n, ["scoring_snapshot_date", "campaign_id", "model_name", "predicted_roas",
                                        "actual_roas", "roas_prediction_error", "absolute_roas_prediction_error"])
