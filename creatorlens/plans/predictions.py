"""Prediction monitor and the monitor questions.

The monitor puts every stored prediction beside the campaign's current ROAS.
The questions read its latest snapshot (the greatest date over the whole
monitor) or all of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creatorlens.operators import insights, marts
from creatorlens.plans.campaigns import CAMPAIGN_ROI_SQL_BODY, roi_frame
from creatorlens.sources.tables import Tables

MONITOR_COLUMNS = [
    "scoring_snapshot_date", "campaign_id", "model_name", "predicted_roas", "actual_roas",
    "actual_roas_performance_tier", "roas_prediction_error", "absolute_roas_prediction_error",
]


def monitor_frame(spark: SparkSession, base: str, predictions: DataFrame | None = None) -> DataFrame:
    preds = predictions if predictions is not None else Tables(spark, base).roas_predictions
    return marts.prediction_monitor(preds, roi_frame(spark, base))


def prediction_monitor(spark: SparkSession, base: str) -> DataFrame:
    return monitor_frame(spark, base).select(*MONITOR_COLUMNS)


def monitor_summary(spark: SparkSession, base: str) -> DataFrame:
    return marts.monitor_summary(monitor_frame(spark, base))


def worst_predictions(spark: SparkSession, base: str) -> DataFrame:
    return insights.worst_predictions(monitor_frame(spark, base))


def prediction_drift_by_snapshot(spark: SparkSession, base: str) -> DataFrame:
    return marts.prediction_drift(monitor_frame(spark, base))


def prediction_snapshot_summary(spark: SparkSession, base: str) -> DataFrame:
    return marts.prediction_snapshot_summary(Tables(spark, base).roas_predictions)


def largest_errors(spark: SparkSession, base: str) -> DataFrame:
    return insights.largest_errors(monitor_frame(spark, base))


def under_predicted(spark: SparkSession, base: str) -> DataFrame:
    return insights.under_predicted(monitor_frame(spark, base))


def actual_vs_predicted(spark: SparkSession, base: str) -> DataFrame:
    return insights.actual_vs_predicted(monitor_frame(spark, base))


def model_error(spark: SparkSession, base: str) -> DataFrame:
    return insights.model_error(monitor_frame(spark, base))


def errors_with_tier(spark: SparkSession, base: str) -> DataFrame:
    return insights.errors_with_tier(monitor_frame(spark, base))


def mae_by_objective(spark: SparkSession, base: str) -> DataFrame:
    return insights.mae_by_objective(monitor_frame(spark, base))


def errors_over_threshold(spark: SparkSession, base: str, threshold: float = 0.05) -> DataFrame:
    return insights.errors_over_threshold(monitor_frame(spark, base), threshold)


def error_by_tier(spark: SparkSession, base: str) -> DataFrame:
    return insights.error_by_tier(monitor_frame(spark, base))


# DuckDB statements that state what the monitor queries return, used as tests.

MONITOR_SQL_BODY = CAMPAIGN_ROI_SQL_BODY + """
, monitor AS (
    SELECT p.scoring_snapshot_date, p.campaign_id, p.model_name, r.campaign_name, r.objective, p.predicted_roas,
           r.roas AS actual_roas, r.roas_performance_tier AS actual_roas_performance_tier,
           r.roas - p.predicted_roas AS roas_prediction_error,
           abs(r.roas - p.predicted_roas) AS absolute_roas_prediction_error
    FROM roas_predictions p LEFT JOIN roi r USING (campaign_id)
), latest AS (
    SELECT * FROM monitor WHERE scoring_snapshot_date = (SELECT max(scoring_snapshot_date) FROM monitor)
)
"""

PREDICTION_MONITOR_SQL = MONITOR_SQL_BODY + """
SELECT scoring_snapshot_date, campaign_id, model_name, predicted_roas, actual_roas, actual_roas_performance_tier,
       roas_prediction_error, absolute_roas_prediction_error
FROM monitor
"""

MONITOR_SUMMARY_SQL = MONITOR_SQL_BODY + """
SELECT count(*)::BIGINT AS rows, min(scoring_snapshot_date) AS min_snapshot_date,
       max(scoring_snapshot_date) AS max_snapshot_date,
       round(avg(absolute_roas_prediction_error)::DECIMAL(38,18), 4)::DOUBLE AS mae,
       round(avg(roas_prediction_error)::DECIMAL(38,18), 4)::DOUBLE AS bias,
       round(min(predicted_roas)::DECIMAL(38,18), 4)::DOUBLE AS predicted_roas_min,
       round(avg(predicted_roas)::DECIMAL(38,18), 4)::DOUBLE AS predicted_roas_avg,
       round(max(predicted_roas)::DECIMAL(38,18), 4)::DOUBLE AS predicted_roas_max
FROM monitor
"""

WORST_PREDICTIONS_SQL = MONITOR_SQL_BODY + """
SELECT (row_number() OVER (ORDER BY absolute_roas_prediction_error DESC NULLS FIRST, scoring_snapshot_date,
                                    campaign_id, model_name))::INT AS rank,
       scoring_snapshot_date, campaign_id, model_name, predicted_roas, actual_roas, roas_prediction_error,
       absolute_roas_prediction_error
FROM monitor ORDER BY rank LIMIT 1000
"""

PREDICTION_DRIFT_BY_SNAPSHOT_SQL = MONITOR_SQL_BODY + """
SELECT scoring_snapshot_date, model_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE roas_prediction_error IS NULL)::BIGINT AS rows_without_actual,
       avg(absolute_roas_prediction_error) AS mae, avg(roas_prediction_error) AS bias
FROM monitor GROUP BY ALL
"""

PREDICTION_SNAPSHOT_SUMMARY_SQL = """
SELECT scoring_snapshot_date, model_name, count(*)::BIGINT AS rows, min(predicted_roas) AS predicted_roas_min,
       avg(predicted_roas) AS predicted_roas_avg, max(predicted_roas) AS predicted_roas_max
FROM roas_predictions GROUP BY ALL
"""

LARGEST_ERRORS_SQL = MONITOR_SQL_BODY + """
SELECT (row_number() OVER (ORDER BY absolute_roas_prediction_error DESC NULLS FIRST, campaign_id,
                                    model_name))::INT AS rank,
       campaign_id, model_name, campaign_name, actual_roas, predicted_roas, absolute_roas_prediction_error
FROM latest ORDER BY rank LIMIT 5
"""

UNDER_PREDICTED_SQL = MONITOR_SQL_BODY + """
SELECT (row_number() OVER (ORDER BY roas_prediction_error DESC, campaign_id, model_name))::INT AS rank,
       campaign_id, model_name, campaign_name, actual_roas, predicted_roas, roas_prediction_error
FROM latest WHERE roas_prediction_error > 0
"""

ACTUAL_VS_PREDICTED_SQL = MONITOR_SQL_BODY + """
SELECT objective, count(*)::BIGINT AS campaign_count, avg(actual_roas) AS avg_actual_roas,
       avg(predicted_roas) AS avg_predicted_roas, avg(roas_prediction_error) AS avg_roas_prediction_error
FROM latest GROUP BY objective
"""

MODEL_ERROR_SQL = MONITOR_SQL_BODY + """
SELECT model_name, count(*)::BIGINT AS prediction_rows, avg(absolute_roas_prediction_error) AS mae,
       avg(roas_prediction_error) AS bias
FROM latest GROUP BY model_name
"""

ERRORS_WITH_TIER_SQL = MONITOR_SQL_BODY + """
SELECT (row_number() OVER (ORDER BY l.absolute_roas_prediction_error DESC NULLS FIRST, l.campaign_id,
                                    l.model_name))::INT AS rank,
       l.campaign_id, l.model_name, l.campaign_name, v.roas_performance_tier, l.actual_roas, l.predicted_roas,
       l.absolute_roas_prediction_error
FROM latest l JOIN view v USING (campaign_id) ORDER BY rank LIMIT 10
"""

MAE_BY_OBJECTIVE_SQL = MONITOR_SQL_BODY + """
SELECT (row_number() OVER (ORDER BY avg(absolute_roas_prediction_error) DESC NULLS FIRST, objective))::INT
           AS rank,
       objective, count(*)::BIGINT AS campaign_count, avg(absolute_roas_prediction_error) AS mae
FROM latest GROUP BY objective
"""

ERRORS_OVER_THRESHOLD_SQL = MONITOR_SQL_BODY + """
SELECT l.campaign_id, l.model_name, l.campaign_name, v.roas_performance_tier, l.absolute_roas_prediction_error
FROM latest l JOIN view v USING (campaign_id) WHERE l.absolute_roas_prediction_error >= 0.05
"""

ERROR_BY_TIER_SQL = MONITOR_SQL_BODY + """
SELECT v.roas_performance_tier, count(*)::BIGINT AS campaign_count, avg(l.absolute_roas_prediction_error) AS mae,
       avg(l.roas_prediction_error) AS bias
FROM latest l JOIN view v USING (campaign_id) GROUP BY v.roas_performance_tier
"""
