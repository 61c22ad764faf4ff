"""ROAS models: feature sets, encoder, leave-one-out candidates, comparison and scoring jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlens.operators import features as feat
from creatorlens.operators import marts, quality, regression
from creatorlens.operators.versions import VersionedTable
from creatorlens.plans.campaigns import CAMPAIGN_ROI_SQL_BODY, roi_frame
from creatorlens.session import materialize, shared_scratch
from creatorlens.sources.logs import append_log
from creatorlens.sources.tables import SCHEMAS, Tables

LOG = logging.getLogger(__name__)
DEFAULT_AS_OF = "2025-12-29"
DEFAULT_NOW = "2025-12-29T22:00:00Z"
PREDICTION_COLUMNS = [f.name for f in SCHEMAS["roas_predictions"].fields]


def training_frame(spark: SparkSession, base: str) -> DataFrame:
    """Training rows, written once per job: model fitting reads them several times."""
    return materialize(feat.training_set(roi_frame(spark, base)), "training")


def training_set(spark: SparkSession, base: str) -> DataFrame:
    return training_frame(spark, base)


def scoring_set(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return feat.scoring_set(roi_frame(spark, base), as_of)


def fit_encoder(spark: SparkSession, base: str) -> DataFrame:
    return feat.fit_encoder_stats(feat.labelled(training_frame(spark, base)))


def loo_baselines(spark: SparkSession, base: str) -> DataFrame:
    train = training_frame(spark, base)
    feat.require_rows(train, 2, "leave-one-out baselines")
    return feat.loo_baselines(train)


def fit_linear_roas(spark: SparkSession, base: str) -> DataFrame:
    encoder, coef = regression.fit_linear(training_frame(spark, base))
    return regression.coefficient_frame(spark, encoder, coef)


def fit_ridge_roas(spark: SparkSession, base: str, alpha: float = 1.0) -> DataFrame:
    encoder, coef = regression.fit_ridge(training_frame(spark, base), alpha)
    return regression.coefficient_frame(spark, encoder, coef)


def loo_linear(spark: SparkSession, base: str) -> DataFrame:
    return regression.loo_regression(training_frame(spark, base), "linear")


def loo_ridge(spark: SparkSession, base: str, alpha: float = 1.0) -> DataFrame:
    return regression.loo_regression(training_frame(spark, base), "ridge", alpha)


def loo_knn(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    return regression.loo_knn(training_frame(spark, base), k)


def candidate_predictions(train: DataFrame) -> DataFrame:
    """Held-out predictions of the five candidate models, one row per (model, campaign)."""
    baselines = feat.loo_baselines(train)
    parts = [
        baselines.select(F.lit(feat.GLOBAL_MEAN_MODEL).alias("model_name"), "campaign_id", "actual_roas",
                         F.col("loo_global").alias("predicted_roas")),
        baselines.select(F.lit(feat.OBJECTIVE_MEAN_MODEL).alias("model_name"), "campaign_id", "actual_roas",
                         F.col("loo_objective").alias("predicted_roas")),
        regression.loo_regression(train, "linear").select(F.lit(feat.LINEAR_MODEL).alias("model_name"), "*"),
        regression.loo_regression(train, "ridge").select(F.lit(feat.RIDGE_MODEL).alias("model_name"), "*"),
        regression.loo_knn(train).select(F.lit(feat.KNN_MODEL).alias("model_name"), "*"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def model_metrics(spark: SparkSession, base: str) -> DataFrame:
    train = training_frame(spark, base)
    feat.require_rows(train, 2, "model metrics")
    return feat.regression_metrics(candidate_predictions(train))


def compare_models(spark: SparkSession, base: str) -> DataFrame:
    train = training_frame(spark, base)
    feat.require_rows(train, 3, "model comparison")
    return feat.compare_models(feat.regression_metrics(candidate_predictions(train)))


def train_and_save_linear(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The training job: compare the candidates, log the comparison, and save the linear model with its encoder.

    The linear model is the one served whichever candidate ranks first. The
    model and the run log lie under ``out``, or a fresh folder on the
    session's shared storage. Returns the saved model, read back, as one row;
    its coefficients are rounded to 6 places there only.
    """
    root = out or shared_scratch(spark, "linear-model")
    train = training_frame(spark, base)
    rows = feat.require_rows(train, 3, "model training")
    comparison = feat.compare_models(feat.regression_metrics(candidate_predictions(train)))
    append_log(comparison.withColumn("logged_at", F.current_timestamp()), f"{root}/comparisons")
    encoder, coef = regression.fit_linear(train)
    regression.save_model(spark, f"{root}/model", feat.LINEAR_MODEL, encoder, coef)
    encoder, coef = regression.load_model(spark, f"{root}/model", feat.LINEAR_MODEL)
    row = (feat.LINEAR_MODEL, rows, encoder.categorical, encoder.numeric, encoder.vocab, encoder.means, encoder.stds,
           [round(float(c), 6) for c in coef])
    return spark.createDataFrame([row], (
        "model_name string, training_rows_used long, categorical_features array<string>, numeric_features array<string>, "
        "categories_by_feature map<string,array<string>>, numeric_means array<double>, numeric_stds array<double>, "
        "coefficients array<double>"))


def score_linear_model(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF,
                       model_path: str | None = None) -> DataFrame:
    """Fit, save, reload (checking its name) and apply the linear model to the scoring rows."""
    train = training_frame(spark, base)
    encoder, coef = regression.fit_linear(train)
    path = model_path or shared_scratch(spark, "model")
    regression.save_model(spark, path, feat.LINEAR_MODEL, encoder, coef)
    encoder, coef = regression.load_model(spark, path, feat.LINEAR_MODEL)
    return regression.score_linear(feat.scoring_set(roi_frame(spark, base), as_of), encoder, coef)


def new_baseline_predictions(spark: SparkSession, base: str, as_of: str, now: str) -> DataFrame:
    train = feat.labelled(training_frame(spark, base))
    scoring = feat.scoring_set(roi_frame(spark, base), as_of)
    if train.isEmpty() or scoring.isEmpty():
        raise ValueError("daily scoring needs training rows with a label and scoring rows")
    return feat.score_group_mean(train, scoring, F.lit(now).cast("timestamp")).select(*PREDICTION_COLUMNS)


def daily_roas_scoring(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF, now: str = DEFAULT_NOW,
                       out: str | None = None) -> DataFrame:
    """Daily job: gate on data quality, score with the objective-mean baseline, replace the slice.

    Only the files of the (as_of, model) slice of the stored predictions are
    replaced. The table lies under ``out``, or a fresh folder on the session's
    shared storage, and the next day's run starts from it. The
    monitor is rebuilt from the stored table and its summary is logged.
    """
    t = Tables(spark, base)
    quality.require_pass(quality.quality_report(t))
    fresh = new_baseline_predictions(spark, base, as_of, now)
    predictions = VersionedTable(out or shared_scratch(spark, "predictions"), ("scoring_snapshot_date", "model_name"), parts=None)
    if predictions.current(spark) is None:
        predictions.write(t.roas_predictions)
    fresh = materialize(fresh, "predictions-of-the-day")
    predictions.change(fresh, lambda _: fresh)
    stored = predictions.read(spark)
    monitor = marts.prediction_monitor(stored, roi_frame(spark, base))
    summary = marts.monitor_summary(monitor).first()
    LOG.info("daily_roas_scoring as_of=%s monitor_summary=%s", as_of, summary.asDict())
    return stored


# DuckDB statement over the stored tables that states the training rows, used as a test.
TRAINING_SET_SQL = CAMPAIGN_ROI_SQL_BODY + """
SELECT campaign_id, region, category, objective, campaign_budget_krw, duration_days, attributed_posts,
       distinct_posts, distinct_creators, paid_partnership_posts, avg_observed_engagement_count,
       high_engagement_posts, viral_engagement_posts,
       paid_partnership_posts::DOUBLE / nullif(attributed_posts, 0) AS paid_partnership_post_rate,
       high_engagement_posts::DOUBLE / nullif(attributed_posts, 0) AS high_engagement_post_rate,
       viral_engagement_posts::DOUBLE / nullif(attributed_posts, 0) AS viral_engagement_post_rate,
       distinct_creators::DOUBLE / nullif(attributed_posts, 0) AS creator_diversity_rate,
       payment_events AS label_payment_events, net_payment_amount_krw AS label_net_payment_amount_krw,
       roas AS label_roas, roas_performance_tier AS label_roas_performance_tier,
       is_roas_over_1x AS label_is_roas_over_1x, has_positive_net_payment AS label_has_positive_net_payment
FROM roi
WHERE included_in_campaign_roi_review
"""

FIT_ENCODER_SQL = "WITH train AS (" + TRAINING_SET_SQL + """ AND roas IS NOT NULL), numeric AS (
    UNPIVOT (SELECT coalesce(campaign_budget_krw, 0)::DOUBLE AS campaign_budget_krw,
                    coalesce(duration_days, 0)::DOUBLE AS duration_days,
                    coalesce(attributed_posts, 0)::DOUBLE AS attributed_posts,
                    coalesce(distinct_posts, 0)::DOUBLE AS distinct_posts,
                    coalesce(distinct_creators, 0)::DOUBLE AS distinct_creators,
                    coalesce(paid_partnership_posts, 0)::DOUBLE AS paid_partnership_posts,
                    coalesce(avg_observed_engagement_count, 0)::DOUBLE AS avg_observed_engagement_count,
                    coalesce(high_engagement_posts, 0)::DOUBLE AS high_engagement_posts,
                    coalesce(viral_engagement_posts, 0)::DOUBLE AS viral_engagement_posts,
                    coalesce(paid_partnership_post_rate, 0)::DOUBLE AS paid_partnership_post_rate,
                    coalesce(high_engagement_post_rate, 0)::DOUBLE AS high_engagement_post_rate,
                    coalesce(viral_engagement_post_rate, 0)::DOUBLE AS viral_engagement_post_rate,
                    coalesce(creator_diversity_rate, 0)::DOUBLE AS creator_diversity_rate FROM train)
    ON COLUMNS(*) INTO NAME feature VALUE v
), categorical AS (
    UNPIVOT (SELECT coalesce(region, '') AS region, coalesce(category, '') AS category,
                    coalesce(objective, '') AS objective FROM train)
    ON COLUMNS(*) INTO NAME feature VALUE v
)
SELECT feature, 'numeric' AS kind, avg(v) AS mean,
       CASE WHEN stddev_pop(v) = 0 THEN 1.0 ELSE stddev_pop(v) END AS stddev, NULL::VARCHAR[] AS vocabulary
FROM numeric GROUP BY feature
UNION ALL
SELECT feature, 'categorical', NULL::DOUBLE, NULL::DOUBLE, list(DISTINCT v ORDER BY v)
FROM categorical GROUP BY feature
"""

LOO_BASELINES_SQL = "WITH train AS (" + TRAINING_SET_SQL + """ AND roas IS NOT NULL),
totals AS (SELECT sum(label_roas) AS s, count(*) AS n FROM train),
by_objective AS (SELECT objective, sum(label_roas) AS os, count(*) AS on_ FROM train GROUP BY objective)
SELECT t.campaign_id, t.objective, t.label_roas AS actual_roas,
       (g.s - t.label_roas) / (g.n - 1) AS loo_global,
       CASE WHEN o.on_ > 1 THEN (o.os - t.label_roas) / (o.on_ - 1)
            ELSE (g.s - t.label_roas) / (g.n - 1) END AS loo_objective
FROM train t, totals g
LEFT JOIN by_objective o ON t.objective IS NOT DISTINCT FROM o.objective
"""

SCORING_SET_SQL = "SELECT DATE '2025-12-29' AS scoring_snapshot_date, * EXCLUDE (" + ", ".join(
    label for _, label in feat.LABEL_COLUMNS) + ") FROM (" + TRAINING_SET_SQL + ")"

DAILY_ROAS_SCORING_SQL = "WITH in_review AS (" + TRAINING_SET_SQL + """),
train AS (SELECT * FROM in_review WHERE label_roas IS NOT NULL),
overall AS (SELECT avg(label_roas) AS mean, count(*) AS n FROM train),
by_objective AS (SELECT objective, avg(label_roas) AS mean FROM train GROUP BY objective),
fresh AS (
    SELECT DATE '2025-12-29' AS scoring_snapshot_date, s.campaign_id,
           'objective_mean_roas_baseline_v1' AS model_name, coalesce(o.mean, g.mean) AS predicted_roas,
           CASE WHEN o.mean IS NOT NULL THEN 'objective_mean:' || s.objective ELSE 'global_mean_fallback' END
               AS prediction_reason,
           g.n::INT AS training_rows_used, '2025-12-29 22:00:00+00'::TIMESTAMPTZ AS prediction_generated_at_utc
    FROM in_review s CROSS JOIN overall g LEFT JOIN by_objective o ON s.objective = o.objective
)
SELECT scoring_snapshot_date, campaign_id, model_name, predicted_roas, prediction_reason, training_rows_used,
       prediction_generated_at_utc
FROM roas_predictions
WHERE NOT coalesce(scoring_snapshot_date = DATE '2025-12-29' AND model_name = 'objective_mean_roas_baseline_v1',
                   false)
UNION ALL
SELECT * FROM fresh
"""
