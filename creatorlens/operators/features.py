"""ROAS feature sets, the feature encoder, baselines and model metrics.

Training and scoring rows are campaigns in review (campaign grain). Every
pass over rows is a Spark aggregate; only per-feature statistics, never rows,
reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creatorlens.functions.columns import safe_div

CATEGORICAL_FEATURES = ["region", "category", "objective"]
NUMERIC_FEATURES = [
    "campaign_budget_krw", "duration_days", "attributed_posts", "distinct_posts", "distinct_creators",
    "paid_partnership_posts", "avg_observed_engagement_count", "high_engagement_posts", "viral_engagement_posts",
    "paid_partnership_post_rate", "high_engagement_post_rate", "viral_engagement_post_rate",
    "creator_diversity_rate",
]
LABEL_COLUMNS = [
    ("payment_events", "label_payment_events"), ("net_payment_amount_krw", "label_net_payment_amount_krw"),
    ("roas", "label_roas"), ("roas_performance_tier", "label_roas_performance_tier"),
    ("is_roas_over_1x", "label_is_roas_over_1x"), ("has_positive_net_payment", "label_has_positive_net_payment"),
]

GLOBAL_MEAN_MODEL = "global_mean_baseline_v1"
OBJECTIVE_MEAN_MODEL = "objective_mean_roas_baseline_v1"
LINEAR_MODEL = "linear_regression_numpy_v1"
RIDGE_MODEL = "ridge_regression_numpy_v1"
KNN_MODEL = "knn_regression_numpy_v1"
CANDIDATE_ORDER = [GLOBAL_MEAN_MODEL, OBJECTIVE_MEAN_MODEL, LINEAR_MODEL, RIDGE_MODEL, KNN_MODEL]


def feature_columns(roi: DataFrame) -> list[Column]:
    posts = "attributed_posts"
    return [
        "campaign_id", *CATEGORICAL_FEATURES, *NUMERIC_FEATURES[:9],
        safe_div("paid_partnership_posts", posts).alias("paid_partnership_post_rate"),
        safe_div("high_engagement_posts", posts).alias("high_engagement_post_rate"),
        safe_div("viral_engagement_posts", posts).alias("viral_engagement_post_rate"),
        safe_div("distinct_creators", posts).alias("creator_diversity_rate"),
    ]


def training_set(roi: DataFrame) -> DataFrame:
    """Campaigns in review with categorical, numeric and rate features and outcome labels."""
    rows = roi.where(F.col("included_in_campaign_roi_review"))
    return rows.select(*feature_columns(rows), *[F.col(src).alias(dst) for src, dst in LABEL_COLUMNS])


def scoring_set(roi: DataFrame, as_of: str) -> DataFrame:
    """The training campaigns and features for a snapshot date, without labels."""
    rows = roi.where(F.col("included_in_campaign_roi_review"))
    return rows.select(F.lit(as_of).cast("date").alias("scoring_snapshot_date"), *feature_columns(rows))


def labelled(train: DataFrame) -> DataFrame:
    return train.where(F.col("label_roas").isNotNull())


@dataclass
class Encoder:
    """Numeric means and population deviations (0 becomes 1) and sorted vocabularies."""

    means: list[float]
    stds: list[float]
    vocab: dict[str, list[str]]
    numeric: list[str] = field(default_factory=lambda: list(NUMERIC_FEATURES))
    categorical: list[str] = field(default_factory=lambda: list(CATEGORICAL_FEATURES))

    @property
    def names(self) -> list[str]:
        return (["intercept"] + list(self.numeric)
                + [f"{c}={level}" for c in self.categorical for level in self.vocab[c]])

    def to_dict(self) -> dict:
        return {"numeric_features": self.numeric, "numeric_means": self.means, "numeric_stds": self.stds,
                "categories_by_feature": {c: self.vocab[c] for c in self.categorical}}

    @classmethod
    def from_dict(cls, d: dict) -> Encoder:
        cats = d["categories_by_feature"]
        return cls([float(x) for x in d["numeric_means"]], [float(x) for x in d["numeric_stds"]],
                   {k: [str(v) for v in vals] for k, vals in cats.items()}, list(d["numeric_features"]),
                   list(cats))

    def design(self) -> list[Column]:
        """Design-matrix columns as Column expressions (nulls as 0, unseen level all zeros)."""
        cols = [F.lit(1.0)]
        for name, m, s in zip(self.numeric, self.means, self.stds):
            cols.append((F.coalesce(F.col(name).cast("double"), F.lit(0.0)) - F.lit(m)) / F.lit(s))
        for c in self.categorical:
            value = F.coalesce(F.col(c), F.lit(""))
            cols.extend(F.when(value == F.lit(level), 1.0).otherwise(0.0) for level in self.vocab[c])
        return cols


def numeric_value(name: str) -> Column:
    return F.coalesce(F.col(name).cast("double"), F.lit(0.0))


def fit_encoder_stats(train: DataFrame) -> DataFrame:
    """One row per feature: numeric mean and deviation, or categorical vocabulary."""
    aggs = []
    for n in NUMERIC_FEATURES:
        aggs += [F.avg(numeric_value(n)).alias(f"m|{n}"), F.stddev_pop(numeric_value(n)).alias(f"s|{n}")]
    for c in CATEGORICAL_FEATURES:
        aggs.append(F.sort_array(F.collect_set(F.coalesce(F.col(c), F.lit("")))).alias(f"v|{c}"))
    row = train.agg(*aggs)
    numeric = [F.struct(F.lit(n).alias("feature"), F.lit("numeric").alias("kind"), F.col(f"`m|{n}`").alias("mean"),
                        F.when(F.col(f"`s|{n}`") == 0, F.lit(1.0)).otherwise(F.col(f"`s|{n}`")).alias("stddev"),
                        F.lit(None).cast("array<string>").alias("vocabulary")) for n in NUMERIC_FEATURES]
    categorical = [F.struct(F.lit(c).alias("feature"), F.lit("categorical").alias("kind"),
                            F.lit(None).cast("double").alias("mean"), F.lit(None).cast("double").alias("stddev"),
                            F.col(f"`v|{c}`").alias("vocabulary")) for c in CATEGORICAL_FEATURES]
    return row.select(F.explode(F.array(*numeric, *categorical)).alias("f")).select("f.*")


def fit_encoder(train: DataFrame) -> Encoder:
    """Collect the encoder statistics: 16 small rows, bounded by the feature count."""
    stats = {r.feature: r for r in fit_encoder_stats(train).collect()}
    return Encoder([float(stats[n].mean) for n in NUMERIC_FEATURES], [float(stats[n].stddev) for n in NUMERIC_FEATURES],
                   {c: list(stats[c].vocabulary) for c in CATEGORICAL_FEATURES})


def loo_baselines(train: DataFrame) -> DataFrame:
    """Leave-one-out global mean and objective mean of the other rows.

    Global and per-objective sums and counts are aggregates joined back by
    key (one row globally, one per objective), so no row is compared with
    another.
    """
    rows = labelled(train).select("campaign_id", "objective", F.col("label_roas").alias("actual_roas"))
    total = rows.agg(F.sum("actual_roas").alias("_s"), F.count(F.lit(1)).alias("_n"))
    s, n = total.select("_s").scalar(), total.select("_n").scalar()
    by_obj = rows.groupBy("objective").agg(F.sum("actual_roas").alias("_os"), F.count(F.lit(1)).alias("_on"))
    loo_global = (s - F.col("actual_roas")) / (n - 1)
    loo_obj = F.when(F.col("_on") > 1, (F.col("_os") - F.col("actual_roas")) / (F.col("_on") - 1)).otherwise(loo_global)
    return (rows.join(by_obj, rows["objective"].eqNullSafe(by_obj["objective"]), "left").drop(by_obj["objective"])
            .select("campaign_id", "objective", "actual_roas", loo_global.alias("loo_global"),
                    loo_obj.alias("loo_objective")))


def require_rows(train: DataFrame, minimum: int, what: str) -> int:
    n = labelled(train).count()
    if n < minimum:
        raise ValueError(f"{what} needs at least {minimum} training rows with a label, found {n}")
    return n


def regression_metrics(predictions: DataFrame, by: str = "model_name") -> DataFrame:
    """Rows, MAE, RMSE and bias (predicted minus actual) per model."""
    diff = F.col("predicted_roas") - F.col("actual_roas")
    return predictions.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.abs(diff)).alias("mae"),
        F.sqrt(F.avg(diff * diff)).alias("rmse"), F.avg(diff).alias("bias"))


def compare_models(metrics: DataFrame) -> DataFrame:
    """Rank candidates by MAE, then RMSE, then candidate order; deltas against the objective mean."""
    order_of = F.array_position(F.array(*[F.lit(m) for m in CANDIDATE_ORDER]), F.col("model_name"))
    # One row per candidate model: a five-row frame.
    w = Window.orderBy(F.col("mae").asc(), F.col("rmse").asc(), order_of.asc())
    baseline = metrics.where(F.col("model_name") == OBJECTIVE_MEAN_MODEL)
    base_mae, base_rmse = baseline.select("mae").scalar(), baseline.select("rmse").scalar()
    ranked = metrics.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.select("rank", "model_name", "mae", "rmse", (F.col("rank") == 1).alias("is_best"),
                         (F.col("mae") - base_mae).alias("mae_delta_vs_baseline"),
                         (F.col("rmse") - base_rmse).alias("rmse_delta_vs_baseline"))


def score_group_mean(train: DataFrame, scoring: DataFrame, now: Column,
                     model_name: str = OBJECTIVE_MEAN_MODEL) -> DataFrame:
    """Predict the objective's mean training label, else the global mean."""
    rows = labelled(train)
    means = rows.groupBy("objective").agg(F.avg("label_roas").alias("_obj_mean"))
    total = rows.agg(F.avg("label_roas").alias("_g"), F.count(F.lit(1)).alias("_n"))
    global_mean, n = total.select("_g").scalar(), total.select("_n").scalar()
    # One row per objective value.
    joined = scoring.join(F.broadcast(means), "objective", "left")
    has_obj = F.col("_obj_mean").isNotNull()
    return joined.select(
        "scoring_snapshot_date", "campaign_id", F.lit(model_name).alias("model_name"),
        F.when(has_obj, F.col("_obj_mean")).otherwise(global_mean).alias("predicted_roas"),
        F.when(has_obj, F.concat(F.lit("objective_mean:"), F.col("objective")))
        .otherwise(F.lit("global_mean_fallback")).alias("prediction_reason"),
        n.cast("int").alias("training_rows_used"),
        now.alias("prediction_generated_at_utc"))
