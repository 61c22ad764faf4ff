"""End-to-end jobs: marts, daily scoring, model files and JSON Lines logs."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from creatorlens.operators import quality
from creatorlens.plans import campaigns, models, posts
from creatorlens.sources.logs import append_log, read_log
from creatorlens.sources.tables import SCHEMAS, Tables
from tests.helpers import assert_matches_sql


def test_daily_scoring_replaces_only_its_slice(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "predictions-daily")
    stored = models.daily_roas_scoring(spark, sf001, as_of="2025-12-29", now="2025-12-29T22:00:00Z", out=out)
    before = Tables(spark, sf001).roas_predictions
    key = ["scoring_snapshot_date", "campaign_id", "model_name"]
    slice_ = (F.col("scoring_snapshot_date") == F.lit("2025-12-29").cast("date")) & (
        F.col("model_name") == "objective_mean_roas_baseline_v1")
    untouched = before.where(~slice_)
    assert untouched.exceptAll(stored.where(~slice_)).count() == 0
    assert stored.where(~slice_).count() == untouched.count()
    fresh = stored.where(slice_).collect()
    train = models.training_frame(spark, sf001).where(F.col("label_roas").isNotNull())
    means = {r.objective: r.m for r in train.groupBy("objective").agg(F.avg("label_roas").alias("m")).collect()}
    n = train.count()
    scoring = {r.campaign_id: r.objective for r in models.scoring_set(spark, sf001).collect()}
    assert {r.campaign_id for r in fresh} == set(scoring)
    for r in fresh:
        assert r.predicted_roas == pytest.approx(means[scoring[r.campaign_id]])
        assert r.prediction_reason == f"objective_mean:{scoring[r.campaign_id]}"
        assert r.training_rows_used == n
        assert r.prediction_generated_at_utc == dt.datetime(2025, 12, 29, 22, 0)
    assert stored.groupBy(*key).count().where("count > 1").count() == 0
    again = models.daily_roas_scoring(spark, sf001, as_of="2025-12-29", now="2025-12-29T22:00:00Z",
                                      out=os.path.join(scratch_dir, "predictions-again"))
    assert again.exceptAll(stored).count() == 0 and stored.exceptAll(again).count() == 0


def test_scoring_refuses_failing_quality(spark, odd):
    t = Tables(spark, odd)
    broken = {name: t[name] for name in ("ig_posts", "post_sources", "campaigns", "attributions", "payment_events")}
    broken["campaigns"] = broken["campaigns"].unionByName(broken["campaigns"].limit(1))
    with pytest.raises(quality.QualityGateError):
        quality.require_pass(quality.quality_report(broken))


def test_campaign_and_post_mart_jobs(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "marts")
    roi = campaigns.run_campaign_mart(spark, sf001, out)
    assert roi.count() == Tables(spark, sf001).campaigns.count()
    assert spark.table("campaign_view").count() == roi.count()
    written = posts.run_post_mart(spark, sf001, out)
    for path in written.values():
        assert os.path.isdir(path)
    assert spark.table("creator_view").columns[0] == "creator_username"


def test_campaign_mart_job_writes_the_whole_mart(spark, sf001):
    roi = campaigns.run_campaign_mart(spark, sf001)
    assert "campaign-mart-" in roi.inputFiles()[0]
    assert_matches_sql(roi, sf001, campaigns.RUN_CAMPAIGN_MART_SQL)


def test_train_and_save_linear(spark, sf001, scratch_dir):
    from creatorlens.operators import regression

    path = os.path.join(scratch_dir, "served-model")
    saved = models.train_and_save_linear(spark, sf001, path).first()
    comparison = spark.read.json(f"{path}/comparisons").collect()
    assert len(comparison) == 5 and sum(r.is_best for r in comparison) == 1
    encoder, coef = regression.load_model(spark, f"{path}/model")
    assert len(coef) == len(encoder.names) == len(saved.coefficients)


def test_daily_scoring_keeps_the_day_before(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "daily")
    for day in ("2025-12-30", "2025-12-31", "2025-12-31"):
        stored = models.daily_roas_scoring(spark, sf001, as_of=day, out=out)
    days = {str(r[0]): r[1] for r in stored.groupBy("scoring_snapshot_date").count().collect()}
    assert days["2025-12-30"] > 0 and days["2025-12-31"] > 0


def test_post_mart_tables_agree(spark, sf0001):
    rows = posts.post_mart_tables(spark, sf0001).groupBy("table_name").sum("posts", "sponsored_candidate_posts").collect()
    sums = {r[0]: (r[1], r[2]) for r in rows}
    assert len(sums) == 5 and sums["creator_activity"] == sums["creator_summary"]
    assert sums["staged_posts"][1] == sums["sponsored_candidates"][0]


def test_json_lines_logs(spark, scratch_dir):
    path = os.path.join(scratch_dir, "runlog")
    os.makedirs(path, exist_ok=True)
    # Made-up log lines: one good line, one blank line and one truncated line.
    with open(os.path.join(path, "part-0.json"), "w", encoding="utf-8") as fh:
        fh.write('{"run_id": "a", "dag_id": "ig_collect_daily", "inserted": 3}\n\n{"run_id": "b", "dag_id"\n')
    schema = SCHEMAS["collect_runs"]
    assert [r.run_id for r in read_log(spark, path, schema, strict=False).collect()] == ["a"]
    with pytest.raises(Exception):
        read_log(spark, path, schema, strict=True).collect()
    append_log(spark.createDataFrame([("c",)], "run_id string"), os.path.join(scratch_dir, "appended"))
    assert read_log(spark, os.path.join(scratch_dir, "appended"), schema).count() == 1


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_daily_scoring_matches_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_matches_sql(models.daily_roas_scoring(spark, base), base, models.DAILY_ROAS_SCORING_SQL)
