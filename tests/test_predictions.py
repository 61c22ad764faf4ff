import pytest

from creatorlens.plans import predictions as pr
from tests.helpers import assert_matches_sql

CASES = [
    (pr.prediction_monitor, pr.PREDICTION_MONITOR_SQL),
    (pr.monitor_summary, pr.MONITOR_SUMMARY_SQL),
    (pr.worst_predictions, pr.WORST_PREDICTIONS_SQL),
    (pr.prediction_drift_by_snapshot, pr.PREDICTION_DRIFT_BY_SNAPSHOT_SQL),
    (pr.prediction_snapshot_summary, pr.PREDICTION_SNAPSHOT_SUMMARY_SQL),
    (pr.largest_errors, pr.LARGEST_ERRORS_SQL),
    (pr.under_predicted, pr.UNDER_PREDICTED_SQL),
    (pr.actual_vs_predicted, pr.ACTUAL_VS_PREDICTED_SQL),
    (pr.model_error, pr.MODEL_ERROR_SQL),
    (pr.errors_with_tier, pr.ERRORS_WITH_TIER_SQL),
    (pr.mae_by_objective, pr.MAE_BY_OBJECTIVE_SQL),
    (pr.errors_over_threshold, pr.ERRORS_OVER_THRESHOLD_SQL),
    (pr.error_by_tier, pr.ERROR_BY_TIER_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_monitor_queries_match_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_matches_sql(query(spark, base), base, sql)
