import pytest

from creatorlens.plans import campaigns
from tests.helpers import assert_matches_sql

CASES = [
    (campaigns.stage_campaigns, campaigns.STAGE_CAMPAIGNS_SQL),
    (campaigns.stage_attributions, campaigns.STAGE_ATTRIBUTIONS_SQL),
    (campaigns.stage_payments, campaigns.STAGE_PAYMENTS_SQL),
    (campaigns.campaign_attribution_rollup, campaigns.CAMPAIGN_ATTRIBUTION_ROLLUP_SQL),
    (campaigns.campaign_payment_rollup, campaigns.CAMPAIGN_PAYMENT_ROLLUP_SQL),
    (campaigns.campaign_view, campaigns.CAMPAIGN_VIEW_SQL),
    (campaigns.campaign_performance, campaigns.CAMPAIGN_PERFORMANCE_SQL),
    (campaigns.campaign_roi, campaigns.CAMPAIGN_ROI_SQL),
    (campaigns.top_roas, campaigns.TOP_ROAS_SQL),
    (campaigns.roas_by_objective, campaigns.ROAS_BY_OBJECTIVE_SQL),
    (campaigns.top_conversion_roas, campaigns.TOP_CONVERSION_ROAS_SQL),
    (campaigns.paying_review_campaigns, campaigns.PAYING_REVIEW_CAMPAIGNS_SQL),
    (campaigns.roas_by_objective_tier, campaigns.ROAS_BY_OBJECTIVE_TIER_SQL),
    (campaigns.review_by_region, campaigns.REVIEW_BY_REGION_SQL),
    (campaigns.campaign_payback, campaigns.CAMPAIGN_PAYBACK_SQL),
    (campaigns.creator_payments, campaigns.CREATOR_PAYMENTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_campaign_queries_match_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_matches_sql(query(spark, base), base, sql)


def test_campaign_view_columns(spark, sf001):
    df = campaigns.campaign_view(spark, sf001)
    assert len(df.columns) == 33
    assert df.count() == spark.read.parquet(f"{sf001}/campaigns.parquet").count()
