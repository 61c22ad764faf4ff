import pytest

from creatorlens.plans import attribution as at
from tests.helpers import assert_matches_sql

CASES = [
    (at.latest_post_source, at.LATEST_POST_SOURCE_SQL),
    (at.categorize_posts, at.CATEGORIZE_POSTS_SQL),
    (at.engagement_tiers, at.ENGAGEMENT_TIERS_SQL),
    (at.assign_campaigns, at.ASSIGN_CAMPAIGNS_SQL),
    (at.expected_payments, at.EXPECTED_PAYMENTS_SQL),
    (at.localize_amounts, at.LOCALIZE_AMOUNTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_attribution_queries_match_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_matches_sql(query(spark, base), base, sql)


def test_post_hash_matches_python_md5(spark):
    import hashlib

    from creatorlens.operators.attribution import post_hash

    ids = ["0", "123", "3200000000000000001", "ß-ü"]
    got = {r.post_id: r.h for r in spark.createDataFrame([(i,) for i in ids], "post_id string")
           .select("post_id", post_hash().alias("h")).collect()}
    for i in ids:
        assert got[i] == int(hashlib.md5(i.encode("utf-8")).hexdigest()[:8], 16)


def test_assignment_falls_back_to_all_campaigns(spark):
    from creatorlens.operators.attribution import assign_campaigns

    # Made-up campaigns: no campaign has the post's category, so all campaigns are candidates.
    camps = spark.createDataFrame([("c1", "food"), ("c2", "food"), ("c3", "beauty")],
                                  "campaign_id string, category string")
    posts = spark.createDataFrame([("p1", "fashion"), ("p2", "beauty")], "post_id string, category string")
    out = {r.post_id: r.campaign_id for r in assign_campaigns(posts, camps).collect()}
    import hashlib
    h1 = int(hashlib.md5(b"p1").hexdigest()[:8], 16)
    assert out["p1"] == ["c1", "c2", "c3"][h1 % 3]
    assert out["p2"] == "c3"
