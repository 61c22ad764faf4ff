import pytest

from creatorlens.plans import profiles
from tests.helpers import assert_matches_sql

CASES = [
    (profiles.profile_overview, profiles.PROFILE_OVERVIEW_SQL),
    (profiles.profile_percentiles, profiles.PROFILE_PERCENTILES_SQL),
    (profiles.profile_engagement, profiles.PROFILE_ENGAGEMENT_SQL),
    (profiles.post_type_mix, profiles.POST_TYPE_MIX_SQL),
    (profiles.source_mix, profiles.SOURCE_MIX_SQL),
    (profiles.raw_quality, profiles.RAW_QUALITY_SQL),
    (profiles.caption_patterns, profiles.CAPTION_PATTERNS_SQL),
    (profiles.raw_quality_by_source, profiles.RAW_QUALITY_BY_SOURCE_SQL),
    (profiles.repeat_authors, profiles.REPEAT_AUTHORS_SQL),
    (profiles.daily_post_volume, profiles.DAILY_POST_VOLUME_SQL),
    (profiles.payload_key_census, profiles.PAYLOAD_KEY_CENSUS_SQL),
    (profiles.payload_field_availability, profiles.PAYLOAD_FIELD_AVAILABILITY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_profile_queries_match_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_matches_sql(query(spark, base), base, sql)


def test_approx_percentiles_within_rank_error(spark, sf001):
    from tests.helpers import duck

    approx = {r.p: r.value for r in profiles.approx_engagement_percentiles(spark, sf001).collect()}
    con = duck(sf001)
    values = sorted(v for (v,) in con.execute(
        "SELECT greatest(coalesce(nullif(likes_count, -1), 0), 0)::BIGINT + coalesce(comments_count, 0) "
        "FROM ig_posts").fetchall())
    n = len(values)
    import bisect
    import math
    for p, v in approx.items():
        exact_rank = math.ceil(p * n)
        lo, hi = bisect.bisect_left(values, v) + 1, bisect.bisect_right(values, v)
        assert v in values
        assert lo - 0.001 * n - 1 <= exact_rank <= hi + 0.001 * n + 1
