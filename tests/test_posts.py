import pytest

from creatorlens.plans import posts
from tests.helpers import assert_matches_sql

CASES = [
    (posts.stage_posts, posts.STAGE_POSTS_SQL),
    (posts.sponsored_candidates, posts.SPONSORED_CANDIDATES_SQL),
    (posts.hashtag_quality, posts.HASHTAG_QUALITY_SQL),
    (posts.creator_summary, posts.CREATOR_SUMMARY_SQL),
    (posts.creator_view, posts.CREATOR_VIEW_SQL),
    (posts.creators_to_review, posts.CREATORS_TO_REVIEW_SQL),
    (posts.creators_with_sponsored, posts.CREATORS_WITH_SPONSORED_SQL),
    (posts.top_sponsored_rate, posts.TOP_SPONSORED_RATE_SQL),
    (posts.top_hidden_likes, posts.TOP_HIDDEN_LIKES_SQL),
    (posts.top_commented, posts.TOP_COMMENTED_SQL),
    (posts.creators_with_signal, posts.CREATORS_WITH_SIGNAL_SQL),
    (posts.organic_creators, posts.ORGANIC_CREATORS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_post_queries_match_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_matches_sql(query(spark, base), base, sql)


def test_caption_edge_cases(spark):
    from pyspark.sql import types as T

    from creatorlens.operators.staging import stage_posts
    from creatorlens.sources.tables import SCHEMAS

    # Made-up posts exercising caption, likes and media edge cases.
    rows = [
        ("1", None, None, None, None, None),
        ("2", "   ", -1, 3, "Sidecar", None),
        ("3", "\n", -2, None, None, "clips"),
        ("4", "made with love #뷰티 #café_1 @shop.kr", 0, 1, "Image", "feed"),
        ("5", "협찬 받은 제품 #광고", None, 0, None, None),
    ]
    schema = T.StructType([T.StructField(n, SCHEMAS["ig_posts"][n].dataType) for n in
                           ("id", "caption", "likes_count", "comments_count", "post_type", "product_type")])
    df = spark.createDataFrame(rows, schema)
    for name in ("url", "posted_at", "owner_username", "owner_full_name"):
        df = df.withColumn(name, __import__("pyspark.sql.functions", fromlist=["lit"]).lit(None)
                           .cast(SCHEMAS["ig_posts"][name].dataType))
    sources = spark.createDataFrame([("4", "b"), ("4", "a"), ("5", "a")], "post_id string, source_hashtag string")
    out = {r.post_id: r for r in stage_posts(df, sources).collect()}
    assert out["1"].caption_is_empty and not out["1"].is_sponsored_candidate and out["1"].likes_hidden is False
    assert out["2"].caption_is_empty and out["2"].likes_hidden and out["2"].likes_count_clean is None
    assert not out["3"].caption_is_empty and out["3"].likes_count_clean == -2 and out["3"].is_video
    assert out["3"].is_carousel is None
    assert out["4"].caption_hashtag_count == 2 and out["4"].mention_count == 1
    assert out["4"].is_sponsored_candidate and out["4"].source_hashtags == ["a", "b"]
    assert out["4"].is_carousel is False
    assert out["1"].source_hashtags == [] and out["1"].source_hashtag_count == 0
    assert out["5"].is_sponsored_candidate and out["5"].caption_hashtag_count == 1
