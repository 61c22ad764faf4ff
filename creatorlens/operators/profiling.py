"""Profiles of raw posts, post sources and payloads.

Single-row profiles are one global aggregate: every task computes partial
counts and only those partials are shuffled. Exact discrete percentiles
range-partition the distinct values with their counts, so no task holds all
of them; the approximate variant uses ``percentile_approx`` with a bounded
sketch for very large inputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creatorlens.functions.columns import add_rank, count_if, discrete_percentiles, ratio_rounded
from creatorlens.operators.staging import contains_any

PERCENTILES = [0.25, 0.5, 0.75, 0.9, 0.99]
# Ad keywords of the raw caption profile; unlike the sponsor flag this list has no "gift".
AD_KEYWORDS = ["광고", "협찬", "제품제공", "제품지원", "AD", "sponsored"]
# Optional payload keys whose presence the field profile counts.
OPTIONAL_PAYLOAD_KEYS = {
    "video_view_count_rows": "videoViewCount",
    "view_count_rows": "viewCount",
    "views_count_rows": "viewsCount",
    "impressions_rows": "impressions",
    "paid_partnership_key_rows": "paidPartnership",
}


def engagement_count(likes: str = "likes_count", comments: str = "comments_count"):
    """max(likes with -1 and null as 0, 0) + comments with null as 0, as bigint."""
    visible = F.when(F.col(likes) == -1, F.lit(0)).otherwise(F.coalesce(F.col(likes), F.lit(0)))
    return (F.greatest(visible, F.lit(0)).cast("long") + F.coalesce(F.col(comments), F.lit(0)).cast("long"))


def profile_overview(posts: DataFrame) -> DataFrame:
    likes = F.col("likes_count")
    return posts.agg(
        F.count(F.lit(1)).alias("raw_posts"),
        F.count(likes).alias("likes_present"),
        count_if(likes == -1).alias("likes_hidden"),
        F.count("comments_count").alias("comments_present"),
        F.min("posted_at").alias("min_posted_at"),
        F.max("posted_at").alias("max_posted_at"))


def profile_percentiles(posts: DataFrame, ps: list[float] = PERCENTILES) -> DataFrame:
    """Discrete percentiles of visible likes (-1 removed) and of comments, one row per percentile."""
    names = {f"q{i}": p for i, p in enumerate(ps)}
    by_p = F.array(*[F.struct(F.lit(float(p)).alias("p"), F.col(n).cast("int").alias("v"))
                     for n, p in names.items()])

    def column(source: Column, alias: str) -> DataFrame:
        row = discrete_percentiles(posts.select(source.alias("x")), [], "x", names)
        return row.select(F.inline(by_p)).withColumnRenamed("v", alias)

    likes = F.when(F.col("likes_count") == -1, F.lit(None)).otherwise(F.col("likes_count"))
    return (column(likes, "likes_percentile")
            .join(column(F.col("comments_count"), "comments_percentile"), "p")
            .select("p", "likes_percentile", "comments_percentile"))


def engagement_cutoffs(posts: DataFrame, ps: list[float] = PERCENTILES) -> DataFrame:
    """One row with ``p{nn}`` discrete percentiles of post engagement."""
    base = posts.select(engagement_count().alias("e"))
    return discrete_percentiles(base, [], "e", {_pname(p): p for p in ps})


def _pname(p: float) -> str:
    return f"p{int(round(p * 100)):02d}"


def profile_engagement(posts: DataFrame, ps: list[float] = PERCENTILES) -> DataFrame:
    base = posts.select(engagement_count().alias("e"))
    extra = [F.min("e").alias("min_engagement_count"), F.max("e").alias("max_engagement_count"),
             F.sum(F.col("e") * F.col("_c")).alias("_sum"), F.sum("_c").alias("_n")]
    agg = discrete_percentiles(base, [], "e", {_pname(p): p for p in ps}, extra)
    mean = ratio_rounded("_sum", "_n", 2)
    return agg.select(*[_pname(p) for p in ps], "min_engagement_count", "max_engagement_count",
                      mean.cast("decimal(10,2)").alias("avg_engagement_count"))


def approx_engagement_percentiles(posts: DataFrame, ps: list[float] = PERCENTILES,
                                  accuracy: int = 10_000) -> DataFrame:
    """Approximate engagement percentiles with rank error about 1/accuracy of rows.

    ``percentile_approx`` merges fixed-size quantile sketches, so memory stays
    bounded however many posts there are.
    """
    base = posts.select(engagement_count().alias("e"))
    arr = F.percentile_approx("e", ps, accuracy)
    row = base.agg(arr.alias("_q"))
    return (row.select(F.posexplode("_q").alias("_i", "value"))
            .select(F.element_at(F.array(*[F.lit(float(p)) for p in ps]), F.col("_i") + 1).alias("p"),
                    F.col("value").cast("long").alias("value")))


def post_type_mix(posts: DataFrame) -> DataFrame:
    counts = posts.groupBy("post_type", "product_type").agg(F.count(F.lit(1)).alias("posts"))
    order = [F.col("posts").desc(), F.col("post_type").asc_nulls_last(), F.col("product_type").asc_nulls_last()]
    return add_rank(counts, order).select("rank", "post_type", "product_type", "posts")


def source_mix(sources: DataFrame) -> DataFrame:
    return sources.groupBy("source_hashtag").agg(
        F.count(F.lit(1)).alias("source_rows"), F.count_distinct("post_id").alias("distinct_posts"))


def payload_keys(raw: str = "raw_payload"):
    """Top-level keys of a JSON object payload; null when it is not an object."""
    return F.json_object_keys(F.col(raw))


def field_availability(posts: DataFrame, keys: dict[str, str] = OPTIONAL_PAYLOAD_KEYS) -> DataFrame:
    """Rows whose payload has each key (a key holding null counts) and paid-partnership rows."""
    with_keys = posts.select(payload_keys().alias("_keys"), "raw_payload")
    paid = F.coalesce(F.get_json_object("raw_payload", "$.paidPartnership").try_cast("boolean"), F.lit(False))
    return with_keys.agg(
        *[count_if(F.array_contains("_keys", key)).alias(name) for name, key in keys.items()],
        count_if(paid).alias("paid_partnership_true_rows"))


def payload_key_census(posts: DataFrame) -> DataFrame:
    """Rows per top-level payload key; keys are distinct within one object."""
    keys = posts.select(F.explode(F.array_distinct(payload_keys())).alias("key"))
    return keys.groupBy("key").agg(F.count(F.lit(1)).alias("rows_with_key"))


def empty_caption(caption: str = "caption"):
    return F.col(caption).isNull() | (F.trim(F.col(caption)) == F.lit(""))


def raw_quality(posts: DataFrame) -> DataFrame:
    return posts.agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(empty_caption()).alias("empty_captions"),
        count_if(F.col("likes_count") == -1).alias("hidden_likes"),
        count_if(F.col("posted_at").isNull()).alias("missing_posted_at"),
        F.count_distinct("owner_username").alias("distinct_owners"))


def caption_patterns(posts: DataFrame, keywords: list[str] = AD_KEYWORDS) -> DataFrame:
    cap = F.col("caption")
    return posts.agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(contains_any(cap, keywords)).alias("ad_keyword_posts"),
        count_if(F.coalesce(F.instr(cap, "#") > 0, F.lit(False))).alias("hashtag_posts"),
        count_if(F.coalesce(F.instr(cap, "@") > 0, F.lit(False))).alias("mention_posts"))


def raw_quality_by_source(posts: DataFrame, sources: DataFrame, keywords: list[str] = AD_KEYWORDS) -> DataFrame:
    """Per hashtag over links inner-joined to their post.

    Post-level flags are computed before the join so the join carries four
    narrow columns instead of captions.
    """
    flags = posts.select(
        F.col("id").alias("post_id"), "owner_username",
        empty_caption().alias("_empty"), (F.col("likes_count") == -1).alias("_hidden"),
        contains_any(F.col("caption"), keywords).alias("_ad"))
    links = sources.select("post_id", "source_hashtag").join(flags, "post_id", "inner")
    return links.groupBy("source_hashtag").agg(
        F.count(F.lit(1)).alias("links"),
        count_if(F.col("_empty")).alias("empty_captions"),
        count_if(F.col("_hidden")).alias("hidden_likes"),
        count_if(F.col("_ad")).alias("ad_keyword_posts"),
        F.count_distinct("owner_username").alias("distinct_owners"))


def repeat_authors(posts: DataFrame, sources: DataFrame, min_links: int = 2) -> DataFrame:
    """Owners with more than one post-hashtag link and their sorted distinct hashtags.

    Links are first reduced to (owner, hashtag, links) so a prolific owner's
    rows are pre-aggregated on the map side before the per-owner step.
    """
    owners = posts.where(F.col("owner_username").isNotNull()).select(F.col("id").alias("post_id"), "owner_username")
    per_tag = (sources.select("post_id", "source_hashtag").join(owners, "post_id", "inner")
               .groupBy("owner_username", "source_hashtag").agg(F.count(F.lit(1)).alias("_n")))
    per_owner = per_tag.groupBy("owner_username").agg(
        F.sum("_n").cast("long").alias("links"),
        F.sort_array(F.collect_list("source_hashtag")).alias("hashtags"))
    return per_owner.where(F.col("links") >= min_links)


def daily_volume(posts: DataFrame, as_of: str = "2025-12-26", days: int = 7) -> DataFrame:
    """Posts first collected per UTC day over the trailing window ending at ``as_of``."""
    day = F.to_date("collected_at")
    end = F.lit(as_of).cast("date")
    start = F.date_sub(end, days - 1)
    return (posts.select(day.alias("collected_date"))
            .where((F.col("collected_date") >= start) & (F.col("collected_date") <= end))
            .groupBy("collected_date").agg(F.count(F.lit(1)).alias("posts")))
