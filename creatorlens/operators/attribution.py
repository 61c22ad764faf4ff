"""Attribution: which campaign a post belongs to, and what it is expected to earn.

Posts are attributed from their newest source hashtag: the hashtag gives a
campaign category through a fixed hint lookup, engagement gives a tier cut at
profile percentiles of all posts, and a hash of the post id picks one campaign
of the category. Everything is deterministic, so re-running an attribution
gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creatorlens.functions.columns import global_rank, nearest_decimal
from creatorlens.operators.profiling import engagement_cutoffs

# Campaign category hinted by a source hashtag (exact match); anything else is beauty.
CATEGORY_HINTS = {
    "ootd": "fashion", "꾸안꾸": "fashion", "요즘패션": "fashion", "grwm": "fashion",
    "뷰티": "beauty", "올리브영": "beauty", "다이소화장품": "beauty", "올영세일": "beauty", "올영": "beauty",
    "올영추천템": "beauty", "올영세일추천템": "beauty", "k뷰티": "beauty", "뷰티팁": "beauty", "뷰티꿀팁": "beauty",
    "기초화장품": "beauty", "메이크업": "beauty", "코덕": "beauty", "뷰티릴스": "beauty", "화장품추천": "beauty",
    "제품리뷰": "beauty", "솔직리뷰": "beauty",
}
DEFAULT_CATEGORY = "beauty"

# Expected-payment model: base rate per engagement tier and multipliers per
# category and objective; values not listed use the "other" defaults.
TIER_BASE = {"low": 0.03, "medium": 0.12, "high": 0.45, "viral": 1.5}
TIER_BASE_OTHER = 0.03
CATEGORY_MULTIPLIER = {"beauty": 1.8, "fashion": 1.3, "food": 1.1}
OBJECTIVE_MULTIPLIER = {"conversion": 1.25, "traffic": 0.85, "awareness": 0.45}
ENGAGEMENT_LOG_WEIGHT = 0.035
BUDGET_UNIT_KRW = 1_000_000
BUDGET_FACTOR_MIN, BUDGET_FACTOR_MAX = 0.35, 3.0
PAID_PARTNERSHIP_MULTIPLIER = 1.15

# Local currency and KRW exchange rate by campaign region; other regions pay in KRW.
REGION_CURRENCY = {"KR": ("KRW", "1.0"), "JP": ("JPY", "9.5")}
DEFAULT_CURRENCY = ("KRW", "1.0")


def literal_map(mapping: dict) -> Column:
    """A map literal, so a small fixed lookup is an expression rather than a join."""
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


def payload_flag(raw: str, key: str) -> Column:
    """A JSON boolean under ``key`` of the payload; missing, null or non-boolean is false."""
    return F.coalesce(F.get_json_object(F.col(raw), f"$.{key}").try_cast("boolean"), F.lit(False))


def latest_source(posts: DataFrame, sources: DataFrame) -> DataFrame:
    """Each attributable post with its newest source hashtag and paid-partnership flag.

    Attributable: owner and posting time known, and at least one source link.
    The newest link is the greatest ``collected_at``, ties broken by hashtag.
    ``row_number() = 1`` over a per-post window is planned as a group limit,
    and the links of one post are few, so no task holds a large group.
    """
    w = Window.partitionBy("post_id").orderBy(F.col("collected_at").desc_nulls_last(),
                                              F.col("source_hashtag").asc())
    newest = (sources.select("post_id", "source_hashtag", "collected_at")
              .withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
              .select("post_id", "source_hashtag"))
    eligible = posts.where(F.col("owner_username").isNotNull() & F.col("posted_at").isNotNull()).select(
        F.col("id").alias("post_id"), "owner_username", "posted_at",
        payload_flag("raw_payload", "paidPartnership").alias("paid_partnership"),
        "likes_count", "comments_count")
    return eligible.join(newest, "post_id", "inner").select(
        "post_id", "owner_username", "posted_at", "source_hashtag", "paid_partnership",
        "likes_count", "comments_count")


def categorize(latest: DataFrame, hints: dict[str, str] = CATEGORY_HINTS,
               default: str = DEFAULT_CATEGORY) -> DataFrame:
    category = F.coalesce(F.try_element_at(literal_map(hints), F.col("source_hashtag")), F.lit(default))
    return latest.withColumn("category", category)


def engagement_tiers(latest: DataFrame, all_posts: DataFrame) -> DataFrame:
    """Observed engagement and its tier, cut at p50/p75/p90 of all posts.

    The three cut-offs are one global aggregate used as a scalar subquery.
    """
    cuts = engagement_cutoffs(all_posts, [0.5, 0.75, 0.9])
    # One scalar subquery returning the three cut-offs together.
    cut = cuts.select(F.struct("p50", "p75", "p90")).scalar()
    p50, p75, p90 = cut.getField("p50"), cut.getField("p75"), cut.getField("p90")
    likes, comments = F.col("likes_count"), F.col("comments_count")
    likes_clean = F.when(likes >= 0, likes).otherwise(F.lit(0))
    comments_clean = F.greatest(F.coalesce(comments, F.lit(0)), F.lit(0))
    e = F.col("observed_engagement_count")
    tier = (F.when(e >= p90, "viral").when(e >= p75, "high").when(e >= p50, "medium").otherwise("low"))
    return (latest
            .withColumn("likes_count_clean", likes_clean.cast("int"))
            .withColumn("likes_hidden", F.coalesce(likes < 0, F.lit(False)))
            .withColumn("comments_count_clean", comments_clean.cast("int"))
            .withColumn("observed_engagement_count",
                        (F.col("likes_count_clean") + F.col("comments_count_clean")).cast("int"))
            .withColumn("observed_engagement_tier", tier))


def post_hash(post_id: str = "post_id") -> Column:
    """First 8 hex digits of the MD5 of the post id, as an unsigned integer."""
    return F.conv(F.substring(F.md5(F.col(post_id).cast("binary")), 1, 8), 16, 10).cast("long")


def assign_campaigns(posts: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Pick one campaign per post: candidate ``hash mod n`` of its category.

    Candidates are the campaigns of the post's category in id order, or all
    campaigns when the category has none. Campaigns are numbered once per
    category and once overall, then each post joins its chosen number as an
    equi-join on (scope, category, index), which spreads posts evenly over
    campaigns instead of sending a category to one task.
    """
    camps = campaigns.select("campaign_id", "category")
    ordered = global_rank(camps, [F.col("category").asc(), F.col("campaign_id").asc()], "_ord")
    # The first ordinal of each category: one row per category, so no category gathers in one task.
    firsts = ordered.groupBy("category").agg(F.min("_ord").alias("_first"))
    by_cat = (ordered.join(firsts, "category")
              .select(F.lit(False).alias("_all"), F.col("category").alias("_cat"),
                      (F.col("_ord") - F.col("_first")).cast("long").alias("_idx"), "campaign_id"))
    overall = global_rank(camps, [F.col("campaign_id").asc()], "_ord").select(
        F.lit(True).alias("_all"), F.lit("").alias("_cat"), (F.col("_ord") - 1).cast("long").alias("_idx"),
        "campaign_id")
    candidates = by_cat.unionByName(overall)
    sizes = camps.groupBy("category").agg(F.count(F.lit(1)).alias("_n"))
    total = camps.agg(F.count(F.lit(1)).alias("_total")).select("_total").scalar()
    # One row per category: bounded by the number of categories.
    keyed = (posts.join(F.broadcast(sizes), "category", "left")
             .withColumn("_all", F.col("_n").isNull())
             .withColumn("_cat", F.when(F.col("_all"), F.lit("")).otherwise(F.col("category")))
             .withColumn("_idx", F.pmod(post_hash(), F.coalesce(F.col("_n"), total))))
    return keyed.join(candidates, ["_all", "_cat", "_idx"], "inner").drop("_all", "_cat", "_idx", "_n")


def attribution_rows(assigned: DataFrame) -> DataFrame:
    return assigned.select(
        F.concat(F.lit("pca_"), F.col("post_id")).alias("post_campaign_attribution_id"),
        "post_id", F.col("owner_username").alias("creator_username"), "campaign_id",
        F.to_date("posted_at").alias("post_date"), "source_hashtag", "category",
        "observed_engagement_count", "observed_engagement_tier",
        F.col("paid_partnership").alias("paid_partnership_observed"))


def expected_payments(attributions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Expected payment count per attribution: its tier, engagement and category, its campaign's budget and objective."""
    camp = campaigns.select("campaign_id", "region", "objective", "campaign_budget_krw")
    joined = attributions.select("post_campaign_attribution_id", "campaign_id", "category", "observed_engagement_count",
                                 "observed_engagement_tier", "paid_partnership_observed").join(
        camp, "campaign_id", "inner")
    e = F.greatest(F.col("observed_engagement_count").cast("double"), F.lit(0.0))
    b = F.greatest(F.col("campaign_budget_krw").cast("double"), F.lit(1.0))
    base = F.coalesce(F.try_element_at(literal_map(TIER_BASE), F.col("observed_engagement_tier")),
                      F.lit(TIER_BASE_OTHER))
    budget_factor = F.least(F.greatest(F.sqrt(b / BUDGET_UNIT_KRW), F.lit(BUDGET_FACTOR_MIN)),
                            F.lit(BUDGET_FACTOR_MAX))
    cat = F.coalesce(F.try_element_at(literal_map(CATEGORY_MULTIPLIER), F.col("category")), F.lit(1.0))
    obj = F.coalesce(F.try_element_at(literal_map(OBJECTIVE_MULTIPLIER), F.col("objective")), F.lit(1.0))
    paid = F.when(F.col("paid_partnership_observed"), F.lit(PAID_PARTNERSHIP_MULTIPLIER)).otherwise(F.lit(1.0))
    expected = (base + ENGAGEMENT_LOG_WEIGHT * F.log1p(e)) * budget_factor * cat * obj * paid
    return joined.select("post_campaign_attribution_id", "campaign_id", "region", "objective",
                         "campaign_budget_krw",
                         nearest_decimal(expected, 4).cast("decimal(18,4)").alias("expected_payment_count"))


def localize_amounts(payments: DataFrame, currencies: dict = REGION_CURRENCY,
                     default: tuple[str, str] = DEFAULT_CURRENCY) -> DataFrame:
    """Currency and rate by region; local amount = KRW / rate, rounded half up to 2 places."""
    currency = F.coalesce(F.try_element_at(literal_map({k: v[0] for k, v in currencies.items()}), F.col("region")),
                          F.lit(default[0]))
    rate = F.coalesce(F.try_element_at(literal_map({k: v[1] for k, v in currencies.items()}), F.col("region")),
                      F.lit(default[1])).cast("decimal(18,6)")
    return payments.select(
        "payment_event_id", "region", currency.alias("currency"), rate.alias("fx_rate_to_krw"),
        "payment_amount_krw").withColumn(
        "payment_amount_local",
        F.round(F.col("payment_amount_krw") / F.col("fx_rate_to_krw"), 2).cast("decimal(18,2)"))
