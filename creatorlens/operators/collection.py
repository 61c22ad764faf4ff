"""Collection monitoring: freshness, next request sizes per hashtag, run rollups.

The request-size plan reproduces a greedy budget loop without looping: every
possible 25-item cut of every seed is a row with the key the loop would use to
pick it, the rows are ranked globally, and the first N cuts (N from the
excess over budget) are applied. Because a seed's later cuts always rank
below its earlier ones, taking a prefix of that order is the same as cutting
one at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlens.functions.columns import count_if, global_rank

DEFAULT_K = 50
K_STEP = 25
MIN_K = 25
MAX_K = 200
BUDGET_PER_SEED = 100
DAILY_DAG = "ig_collect_daily"


def freshness(posts: DataFrame, as_of: str = "2025-12-26", min_ratio: float = 0.3, days: int = 7) -> DataFrame:
    """Posts first collected on ``as_of`` against the trailing seven-day average.

    Both counts come from one pass over the post table.
    """
    day = F.to_date("collected_at")
    end = F.lit(as_of).cast("date")
    counts = posts.select(day.alias("d")).agg(
        count_if(F.col("d") == end).alias("today_count"),
        count_if((F.col("d") >= F.date_sub(end, days - 1)) & (F.col("d") <= end)).alias("week_count"))
    avg = (F.col("week_count") / F.lit(float(days)))
    status = (F.when(F.col("today_count") == 0, "fail")
              .when(F.col("today_count") < F.lit(min_ratio) * F.col("avg_daily"), "warn")
              .otherwise("ok"))
    return (counts.select(end.alias("as_of"), "today_count", "week_count", avg.alias("avg_daily"))
            .withColumn("status", status))


def last_daily_runs(runs: DataFrame, dag_id: str = DAILY_DAG) -> DataFrame:
    """Per hashtag, the requested and collected counts of its newest daily run line."""
    order = F.struct("run_date", "logged_at", "k_requested", "items_collected")
    return (runs.where(F.col("dag_id") == dag_id)
            .groupBy("hashtag")
            .agg(F.max_by(F.struct("k_requested", "items_collected"), order).alias("_last"))
            .select("hashtag", F.col("_last.k_requested").alias("k_requested"),
                    F.col("_last.items_collected").alias("items_collected")))


def adaptive_quota(seeds: DataFrame, runs: DataFrame, stored_links: DataFrame) -> DataFrame:
    """Next request size and strategy per seed hashtag from its last daily run."""
    last = last_daily_runs(runs)
    k, items = F.col("k_requested"), F.col("items_collected")
    next_k = (F.when(k.isNull(), F.lit(DEFAULT_K))
              .when(items >= k, F.least(F.lit(MAX_K), k + K_STEP))
              .when(items < k - K_STEP, F.greatest(F.lit(MIN_K), k - K_STEP))
              .otherwise(k))
    strategy = (F.when(k.isNull(), "initial_default")
                .when(items >= k, "scale_up")
                .when(items < k - K_STEP, "scale_down")
                .otherwise("hold"))
    return (seeds.join(last, "hashtag", "left").join(stored_links, "hashtag", "left")
            .select("hashtag", next_k.cast("int").alias("next_k"), strategy.alias("strategy"),
                    F.coalesce(F.col("stored_links"), F.lit(0)).cast("long").alias("stored_links")))


def trim_to_budget(plan: DataFrame, budget_per_seed: int = BUDGET_PER_SEED) -> DataFrame:
    """Cut 25 at a time from seeds above 25 until the total fits the budget.

    Each cut goes to the seed ranked first by: scale-down strategy, larger
    current size, more stored links, then earlier hashtag. Each cut appends
    ``_budget_scaled`` to the seed's strategy.
    """
    totals = plan.agg(F.sum("next_k").alias("_total"), F.count(F.lit(1)).alias("_seeds"))
    excess = (totals.select((F.col("_total") - F.col("_seeds") * budget_per_seed).alias("_excess"))
              .select("_excess").scalar())
    cuts_needed = F.greatest(F.ceil(excess / F.lit(float(K_STEP))), F.lit(0))
    # Cut j of a seed is possible while its size before that cut is above MIN_K.
    possible = F.greatest(F.ceil((F.col("next_k") - MIN_K) / F.lit(float(K_STEP))), F.lit(0)).cast("int")
    cuts = (plan.select("hashtag", "next_k", "strategy", "stored_links", possible.alias("_possible"))
            .where(F.col("_possible") > 0)
            .select("hashtag", "strategy", "stored_links",
                    F.explode(F.sequence(F.lit(0), F.col("_possible") - 1)).alias("_j"),
                    "next_k")
            .withColumn("_size", F.col("next_k") - F.col("_j") * K_STEP)
            .withColumn("_down", F.col("strategy").contains("scale_down")))
    order = [F.col("_down").desc(), F.col("_size").desc(), F.col("stored_links").desc(), F.col("hashtag").asc()]
    ranked = global_rank(cuts, order, "_order")
    taken = (ranked.where(F.col("_order") <= cuts_needed)
             .groupBy("hashtag").agg(F.count(F.lit(1)).alias("_cuts")))
    out = plan.join(taken, "hashtag", "left").withColumn("_cuts", F.coalesce(F.col("_cuts"), F.lit(0)))
    return out.select(
        "hashtag",
        (F.col("next_k") - F.col("_cuts") * K_STEP).cast("int").alias("next_k"),
        F.concat(F.col("strategy"), F.repeat(F.lit("_budget_scaled"), F.col("_cuts").cast("int"))).alias("strategy"),
        "stored_links")


def seed_plan(sources: DataFrame, runs: DataFrame, budget_per_seed: int = BUDGET_PER_SEED) -> DataFrame:
    """Seeds are the distinct hashtags of the link table; plan, then trim to budget."""
    links = sources.groupBy(F.col("source_hashtag").alias("hashtag")).agg(
        F.count(F.lit(1)).alias("stored_links"))
    seeds = links.select("hashtag")
    return trim_to_budget(adaptive_quota(seeds, runs, links), budget_per_seed)


def run_rollup(runs: DataFrame) -> DataFrame:
    """Per run: seeds and totals over distinct log lines; backfills add dates and reasons."""
    lines = runs.dropDuplicates()
    return lines.groupBy("run_id").agg(
        F.max("dag_id").alias("dag_id"),
        F.count_distinct("hashtag").alias("seeds"),
        F.sum("k_requested").cast("long").alias("requested"),
        F.sum("items_collected").cast("long").alias("collected"),
        F.sum("inserted").cast("long").alias("inserted"),
        F.sum("updated").cast("long").alias("updated"),
        F.sum("source_links_inserted").cast("long").alias("linked"),
        F.sort_array(F.collect_set("run_date")).alias("run_dates"),
        F.sort_array(F.collect_set("backfill_reason")).alias("reasons"))
