"""Applying landed post payloads to the posts and links tables.

All steps are set-based: one grouped aggregate per post id picks the newest
valid line and its first landing time, so a post landing in many batches
reduces to one row before it meets the posts table, and the merge is a
single full outer join on the post id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlens.sources.payloads import parse_posts

LANDED_KEEP = ["batch_id", "source_hashtag", "landed_at"]
POST_VALUE_COLUMNS = [
    "short_code", "url", "post_type", "product_type", "caption", "comments_count", "likes_count", "posted_at",
    "owner_username", "owner_full_name", "owner_id", "display_url", "images", "child_posts", "music_info",
    "raw_payload",
]
#: The line that a stored post was last taken from; null where no line was applied.
LAST_LINE = {"last_landed_at": "timestamp", "last_batch_id": "string"}


def valid_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed valid lines (with batch id, hashtag and landing time) and quarantined lines."""
    return parse_posts(lines, keep=LANDED_KEEP)


def newest_per_post(parsed: DataFrame) -> DataFrame:
    """Per post id: the newest line's values, its place in time and the first landing time.

    Newest is the latest ``landed_at``; equal times fall back to batch id and
    payload text so the pick never depends on task order.
    """
    order = F.struct("landed_at", F.col("batch_id").cast("string").alias("batch_id"), "raw_payload")
    return parsed.groupBy("id").agg(
        F.max_by(F.struct(*POST_VALUE_COLUMNS), order).alias("_new"),
        F.max(order).alias("_line"),
        F.min("landed_at").alias("_first_landed"))


def apply_landed(posts: DataFrame, parsed: DataFrame) -> DataFrame:
    """The posts table after upserting the parsed lines, last write per id winning.

    Untouched posts stay as they are; touched posts take the newest line's
    values and landing time as ``updated_at`` and keep an existing
    ``collected_at``; new posts are first collected when their first line landed.
    Lines older than the one that a post was last taken from change nothing;
    the result records that line in the columns of ``LAST_LINE``.
    """
    posts = posts.withColumns({c: F.lit(None).cast(kind) for c, kind in LAST_LINE.items() if c not in posts.columns})
    newest = newest_per_post(parsed)
    stored = posts.select("id", *[F.col(c).alias(f"_old_{c}") for c in posts.columns if c != "id"],
                          F.lit(True).alias("_existed"))
    merged = stored.join(newest, "id", "full_outer")
    applied = F.struct(F.col("_old_last_landed_at").alias("landed_at"), F.col("_old_last_batch_id").alias("batch_id"),
                       F.col("_old_raw_payload").alias("raw_payload"))
    touched = F.col("_new").isNotNull() & (F.col("_old_last_batch_id").isNull() | (F.col("_line") >= applied))
    out = []
    for c in posts.columns:
        if c == "id":
            out.append(F.col("id"))
        elif c == "collected_at":
            out.append(F.coalesce(F.col("_old_collected_at"), F.col("_first_landed")).alias(c))
        elif c == "updated_at":
            out.append(F.when(touched, F.col("_line.landed_at")).otherwise(F.col("_old_updated_at")).alias(c))
        elif c in LAST_LINE:
            out.append(F.when(touched, F.col(f"_line.{c.removeprefix('last_')}")).otherwise(F.col(f"_old_{c}")).alias(c))
        elif c in POST_VALUE_COLUMNS:
            out.append(F.when(touched, F.col(f"_new.{c}")).otherwise(F.col(f"_old_{c}")).alias(c))
        else:
            out.append(F.col(f"_old_{c}").alias(c))
    return merged.select(*out)


def new_links(sources: DataFrame, parsed: DataFrame) -> DataFrame:
    """(post, hashtag) pairs of valid lines missing from the links table, first landing time each."""
    pairs = (parsed.groupBy(F.col("id").alias("post_id"), "source_hashtag")
             .agg(F.min("landed_at").alias("collected_at")))
    return pairs.join(sources.select("post_id", "source_hashtag"), ["post_id", "source_hashtag"], "left_anti")


def insert_links(sources: DataFrame, parsed: DataFrame) -> DataFrame:
    return sources.unionByName(new_links(sources, parsed).select(*sources.columns))


def batch_load_counts(posts: DataFrame, sources: DataFrame, lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per landed batch, what a loader applying batches in order would report.

    Batches apply in order of their earliest landing time, then batch id. A
    post id counts as inserted in the first batch that holds it when the
    posts table lacked it; a link likewise. Both are found with one grouped
    minimum over the batch order, so batches need not be replayed one by one.
    """
    order = (lines.groupBy("batch_id").agg(F.min("landed_at").alias("_batch_start"))
             .withColumn("_batch_key", F.struct("_batch_start", "batch_id")))
    keyed = parsed.join(order.select("batch_id", "_batch_key"), "batch_id")
    first_batch_of_id = (keyed.join(posts.select("id"), "id", "left_anti")
                         .groupBy("id").agg(F.min("_batch_key").alias("_first"))
                         .groupBy(F.col("_first.batch_id").alias("batch_id")).agg(F.count(F.lit(1)).alias("inserted")))
    first_batch_of_link = (keyed.select(F.col("id").alias("post_id"), "source_hashtag", "_batch_key")
                           .join(sources.select("post_id", "source_hashtag"), ["post_id", "source_hashtag"],
                                 "left_anti")
                           .groupBy("post_id", "source_hashtag").agg(F.min("_batch_key").alias("_first"))
                           .groupBy(F.col("_first.batch_id").alias("batch_id"))
                           .agg(F.count(F.lit(1)).alias("source_links_inserted")))
    totals = parsed.groupBy("batch_id").agg(F.count(F.lit(1)).alias("total"))
    counts = (order.select("batch_id").join(totals, "batch_id", "left")
              .join(first_batch_of_id, "batch_id", "left").join(first_batch_of_link, "batch_id", "left"))
    zero = F.lit(0).cast("long")
    inserted = F.coalesce(F.col("inserted"), zero)
    total = F.coalesce(F.col("total"), zero)
    return counts.select("batch_id", inserted.alias("inserted"), (total - inserted).alias("updated"),
                         F.coalesce(F.col("source_links_inserted"), zero).alias("source_links_inserted"),
                         total.alias("total"))
