"""Collected post payloads: JSON lines to typed post columns.

Each payload is parsed once with ``from_json`` against a schema whose fields
are all text. Text fields never fail to convert, so only malformed JSON marks
a line corrupt; numbers, booleans and times are then cast leniently with
``try_cast``. Nested values (image lists, child posts, music info) come back
as JSON text and are re-spaced to the stored tables' ``", "`` / ``": "`` style.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_line"

# Payload keys read into typed post columns, all captured as text first.
PAYLOAD_KEYS = [
    "id", "shortCode", "url", "type", "productType", "caption", "commentsCount", "likesCount", "timestamp",
    "ownerUsername", "ownerFullName", "ownerId", "displayUrl", "images", "childPosts", "musicInfo",
    "paidPartnership",
]
PAYLOAD_TEXT_SCHEMA = T.StructType(
    [T.StructField(k, T.StringType(), True) for k in PAYLOAD_KEYS] + [T.StructField(CORRUPT, T.StringType(), True)])

_MARK = "\u0001"


def spaced_json(text: Column) -> Column:
    """Add a space after every structural ``,`` and ``:`` of compact JSON text.

    JSON strings are matched whole first, so separators inside string values
    are left alone.
    """
    marked = F.regexp_replace(text, r'("(?:[^"\\]|\\.)*+")|([,:])', "$1$2" + _MARK)
    spaced = F.regexp_replace(marked, "([,:])" + _MARK, "$1 ")
    return F.regexp_replace(spaced, _MARK, "")


def parse_lines(lines: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``_p`` (the parsed payload) and ``_valid`` to landed lines.

    A line is valid when it is one strict JSON object whose ``id`` is a
    non-empty text. Reading it as a list of one tells trailing text apart.
    """
    strict = F.try_parse_json(F.concat(F.lit("["), F.col(payload), F.lit("]")))
    alone = F.try_variant_get(strict, "$[0]", "variant").isNotNull() & F.try_variant_get(strict, "$[1]", "variant").isNull()
    text_id = F.schema_of_variant(F.try_variant_get(strict, "$[0].id", "variant")) == "STRING"
    parsed = F.from_json(F.col(payload), PAYLOAD_TEXT_SCHEMA,
                         {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})
    out = lines.withColumn("_p", F.when(F.coalesce(alone, F.lit(False)), parsed)).withColumn("_text_id", text_id)
    valid = (F.col("_p").isNotNull() & F.col(f"_p.{CORRUPT}").isNull()
             & F.col("_text_id") & (F.col("_p.id") != F.lit("")))
    return out.withColumn("_valid", F.coalesce(valid, F.lit(False))).drop("_text_id")


def typed_post_columns(payload: str = "payload") -> list[Column]:
    """Typed post columns from a parsed payload column ``_p``."""
    p = "_p"
    return [
        F.col(f"{p}.id").alias("id"),
        F.col(f"{p}.shortCode").alias("short_code"),
        F.col(f"{p}.url").alias("url"),
        F.col(f"{p}.type").alias("post_type"),
        F.col(f"{p}.productType").alias("product_type"),
        F.col(f"{p}.caption").alias("caption"),
        F.col(f"{p}.commentsCount").try_cast("int").alias("comments_count"),
        F.col(f"{p}.likesCount").try_cast("int").alias("likes_count"),
        F.col(f"{p}.timestamp").try_cast("timestamp").alias("posted_at"),
        F.col(f"{p}.ownerUsername").alias("owner_username"),
        F.col(f"{p}.ownerFullName").alias("owner_full_name"),
        F.col(f"{p}.ownerId").alias("owner_id"),
        F.col(f"{p}.displayUrl").alias("display_url"),
        F.coalesce(spaced_json(F.col(f"{p}.images")), F.lit("[]")).alias("images"),
        F.coalesce(spaced_json(F.col(f"{p}.childPosts")), F.lit("[]")).alias("child_posts"),
        F.coalesce(spaced_json(F.col(f"{p}.musicInfo")), F.lit("{}")).alias("music_info"),
        F.col(payload).alias("raw_payload"),
    ]


def parse_posts(lines: DataFrame, keep: list[str] | None = None, payload: str = "payload") -> tuple[DataFrame, DataFrame]:
    """Split landed lines into typed posts and quarantined lines.

    Returns ``(posts, quarantine)``. ``keep`` lists landed columns copied to
    both outputs (for example batch id and landing time).
    """
    keep = keep or []
    parsed = parse_lines(lines, payload)
    posts = parsed.where(F.col("_valid")).select(*keep, *typed_post_columns(payload))
    quarantine = parsed.where(~F.col("_valid")).select(
        *keep, F.col(payload).alias("payload"),
        F.when(F.col("_p").isNull() | F.col(f"_p.{CORRUPT}").isNotNull(), F.lit("unparsable"))
        .otherwise(F.lit("missing_id")).alias("reason"))
    return posts, quarantine
