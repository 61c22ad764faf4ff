"""Explicit schemas and readers for the stored tables.

Every table is read with a fixed schema (never inferred), so a drifted file
fails fast instead of silently changing types downstream. Tables are stored as
Parquet, one dataset per table, under a base folder given by the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, D, B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()
TS, DT = T.TimestampType(), T.DateType()
MONEY = T.DecimalType(18, 2)
FX_RATE = T.DecimalType(18, 6)
EXPECTATION = T.DecimalType(18, 4)


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


USAGE = _struct(
    ("provider", S), ("model", S), ("input_tokens", L), ("cached_input_tokens", L),
    ("output_tokens", L), ("total_tokens", L), ("estimated_cost_usd", D), ("elapsed_ms", D),
    ("pricing_source", S),
)

PROVIDER_SUMMARY = _struct(
    ("fallback_used", B), ("final_provider", S), ("final_model", S), ("attempt_count", I),
    ("attempt_providers", T.ArrayType(S)), ("fallback_reason", S), ("estimated_cost_usd", D),
    ("provider_elapsed_ms", D), ("cached_input_ratio", D), ("input_tokens", L),
    ("cached_input_tokens", L), ("output_tokens", L), ("total_tokens", L),
)

RECORD_TAIL = (("synthetic_source", S), ("raw_payload", S), ("created_at", TS), ("updated_at", TS))

SCHEMAS: dict[str, T.StructType] = {
    "ig_posts": _struct(
        ("id", S), ("short_code", S), ("url", S), ("post_type", S), ("product_type", S),
        ("caption", S), ("comments_count", I), ("likes_count", I), ("posted_at", TS),
        ("owner_username", S), ("owner_full_name", S), ("owner_id", S), ("display_url", S),
        ("images", S), ("child_posts", S), ("music_info", S), ("raw_payload", S),
        ("collected_at", TS), ("updated_at", TS),
    ),
    "post_sources": _struct(("post_id", S), ("source_hashtag", S), ("collected_at", TS)),
    "landed_posts": _struct(("batch_id", S), ("source_hashtag", S), ("landed_at", TS), ("payload", S)),
    "campaigns": _struct(
        ("campaign_id", S), ("campaign_name", S), ("region", S), ("category", S), ("objective", S),
        ("campaign_budget_krw", I), ("start_date", DT), ("end_date", DT), ("duration_days", I),
        *RECORD_TAIL,
    ),
    "attributions": _struct(
        ("post_campaign_attribution_id", S), ("post_id", S), ("creator_username", S),
        ("campaign_id", S), ("post_date", DT), ("source_hashtag", S), ("category", S),
        ("likes_count_clean", I), ("likes_hidden", B), ("comments_count", I),
        ("observed_engagement_count", I), ("observed_engagement_tier", S),
        ("paid_partnership_observed", B), ("metric_policy", S), *RECORD_TAIL,
    ),
    "payment_events": _struct(
        ("payment_event_id", S), ("post_campaign_attribution_id", S), ("post_id", S),
        ("campaign_id", S), ("creator_username", S), ("event_ts", TS), ("region", S),
        ("category", S), ("objective", S), ("currency", S), ("payment_amount_local", MONEY),
        ("fx_rate_to_krw", FX_RATE), ("payment_amount_krw", MONEY), ("is_refunded", B),
        ("observed_engagement_count", I), ("observed_engagement_tier", S),
        ("campaign_budget_krw", I), ("paid_partnership_observed", B),
        ("expected_payment_count", EXPECTATION), ("conversion_model", S), *RECORD_TAIL,
    ),
    "roas_predictions": _struct(
        ("scoring_snapshot_date", DT), ("campaign_id", S), ("model_name", S),
        ("predicted_roas", D), ("prediction_reason", S), ("training_rows_used", I),
        ("prediction_generated_at_utc", TS),
    ),
    "audit_log": _struct(
        ("ts", TS), ("status", S), ("mode", S), ("question", S), ("latency_ms", D),
        ("row_count", L), ("error", S), ("usage", USAGE), ("usage_attempts", T.ArrayType(USAGE)),
        ("provider_summary", PROVIDER_SUMMARY),
    ),
    "eval_cases": _struct(
        ("run_id", S), ("run_ts", TS), ("suite", S), ("provider", S), ("model", S),
        ("question_id", S), ("language", S), ("category", S), ("status", S),
        ("expected_rows", L), ("actual_rows", L), ("latency_ms", D), ("generated_sql", S),
        ("reason", S), ("failure_type", S), ("output_text", S), ("usage", USAGE),
    ),
    "case_results": _struct(
        ("run_id", S), ("question_id", S), ("side", S), ("position", L),
        ("cells", T.ArrayType(_struct(("name", S), ("number", D), ("text", S)))),
    ),
    "response_cases": _struct(("response_id", S), ("run_id", S), ("question_id", S), ("attempt", I)),
    "model_responses": _struct(
        ("response_id", S), ("received_at", TS), ("provider", S), ("model", S),
        ("question", S), ("body", S),
    ),
    "collect_runs": _struct(
        ("run_id", S), ("dag_id", S), ("run_date", DT), ("hashtag", S), ("k_requested", I),
        ("items_collected", I), ("observed_source_rows", L), ("strategy", S), ("inserted", I),
        ("updated", I), ("source_links_inserted", I), ("total", I), ("backfill_reason", S),
        ("logged_at", TS),
    ),
    "questions": _struct(
        ("id", S), ("kind", S), ("language", S), ("question", S), ("expected_model", S),
        ("expected_columns", T.ArrayType(S)), ("required_sql_features", T.ArrayType(S)),
        ("current_result_rows", L), ("expected_sql", S), ("category", S),
        ("forbidden_output_terms", T.ArrayType(S)),
    ),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """Lazy accessors for the tables under one base folder."""

    def __init__(self, spark: SparkSession, base: str):
        from creatorlens.session import configure

        self.spark = configure(spark)
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)
