"""Declared data-quality rules and the report that gates downstream jobs.

Each ``check_*`` function returns the violating rows (none means pass). The
report counts violations for every declared rule with one aggregate pass per
table for the row-level rules (not null, accepted values), one grouped count
per unique key, and one anti join of counted child keys per reference, then
unions the counts.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlens.functions.columns import count_if


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows whose (non-null) key occurs more than once."""
    keyed = df.where(_all_not_null(columns))
    dupes = keyed.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return keyed.join(dupes.drop("_n"), columns, "left_semi")


def _all_not_null(columns: list[str]):
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def check_accepted(df: DataFrame, column: str, values: list[str]) -> DataFrame:
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(values))


def check_references(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Non-null child keys with no parent row."""
    parents = parent.select(F.col(key).alias(column)).where(F.col(column).isNotNull())
    return child.where(F.col(column).isNotNull()).join(parents, column, "left_anti")


def missing_reference_count(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """One row: child rows whose non-null key has no parent row.

    Child keys are counted first (map-side partial counts), so a hot key such
    as one campaign holding a tenth of all payments crosses the shuffle as one
    row per task, and the anti join runs over distinct keys only.
    """
    keys = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    parents = parent.select(F.col(key).alias(column)).where(F.col(column).isNotNull())
    missing = keys.join(parents, column, "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("failures"))


# Columns the stored tables promise to fill, per table.
NOT_NULL = {
    "ig_posts": ["collected_at", "id", "raw_payload", "updated_at"],
    "post_sources": ["collected_at", "post_id", "source_hashtag"],
    "campaigns": ["campaign_budget_krw", "campaign_id", "campaign_name", "category", "created_at",
                  "duration_days", "end_date", "objective", "raw_payload", "region", "start_date",
                  "synthetic_source", "updated_at"],
    "attributions": ["campaign_id", "category", "comments_count", "created_at", "creator_username",
                     "likes_count_clean", "likes_hidden", "metric_policy", "observed_engagement_count",
                     "observed_engagement_tier", "paid_partnership_observed", "post_campaign_attribution_id",
                     "post_date", "post_id", "raw_payload", "source_hashtag", "synthetic_source", "updated_at"],
    "payment_events": ["campaign_budget_krw", "campaign_id", "category", "conversion_model", "created_at",
                       "creator_username", "currency", "event_ts", "expected_payment_count", "fx_rate_to_krw",
                       "is_refunded", "objective", "observed_engagement_count", "observed_engagement_tier",
                       "paid_partnership_observed", "payment_amount_krw", "payment_amount_local",
                       "payment_event_id", "post_campaign_attribution_id", "post_id", "raw_payload", "region",
                       "synthetic_source", "updated_at"],
}

UNIQUE = {
    "ig_posts": [["id"]],
    "post_sources": [["post_id", "source_hashtag"]],
    "campaigns": [["campaign_id"]],
    "attributions": [["post_campaign_attribution_id"]],
    "payment_events": [["payment_event_id"]],
}

# Accepted values of the enumerated columns, applied wherever a table has the column.
ACCEPTED = {
    "region": ["KR", "JP"],
    "category": ["beauty", "fashion", "food"],
    "objective": ["conversion", "traffic", "awareness"],
    "observed_engagement_tier": ["low", "medium", "high", "viral"],
    "currency": ["KRW", "JPY"],
}

# (child table, child column, parent table, parent key)
REFERENCES = [
    ("post_sources", "post_id", "ig_posts", "id"),
    ("attributions", "post_id", "ig_posts", "id"),
    ("payment_events", "post_id", "ig_posts", "id"),
    ("attributions", "campaign_id", "campaigns", "campaign_id"),
    ("payment_events", "campaign_id", "campaigns", "campaign_id"),
    ("payment_events", "post_campaign_attribution_id", "attributions", "post_campaign_attribution_id"),
]


@dataclass
class Rules:
    not_null: dict[str, list[str]] = field(default_factory=lambda: NOT_NULL)
    unique: dict[str, list[list[str]]] = field(default_factory=lambda: UNIQUE)
    accepted: dict[str, list[str]] = field(default_factory=lambda: ACCEPTED)
    references: list[tuple[str, str, str, str]] = field(default_factory=lambda: REFERENCES)


def quality_report(tables, rules: Rules | None = None) -> DataFrame:
    """Failure count and pass/fail status per declared rule.

    ``tables`` maps a table name to its DataFrame (``Tables`` works).
    """
    rules = rules or Rules()
    parts: list[DataFrame] = []
    for table, columns in rules.not_null.items():
        df = tables[table]
        accepted_cols = [c for c in rules.accepted if c in df.columns]
        measures = ([count_if(F.col(c).isNull()).alias(f"not_null|{c}") for c in columns]
                    + [count_if(F.col(c).isNotNull() & ~F.col(c).isin(rules.accepted[c])).alias(f"accepted_values|{c}")
                       for c in accepted_cols])
        row = df.agg(*measures)
        stack = ", ".join(f"'{m.split('|')[0]}', '{m.split('|')[1]}', `{m}`"
                          for m in row.columns)
        parts.append(row.selectExpr(
            f"stack({len(row.columns)}, {stack}) AS (rule, column_name, failures)")
            .withColumn("table_name", F.lit(table)))
    for table, keys in rules.unique.items():
        df = tables[table]
        for key in keys:
            counted = (df.where(_all_not_null(key)).groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
                       .where(F.col("_n") > 1))
            parts.append(counted.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("failures"))
                         .select(F.lit(table).alias("table_name"), F.lit("unique").alias("rule"),
                                 F.lit(", ".join(key)).alias("column_name"), "failures"))
    for child, column, parent, key in rules.references:
        parts.append(missing_reference_count(tables[child], column, tables[parent], key)
                     .select(F.lit(child).alias("table_name"), F.lit("references").alias("rule"),
                             F.lit(column).alias("column_name"), "failures"))
    cols = ["table_name", "rule", "column_name", "failures"]
    report = parts[0].select(*cols)
    for p in parts[1:]:
        report = report.unionByName(p.select(*cols))
    return report.withColumn("failures", F.col("failures").cast("long")).withColumn(
        "status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


class QualityGateError(RuntimeError):
    pass


def require_pass(report: DataFrame) -> None:
    """Raise when any rule failed; only the failing rule rows reach the driver."""
    failing = report.where(F.col("status") == "fail").limit(20).collect()
    if failing:
        names = ", ".join(f"{r.table_name}.{r.column_name}:{r.rule}={r.failures}" for r in failing)
        raise QualityGateError(f"data quality rules failed: {names}")
