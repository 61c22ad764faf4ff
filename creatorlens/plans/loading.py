"""Loads of landed posts and record batches into the stored tables."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlens.operators import ingest, loads
from creatorlens.operators.versions import RECORDS, VersionedTable
from creatorlens.session import materialize, shared_scratch
from creatorlens.sources.tables import SCHEMAS, Tables
from creatorlens.streaming.ingest import IngestLayout, run_ingest
from creatorlens.streaming.payments import stream_payments

LOG = logging.getLogger(__name__)

INGEST_COLUMNS = ["id", "likes_count", "comments_count", "caption", "owner_username", "posted_at",
                  "raw_payload", "collected_at", "updated_at"]
PARSED_COLUMNS = ["batch_id", "landed_at", "id", "short_code", "post_type", "product_type", "caption",
                  "likes_count", "comments_count", "posted_at", "owner_username", "owner_id", "images",
                  "child_posts", "music_info", "raw_payload"]
#: The id of each record table, in the order in which a batch is loaded.
RECORD_KEYS = {"campaigns": "campaign_id", "attributions": "post_campaign_attribution_id", "payment_events": "payment_event_id"}
RECORD_TAIL_NAMES = ["synthetic_source", "raw_payload", "created_at", "updated_at"]


def parse_post_payloads(spark: SparkSession, base: str) -> DataFrame:
    """Typed post columns of every valid landed line; repeats stay separate rows."""
    parsed, _ = ingest.valid_lines(Tables(spark, base).landed_posts)
    return parsed.select(*PARSED_COLUMNS)


def quarantined_payloads(spark: SparkSession, base: str) -> DataFrame:
    """Landed lines that are not JSON objects with a non-empty id, with their batch and reason."""
    _, quarantine = ingest.valid_lines(Tables(spark, base).landed_posts)
    return quarantine


def ingest_post_batches(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The posts table after loading every landed batch with the restartable file stream.

    Posts, links, counts, quarantined lines and the restart record are written
    under ``root``, or a fresh folder on the session's shared storage.
    """
    t = Tables(spark, base)
    layout = IngestLayout(root or shared_scratch(spark, "ingest"))
    return run_ingest(spark, base, layout, t.ig_posts, t.post_sources).select(*INGEST_COLUMNS)


def stream_campaign_payments(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Each campaign's daily payment totals after streaming all payment events not yet counted under ``root``."""
    return stream_payments(spark, base, root or shared_scratch(spark, "payment-stream"))


def batch_load_counts(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    lines = t.landed_posts
    parsed, _ = ingest.valid_lines(lines)
    return ingest.batch_load_counts(t.ig_posts, t.post_sources, lines, parsed)


def insert_new_post_sources(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    parsed, _ = ingest.valid_lines(t.landed_posts)
    return ingest.insert_links(t.post_sources, parsed)


def conform(records: DataFrame, name: str) -> DataFrame:
    """Records cast to the schema of a stored table, each with its typed fields as JSON payload."""
    own = [f for f in SCHEMAS[name].fields if f.name not in RECORD_TAIL_NAMES]
    return records.select(
        *(F.col(f.name).cast(f.dataType).alias(f.name) for f in own),
        *(c for c in records.columns if c not in (*(f.name for f in own), "raw_payload"))).withColumn(
        "raw_payload", F.to_json(F.struct(*(f.name for f in own)), {"dateFormat": "yyyy-MM-dd"}))


def stored_table(root: str, name: str) -> VersionedTable:
    """A record table under ``root``; payments lie together with those of the same attribution."""
    key = "post_campaign_attribution_id" if name == "payment_events" else RECORD_KEYS[name]
    return VersionedTable(f"{root}/{name}", (key,))


def load_records(table: VersionedTable, records: DataFrame, name: str, now: Column, order: str | None = None) -> dict[str, int]:
    """Upsert a batch of campaign or attribution records into a stored table; returns and logs what changed.

    Of several records with one id the one with the greatest ``order`` wins.
    """
    key = RECORD_KEYS[name]
    batch = conform(records, name).drop("created_at", "updated_at")
    batch = materialize(loads.latest_per_key(batch, [key], order) if order else batch.withColumn(RECORDS, F.lit(1)), "record-batch")
    counts = table.change(batch, lambda stored: loads.upsert(stored, batch, [key], now))
    LOG.info("%s: %s", name, counts)
    return counts


def sync_payments(table: VersionedTable, records: DataFrame, attributions: DataFrame, now: Column) -> dict[str, int]:
    """Replace the stored payments of some attributions by those in a batch; returns and logs what changed."""
    parent = "post_campaign_attribution_id"
    batch = materialize(conform(records, "payment_events").drop("created_at", "updated_at").withColumn(RECORDS, F.lit(1)), "record-batch")
    parents = materialize(attributions.select(parent).distinct(), "record-parents")
    counts = table.change(parents, lambda stored: loads.sync_children(stored, batch, parents, parent, ["payment_event_id"], now))
    LOG.info("payment_events: %s", counts)
    return counts


def load_campaign_records(spark: SparkSession, root: str, batch: dict[str, DataFrame], now: Column) -> DataFrame:
    """The record load job: bring campaigns, attributions and their payments into the tables under ``root``.

    The payments of the batch's attributions are replaced as a whole. Returns
    one row per table: what changed, the batch's records and the stored rows.
    """
    report = []
    for name in RECORD_KEYS:
        table = stored_table(root, name)
        if name == "payment_events":
            counts = sync_payments(table, batch[name], batch["attributions"], now)
        else:
            counts = load_records(table, batch[name], name, now)
        report.append((name, counts["inserted"], counts["updated"], counts["deleted"], counts["inserted"] + counts["updated"],
                       table.read(spark).count()))
    return spark.createDataFrame(report, "table_name string, inserted long, updated long, deleted long, total long, stored_rows long")


def timestamp_literal(value: str | dt.datetime) -> Column:
    return F.lit(value).cast("timestamp")


# DuckDB statements over the stored tables (registered as views under their
# names) that state what the link and batch-count queries return, used as tests.
VALID_LANDED_SQL = """
    SELECT batch_id, source_hashtag, landed_at, json_extract_string(payload, '$.id') AS id
    FROM landed_posts
    WHERE CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
               THEN coalesce(json_extract_string(payload, '$.id'), '') <> '' ELSE false END
"""

INSERT_NEW_POST_SOURCES_SQL = f"""
WITH valid AS ({VALID_LANDED_SQL}),
pairs AS (SELECT id AS post_id, source_hashtag, min(landed_at) AS collected_at FROM valid GROUP BY ALL)
SELECT post_id, source_hashtag, collected_at FROM post_sources
UNION ALL
SELECT p.post_id, p.source_hashtag, p.collected_at
FROM pairs p ANTI JOIN post_sources s ON p.post_id = s.post_id AND p.source_hashtag = s.source_hashtag
"""

BATCH_LOAD_COUNTS_SQL = f"""
WITH batches AS (
    SELECT batch_id, row_number() OVER (ORDER BY min(landed_at), batch_id) AS seq FROM landed_posts GROUP BY batch_id
), valid AS (SELECT v.*, b.seq FROM ({VALID_LANDED_SQL}) v JOIN batches b USING (batch_id)),
new_ids_per_batch AS (
    SELECT seq, count(*) AS inserted FROM (
        SELECT id, min(seq) AS seq FROM valid ANTI JOIN ig_posts p ON valid.id = p.id GROUP BY id)
    GROUP BY seq
),
new_links AS (
    SELECT seq, count(*) AS links FROM (
        SELECT id, source_hashtag, min(seq) AS seq FROM valid
        ANTI JOIN post_sources s ON valid.id = s.post_id AND valid.source_hashtag = s.source_hashtag
        GROUP BY ALL)
    GROUP BY seq
), totals AS (SELECT seq, count(*) AS total FROM valid GROUP BY seq)
SELECT b.batch_id, coalesce(i.inserted, 0)::BIGINT AS inserted,
       (coalesce(t.total, 0) - coalesce(i.inserted, 0))::BIGINT AS updated,
       coalesce(l.links, 0)::BIGINT AS source_links_inserted, coalesce(t.total, 0)::BIGINT AS total
FROM batches b LEFT JOIN new_ids_per_batch i USING (seq) LEFT JOIN new_links l USING (seq) LEFT JOIN totals t USING (seq)
"""

QUARANTINED_PAYLOADS_SQL = """
WITH lines AS (
    SELECT batch_id, source_hashtag, landed_at, payload,
           coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) AS is_object
    FROM landed_posts
)
SELECT batch_id, source_hashtag, landed_at, payload,
       CASE WHEN is_object THEN 'missing_id' ELSE 'unparsable' END AS reason
FROM lines
WHERE NOT coalesce(CASE WHEN is_object THEN json_extract_string(payload, '$.id') <> '' END, false)
"""

STREAM_CAMPAIGN_PAYMENTS_SQL = """
SELECT campaign_id, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS payment_date, count(*) AS payment_events,
       count(*) FILTER (WHERE is_refunded) AS refunded_events, sum(payment_amount_krw)::DECIMAL(38,2) AS gross_payment_amount_krw,
       sum(CASE WHEN is_refunded THEN -payment_amount_krw ELSE payment_amount_krw END)::DECIMAL(38,2) AS net_payment_amount_krw
FROM (SELECT DISTINCT ON (payment_event_id) * FROM payment_events) GROUP BY ALL
"""
