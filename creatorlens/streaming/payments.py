"""Daily payment totals of each campaign, kept current as payment events arrive.

Events are read as a file stream. The stream's state holds the id of every
event seen, without a watermark, so a repeated delivery counts once and no
event is too late. Each micro-batch adds the sums of its new events to the
stored totals, as a new version in which only the parts with their campaigns
are written anew. A micro-batch that is replayed after a stop starts from the
totals before its first attempt, so nothing counts twice.

For many events, keep the state in RocksDB (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlens.functions.columns import count_if
from creatorlens.operators.versions import VersionedTable
from creatorlens.session import configure, materialize
from creatorlens.streaming.ingest import table_stream

DAY = ["campaign_id", "payment_date"]
COUNTS = ["payment_events", "refunded_events"]
TOTALS = ("campaign_id string, payment_date date, payment_events long, refunded_events long, "
          "gross_payment_amount_krw decimal(38,2), net_payment_amount_krw decimal(38,2)")
AMOUNTS = ["gross_payment_amount_krw", "net_payment_amount_krw"]


def daily_totals(events: DataFrame) -> DataFrame:
    """Events, refunds, gross and net amount per campaign and UTC day."""
    amount = F.col("payment_amount_krw").cast("decimal(28,2)")
    return events.groupBy("campaign_id", F.to_date("event_ts").alias("payment_date")).agg(
        F.count("*").alias("payment_events"), count_if(F.col("is_refunded")).alias("refunded_events"),
        F.sum(amount).cast("decimal(38,2)").alias("gross_payment_amount_krw"),
        F.sum(F.when(F.col("is_refunded"), -amount).otherwise(amount)).cast("decimal(38,2)").alias("net_payment_amount_krw"))


def add_totals(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored totals and those of new events, added up by day."""
    return stored.unionByName(fresh).groupBy(*DAY).agg(
        *(F.sum(name).alias(name) for name in COUNTS), *(F.sum(name).cast("decimal(38,2)").alias(name) for name in AMOUNTS))


def totals_table(root: str) -> VersionedTable:
    return VersionedTable(f"{root}/totals", ("campaign_id",))


def apply_events(root: str, events: DataFrame, batch_id: int) -> None:
    """Add one micro-batch of events that were never seen before to the totals under ``root``."""
    table, fresh = totals_table(root), materialize(daily_totals(events), "new-totals")
    if table.current(fresh.sparkSession, batch_id) is None:
        table.write(fresh, batch_id)
    else:
        table.change(fresh, lambda stored: add_totals(stored, fresh), batch_id)


def stream_payments(spark: SparkSession, base: str, root: str, max_files: int | None = None) -> DataFrame:
    """Count all payment events under ``base`` that were not counted yet, then stop; returns the totals.

    The totals, the state and the stream's progress lie under ``root``, where
    the next call goes on. ``max_files`` bounds a micro-batch.
    """
    configure(spark)
    events = table_stream(spark, base, "payment_events", max_files).select(
        "payment_event_id", "campaign_id", "event_ts", "payment_amount_krw", "is_refunded")
    query = (events.dropDuplicates(["payment_event_id"]).writeStream
             .foreachBatch(lambda batch, batch_id: apply_events(root, batch, batch_id))
             .option("checkpointLocation", f"{root}/_stream_checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    totals = totals_table(root).read(spark)
    return totals if totals is not None else spark.createDataFrame([], TOTALS)
