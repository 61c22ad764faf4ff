"""Idempotent loads: upserts by key and synchronized children.

Each function takes the stored rows and a batch and returns the new rows, with
a column that says what became of each. ``VersionedTable.change`` applies them
to the parts of a stored table that a batch touches, and counts the changes.
Repeating a load with the same batch gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creatorlens.operators.versions import CHANGE, RECORDS


def latest_per_key(batch: DataFrame, keys: list[str], order: str) -> DataFrame:
    """The record with the greatest ``order`` per key, without that column, and the number of records it stands for."""
    rest = [c for c in batch.columns if c not in (*keys, order)]
    newest = batch.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.col(order)).alias("_newest"), F.count("*").alias(RECORDS))
    return newest.select(*keys, "_newest.*", RECORDS)


def upsert(stored: DataFrame, batch: DataFrame, keys: list[str], now: Column | None = None, created: str = "created_at",
           updated: str = "updated_at", in_scope: Column | None = None) -> DataFrame:
    """The stored rows after loading a batch with one record per key; the batch's values win.

    Loaded rows keep the time when they were first ``created`` and are
    ``updated`` now; columns that the batch lacks keep their value. Stored
    rows without a record stay, but those that are ``in_scope`` are marked as
    deleted.
    """
    now = now if now is not None else F.current_timestamp()
    old = stored.select(*keys, F.struct(*(c for c in stored.columns if c not in keys)).alias("_old"),
                        (in_scope if in_scope is not None else F.lit(False)).alias("_in_scope"))
    new = batch.select(*keys, F.struct(*(c for c in batch.columns if c not in keys)).alias("_new"),
                       (F.col(RECORDS) if RECORDS in batch.columns else F.lit(1)).alias(RECORDS))
    loaded = F.col("_new").isNotNull()

    def value(name: str) -> Column:
        if name in keys:
            return F.col(name)
        before = F.col("_old")[name]
        if name == created:
            return F.coalesce(before, F.when(loaded, now)).alias(name)
        if name == updated:
            return F.when(loaded, now).otherwise(before).alias(name)
        return (F.when(loaded, F.col("_new")[name]).otherwise(before) if name in batch.columns else before).alias(name)

    change = (F.when(loaded & F.col("_old").isNull(), "inserted").when(loaded, "updated")
              .when(F.col("_in_scope"), "deleted").otherwise("kept"))
    return old.join(new, keys, "full_outer").select(*map(value, stored.columns), change.alias(CHANGE), RECORDS)


def sync_children(stored: DataFrame, batch: DataFrame, parents: DataFrame, parent_key: str, keys: list[str],
                  now: Column | None = None) -> DataFrame:
    """The stored rows after replacing the children of ``parents`` by those in the batch.

    Their stored children that the batch lacks are deleted, its other records
    upserted. Children of other parents stay, and their records in the batch
    are ignored; a child never changes its parent. Without parents nothing
    changes, and an empty batch clears all their children.
    """
    parents = parents.select(parent_key).distinct()
    marked = stored.join(parents.withColumn("_chosen", F.lit(True)), parent_key, "left")
    return upsert(marked, batch.join(parents, parent_key, "left_semi"), keys, now,
                  in_scope=F.coalesce("_chosen", F.lit(False))).drop("_chosen")
