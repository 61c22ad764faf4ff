"""Incremental, restartable ingestion of landed post payload files.

Landed lines are read as a file stream with a fixed schema. Each micro-batch
is applied in ``foreachBatch``:

1. parse the lines; invalid ones (unparsable JSON, no id) go to a quarantine
   folder for that micro-batch;
2. upsert the valid lines into the posts table: a new version in which only the
   parts that hold their posts are written anew;
3. add the (post, hashtag) links that the links table lacks, as a new version;
4. record the loader's counts per landed batch;
5. record the micro-batch and its last landed batch as finished.

Streaming checkpoints make the stream resume after the last committed
micro-batch. A replayed micro-batch starts from the versions that its first
attempt started from and writes new ones, so replays and restarts give the
same tables and counts. Posts keep the landing time of the line that they were
last taken from, so a line that arrives after a newer one changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlens.operators import ingest
from creatorlens.operators.versions import VersionedTable
from creatorlens.session import materialize
from creatorlens.sources.tables import SCHEMAS, table_path


@dataclass
class IngestLayout:
    """Where an ingestion keeps its tables and bookkeeping, under one shared root."""

    root: str

    @property
    def posts(self) -> VersionedTable:
        return VersionedTable(f"{self.root}/posts", ("id",))

    @property
    def links(self) -> VersionedTable:
        return VersionedTable(f"{self.root}/post_sources", ("post_id",))

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def load_counts(self) -> str:
        return f"{self.root}/load_counts"

    @property
    def finished(self) -> str:
        return f"{self.root}/finished_batches"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_stream_checkpoint"


def seed_tables(spark: SparkSession, layout: IngestLayout, posts: DataFrame, links: DataFrame) -> None:
    """Start the versioned tables from existing posts and links, once."""
    if layout.posts.current(spark) is None:
        layout.posts.write(posts)
    if layout.links.current(spark) is None:
        layout.links.write(links)


def apply_micro_batch(spark: SparkSession, layout: IngestLayout, lines: DataFrame, batch_id: int) -> None:
    parsed, quarantined = ingest.valid_lines(lines)
    (quarantined.withColumn("micro_batch", F.lit(batch_id))
     .write.mode("overwrite").parquet(f"{layout.quarantine}/micro_batch={batch_id}"))
    parsed = materialize(parsed, "parsed-lines")
    changed = layout.posts.touched(parsed)
    posts = layout.posts.read(spark, batch_id, changed)
    linked = parsed.select(F.col("id").alias("post_id"))
    links = layout.links.read(spark, batch_id, layout.links.touched(linked))
    (ingest.batch_load_counts(posts, links, lines, parsed).withColumn("micro_batch", F.lit(batch_id))
     .write.mode("overwrite").parquet(f"{layout.load_counts}/micro_batch={batch_id}"))
    layout.posts.write(ingest.apply_landed(posts, parsed), batch_id, changed)
    layout.links.append(ingest.new_links(links, parsed), batch_id)
    (lines.agg(F.max(F.struct("landed_at", "batch_id")).alias("_last"))
     .select(F.lit(batch_id).alias("micro_batch"), F.col("_last.batch_id").alias("last_landed_batch"),
             F.col("_last.landed_at").alias("last_landed_at"))
     .write.mode("overwrite").json(f"{layout.finished}/micro_batch={batch_id}"))


def table_stream(spark: SparkSession, base: str, name: str, max_files: int | None = None) -> DataFrame:
    """The files of a stored table as a stream with the table's fixed schema."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("basePath", base)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A one-character class makes the table path a pattern, so a single file is streamed too.
    pattern = table_path(base, name)
    return reader.parquet(pattern[:-1] + f"[{pattern[-1]}]")


def run_ingest(spark: SparkSession, landing_dir: str, layout: IngestLayout, posts: DataFrame | None = None,
               links: DataFrame | None = None) -> DataFrame:
    """Apply every landed file not yet applied, then stop; returns the current posts table."""
    if posts is not None and links is not None:
        seed_tables(spark, layout, posts, links)
    query = (table_stream(spark, landing_dir, "landed_posts").writeStream
             .foreachBatch(lambda df, batch_id: apply_micro_batch(spark, layout, df, batch_id))
             .option("checkpointLocation", layout.checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return layout.posts.read(spark).select(*SCHEMAS["ig_posts"].names)
