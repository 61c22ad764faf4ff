"""Stored tables that change part by part, as immutable files and a log of versions.

The rows of a table are dealt to parts by a hash of some columns. A change
writes the parts that it touches as new files and leaves all others alone; a
version lists the files of each part. Readers see a
version only once it is complete, and files that a version names are never
overwritten, so a change may read the table that it replaces.
"""

from __future__ import annotations

import json
import time
import uuid
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

#: What became of a row in a change, and how many records of the batch it stands for.
CHANGE, RECORDS = "_change", "_records"
COUNTS = ("inserted", "updated", "deleted")
_LOG = ("seq long, version string, micro_batch long, schema string, parts map<string,array<string>>, "
        "counts struct<inserted:long,updated:long,deleted:long>")
#: A part is written anew once rows were appended to it so many times.
APPENDS = 20


@dataclass(frozen=True)
class VersionedTable:
    """A table under ``root`` whose rows are dealt to ``parts`` parts by a hash of ``keys``.

    Without a number of parts, each combination of keys is a part of its own;
    that suits a few large slices, such as days.
    """

    root: str
    keys: tuple[str, ...]
    parts: int | None = 32

    def _part(self) -> Column:
        label = F.xxhash64(*self.keys)
        return (F.pmod(label, F.lit(self.parts)) if self.parts else label).cast("string")

    def _log(self) -> str:
        return f"{self.root.rstrip('/')}/_versions"

    def _data(self) -> str:
        return f"{self.root.rstrip('/')}/data"

    def current(self, spark: SparkSession, before: int | None = None) -> Row | None:
        """The newest version, or the newest that holds nothing of micro-batch ``before`` and later ones."""
        try:
            log = spark.read.schema(_LOG).json(self._log())
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":  # nothing was written yet
                return None
            raise
        if before is not None:
            log = log.where(F.col("micro_batch").isNull() | (F.col("micro_batch") < before))
        return log.orderBy(F.desc("seq")).first()

    def read(self, spark: SparkSession, before: int | None = None, parts: list[str] | None = None) -> DataFrame | None:
        """The table, or some of its parts; None if nothing was written yet."""
        version = self.current(spark, before)
        if version is None:
            return None
        schema = StructType.fromJson(json.loads(version["schema"]))
        live = defaultdict(list)
        for part, written in version["parts"].items():
            for one in written if parts is None or part in parts else []:
                live[one].append(part)
        if not live:
            return spark.createDataFrame([], schema)
        stored = spark.read.schema(StructType([*schema]).add("_version", StringType()).add("_part", StringType())).option(
            "basePath", self._data()).parquet(*(f"{self._data()}/_version={v}" for v in live))
        mine = reduce(Column.__or__, ((F.col("_version") == v) & F.col("_part").isin(p) for v, p in live.items()))
        return stored.where(mine).select(*schema.names)

    def touched(self, rows: DataFrame) -> list[str]:
        """The parts in which the keys of ``rows`` lie."""
        return [r[0] for r in rows.select(self._part().alias("part")).distinct().collect()]

    def write(self, rows: DataFrame, micro_batch: int | None = None, parts: list[str] | None = None) -> dict[str, int]:
        """Make ``rows`` the content of ``parts``, by default of the whole table, as a new version.

        A column ``CHANGE`` says which rows are inserted, updated or deleted;
        they are counted while they are written. Updates count every record
        of the batch that inserted no row. Returns these counts, or nulls
        without that column. If there are no parts to write, nothing changes.
        """
        if parts == []:
            return dict.fromkeys(COUNTS, 0)
        version, counts = self._write_files(rows)
        last = self.current(rows.sparkSession, micro_batch) if parts is not None else None
        new = self._parts_of(rows.sparkSession, version) if parts is None else parts
        self._record(rows, version, micro_batch, {**(last["parts"] if last else {}), **dict.fromkeys(new, [version])}, counts)
        return counts

    def append(self, rows: DataFrame, micro_batch: int | None = None) -> None:
        """Add ``rows`` without touching stored files, but for parts that consist of many small ones."""
        last = self.current(rows.sparkSession, micro_batch)
        known = last["parts"] if last else {}
        if crowded := [part for part, written in known.items() if len(written) >= APPENDS]:
            rows = rows.unionByName(self.read(rows.sparkSession, micro_batch, crowded), allowMissingColumns=True)
        version, counts = self._write_files(rows)
        kept = {part: [] if part in crowded else written for part, written in known.items()}
        new = {part: [*kept.get(part, []), version] for part in self._parts_of(rows.sparkSession, version)}
        self._record(rows, version, micro_batch, {**kept, **new}, counts)

    def change(self, touched: DataFrame, apply: Callable[[DataFrame], DataFrame], micro_batch: int | None = None) -> dict[str, int]:
        """Apply a change to the parts in which the keys of ``touched`` lie, and to no others.

        ``apply`` takes the stored rows of these parts and returns their new
        rows. With a ``micro_batch``, a replay starts from the version that
        the first attempt started from.
        """
        parts = self.touched(touched)
        return self.write(apply(self.read(touched.sparkSession, micro_batch, parts)), micro_batch, parts)

    def _write_files(self, rows: DataFrame) -> tuple[str, dict[str, int]]:
        version, seen = uuid.uuid4().hex, Observation()
        dealt = rows.withColumn("_part", self._part()).hint("rebalance", "_part")
        if CHANGE in rows.columns:
            change = F.col(CHANGE)
            inserted = F.sum(F.when(change == "inserted", 1).otherwise(0))
            loaded = F.sum(F.when(change.isin("inserted", "updated"), F.col(RECORDS)).otherwise(0))
            deleted = F.sum(F.when(change == "deleted", 1).otherwise(0))
            # Counted behind the exchange: adaptive execution drops steps before one that turns out empty.
            dealt = dealt.observe(seen, *(c.alias(name) for name, c in zip(COUNTS, (inserted, loaded - inserted, deleted)))).where(
                change != "deleted").drop(CHANGE, RECORDS)
        dealt.write.partitionBy("_part").parquet(f"{self._data()}/_version={version}")
        return version, {name: (seen.get[name] or 0) if CHANGE in rows.columns else None for name in COUNTS}

    def _parts_of(self, spark: SparkSession, version: str) -> list[str]:
        written = spark.read.schema("_part string").option("basePath", f"{self._data()}/_version={version}")
        return [r[0] for r in written.parquet(f"{self._data()}/_version={version}").distinct().collect()]

    def _record(self, rows: DataFrame, version: str, micro_batch: int | None, parts: dict[str, list[str]], counts: dict) -> None:
        schema = rows.drop(CHANGE, RECORDS).schema.json()
        entry = (time.time_ns(), version, micro_batch, schema, parts, tuple(counts.values()))
        rows.sparkSession.createDataFrame([entry], _LOG).coalesce(1).write.mode("append").json(self._log())
