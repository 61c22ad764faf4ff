"""JSON Lines logs: read with a fixed schema, append new records.

Audit logs fail fast on a malformed line, because a silently dropped request
would skew every summary; run logs drop malformed lines, because a crashed
writer may leave a partial last line. Blank lines are skipped in both modes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Times are kept to the microsecond.
TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def read_log(spark: SparkSession, path: str, schema: T.StructType, strict: bool = True) -> DataFrame:
    """Read JSON Lines with ``schema``; ``strict`` fails on a line that isn't a JSON object, otherwise it is dropped."""
    if not strict:
        return spark.read.schema(schema).options(mode="DROPMALFORMED").json(path)
    lines = spark.read.text(path).where(F.col("value").rlike(r"\S"))
    record = F.when(F.col("value").rlike(r"^\s*\{"), F.from_json("value", schema, TIMES | {"mode": "FAILFAST"})).otherwise(
        F.raise_error(F.lit("a line of the log is not a JSON object")))
    return lines.select(record.alias("record")).select("record.*")


def append_log(df: DataFrame, path: str) -> None:
    """Append records as JSON Lines files under ``path``; earlier lines stay as they are."""
    df.write.mode("append").options(**TIMES).json(path)
