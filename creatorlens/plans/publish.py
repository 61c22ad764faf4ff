"""Publishing results as views or fully rebuilt tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def materialize(df: DataFrame, name: str, kind: str = "table") -> DataFrame:
    """Publish ``df`` as a temporary view (``kind="view"``) or a rebuilt Parquet table.

    A table is written with overwrite semantics to the path ``name`` and the
    returned DataFrame reads it back, so later steps start from the stored
    data instead of recomputing the lineage.
    """
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df
    if kind == "table":
        df.write.mode("overwrite").parquet(name)
        return df.sparkSession.read.parquet(name)
    raise ValueError(f"unknown kind {kind!r}")
