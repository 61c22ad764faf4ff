"""Rounding that matches Python's ``round`` on floats.

Evaluation and log reports state rates and latencies as Python rounds them:
half to even on the exact binary value (``round(2.675, 2) == 2.67``). Spark's
``bround`` rounds the shortest decimal form instead, which differs on such
values, and SQL has no exact binary-to-decimal conversion to decide them.
This helper applies Python's rule with a vectorized pandas UDF: values move
to the Python workers in Arrow batches, each task rounds its own partition,
and no row waits for another, so it runs on log lines as well as on report
rows.
"""

from __future__ import annotations

import functools

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


@functools.lru_cache(maxsize=None)
def _rounder(places: int):
    @F.pandas_udf("double")
    def rounded(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if v is None or v != v else round(float(v), places)).astype("float64")

    return rounded


def py_round(value: Column, places: int) -> Column:
    return _rounder(places)(value.cast("double"))
