"""Session settings the jobs rely on.

All jobs assume a UTC session time zone (stored times are UTC instants and
dates are UTC dates) and adaptive query execution for shuffle sizing and skew
splitting. ``configure`` applies these to an existing session; ``build_session``
creates a local session for tools and tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


_SHIPPED: set[str] = set()


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job depends on and ship the package to executors."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make ``creatorlens`` importable by Python workers, once per application.

    Arrow-batched steps (``mapInPandas``, ``applyInPandas``, pandas UDFs) run
    library functions on executors; the package is zipped and added with
    ``addPyFile`` so workers import the same code as the driver.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="creatorlens-pyfiles-")
    archive = os.path.join(folder, "creatorlens.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(root, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def build_session(master: str = "local[8]", shuffle_partitions: int = 8,
                  app_name: str = "creatorlens", extra: dict | None = None) -> SparkSession:
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def shared_scratch(spark: SparkSession, what: str) -> str:
    """A fresh folder name on storage that every executor sees.

    The folder lies under ``spark.checkpoint.dir``, or under the session's
    warehouse folder where no checkpoint folder is configured.
    """
    root = (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
            or spark.conf.get("spark.sql.warehouse.dir"))
    return f"{root.rstrip('/')}/{what}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, what: str = "table") -> DataFrame:
    """Write ``df`` as Parquet to shared storage and read it back.

    Cuts the lineage: a lost executor costs a re-read of the written rows, not
    a recomputation of the steps before them.
    """
    path = shared_scratch(df.sparkSession, what)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
