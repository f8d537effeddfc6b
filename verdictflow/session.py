"""Spark session settings the flows expect.

``build_session`` is for command-line runs and tests; on a cluster the
session usually exists already and ``configure`` applies the few SQL
settings the library relies on without touching cluster resources.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

SQL_SETTINGS = {
    # Event times are instants; day and hour buckets are computed in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Runtime re-planning: coalesce small shuffles, split skewed join keys,
    # and turn joins into broadcasts only when measured sizes allow it.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    for k, v in SQL_SETTINGS.items():
        spark.conf.set(k, v)
    return spark


def build_session(master: str = "local[*]", app: str = "verdictflow", shuffle_partitions: int = 8) -> SparkSession:
    """A session for local runs and tests, with the UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", os.environ.get("VERDICTFLOW_DRIVER_MEMORY", "8g"))
    )
    for k, v in SQL_SETTINGS.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of the session.

    Stateful streaming functions run in executor-side Python processes and
    import the package there.  The package is zipped once per application and
    added with ``addPyFile``, which distributes it to every executor.
    """
    import pathlib
    import tempfile
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    root = pathlib.Path(__file__).resolve().parent
    handle = tempfile.NamedTemporaryFile(prefix="verdictflow-", suffix=".zip", delete=False)
    with zipfile.ZipFile(handle, "w", zipfile.ZIP_DEFLATED) as z:
        for path in root.rglob("*"):
            if path.is_file() and "__pycache__" not in path.parts:
                z.write(path, pathlib.Path("verdictflow") / path.relative_to(root))
    handle.close()
    sc.addPyFile(handle.name)
    _SHIPPED.add(app)
