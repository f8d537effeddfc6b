"""Intermediate tables on the storage that the session names.

Executors and the driver of a cluster share only some folders: the one in
``spark.checkpoint.dir`` and the warehouse.  Intermediate tables go there as
Parquet, so a lost executor costs a re-read and not a recomputation, and every
executor sees them.  Each `Scratch` owns one folder that it created; the
folder goes when `close` is called, or else when the application ends.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, or its warehouse where none is set."""
    named = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    return (named or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


class Scratch:
    """A folder of intermediate tables that removes itself."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._count = 0
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path(f"{shared_folder(spark)}/intermediate-{uuid.uuid4().hex}")
        self._fs = self._path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` once and return the written table."""
        self._count += 1
        target = f"{self._path.toString()}/{self._count}"
        df.write.parquet(target)
        return self._spark.read.schema(df.schema).parquet(target)

    def close(self) -> None:
        """Remove this folder; the tables kept in it can no longer be read."""
        self._fs.delete(self._path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once and read it back; the files go when the application ends."""
    return Scratch(df.sparkSession).keep(df)
