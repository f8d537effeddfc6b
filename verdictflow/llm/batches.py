"""Bounds on the memory of Python workers that process texts."""

import pyarrow as pa
from pyspark.sql import DataFrame

#: Spark's default is 10,000 rows, which is much memory where each row is a document.
TEXTS = 2000


def with_text_batches(docs: DataFrame) -> DataFrame:
    """``docs`` itself; its session sends at most `TEXTS` rows at once to a Python worker from now on."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    conf = docs.sparkSession.conf
    if not 0 < int(conf.get(name)) <= TEXTS:
        conf.set(name, str(TEXTS))
    return docs


def release_memory() -> None:
    """Give the memory of past batches back; workers live on after a task and would keep it."""
    pa.default_memory_pool().release_unused()
