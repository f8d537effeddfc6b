"""A table by day of which only the days that change are written again.

Every batch holds whole days, and readers take each day from the last batch
that has it.  A day without rows can be in a batch too: it replaces an earlier
one that had some.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdictflow.functions.storage import materialize
from verdictflow.sources.outputs import Outputs


class DailyTable:
    """Distinct rows with a ``day``, kept as the tables ``name`` and ``days`` of ``outputs``."""

    def __init__(self, outputs: Outputs, name: str):
        self.outputs, self.name = outputs, name

    def _days(self) -> DataFrame | None:
        """The last batch of each day, with the number and the digest of its rows."""
        found = self.outputs.read_all("days")
        if found is None:
            return None
        return found.groupBy("day").agg(F.max(F.struct("batch", "size", "digest")).alias("last")).select("day", "last.*")

    def publish(self, rows: DataFrame) -> list:
        """Make ``rows`` the content of the table, and return the days that had to be written."""
        rows = materialize(rows)
        sums = rows.groupBy("day").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64(*rows.columns)).alias("digest"))
        before = self._days()
        if before is not None:
            old = before.select("day", F.col("size").alias("old_size"), F.col("digest").alias("old_digest"))
            sums = sums.join(old, "day", "full").fillna(0).where("size != old_size OR digest != old_digest").select("day", "size", "digest")
        batch = len(self.outputs.runs())
        changed = materialize(sums.withColumn("batch", F.lit(batch)))
        days = [r.day for r in changed.select("day").orderBy("day").collect()]  # one value per day
        if days or before is None:
            self.outputs.commit(f"batch {batch}", {self.name: rows.join(changed.select("day", "batch"), "day"), "days": changed})
        return days

    def read(self) -> DataFrame:
        """All rows of the table."""
        return self.outputs.read_all(self.name).join(self._days().select("day", "batch"), ["day", "batch"]).drop("batch")
