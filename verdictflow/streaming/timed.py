"""Keyed state with event-time timers for decisions that late rows may change.

Spark drops rows that are later than its watermark.  Here no row may get lost,
so events carry no event time themselves; separate clock rows, which may be
dropped without harm, move the watermark.  A deadline is a timer: when the
watermark passes it, the case is decided.  A row that arrives after that still
finds the state and replaces the result.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
CLOCK_SCHEMA = "key string, clock timestamp"
#: Output rows that leave the state of a key together.
TOGETHER = 1000


@contextmanager
def state_on_disk(spark: SparkSession):
    """Start streams whose keyed state lives in RocksDB; the session's own setting comes back afterwards."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.set(name, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def end_of_input(spark: SparkSession, run_dir: str, at) -> DataFrame:
    """A stream of clock rows that says that all input up to ``at`` is there."""
    row = spark.createDataFrame([("", at)], CLOCK_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(f"{run_dir}/clock")
    return spark.readStream.schema(CLOCK_SCHEMA).parquet(f"{run_dir}/clock")


def with_clock(events: DataFrame, ticks: list[DataFrame]) -> DataFrame:
    """Add clock rows (``key``, ``clock``) to an event stream and let them move the watermark.

    The clock runs a millisecond ahead, so what falls on a moment is past once the clock shows it.
    Its rows end here.
    """
    clock = None
    for t in ticks:
        rows = t.select("key", F.lit("tick").alias("kind"), (F.col("clock") + F.expr("interval 1 millisecond")).alias("clock"))
        clock = rows if clock is None else clock.unionByName(rows)
    merged = events.withColumn("clock", F.lit(None).cast("timestamp")).unionByName(clock, allowMissingColumns=True)
    return merged.withWatermark("clock", "0 seconds").where("clock is null")


class Decider(StatefulProcessor):
    """Keeps the facts of a key, decides it by event time and writes what changed.

    A subclass reads events in ``learn``, and returns in ``settle`` the changed
    output rows and the next deadline that time alone may bring.
    """

    def init(self, handle) -> None:
        self.handle = handle
        self.facts = handle.getValueState("facts", "doc string")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        yield from self._update(key[0], list(rows), timerValues)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        yield from self._update(key[0], [], timerValues)

    def _update(self, key: str, events: list, timers) -> Iterator[Row]:
        facts = json.loads(self.facts.get()[0]) if self.facts.exists() else {}
        now = (timers.getCurrentWatermarkInMs() - 1) * 1000
        self.learn(facts, events)
        changed, deadline = self.settle(key, facts, now)
        if deadline is not None and deadline > now:
            self.handle.registerTimer(max(-(-deadline // 1000), now // 1000 + 1) + 1)
        facts["version"] = facts.get("version", 0) + 1
        self.facts.update((json.dumps(facts),))
        for i in range(0, len(changed), TOGETHER):
            yield Row(changed=json.dumps([row | {"version": facts["version"]} for row in changed[i : i + TOGETHER]]))

    def learn(self, facts: dict, events: list) -> None:
        raise NotImplementedError

    def settle(self, key: str, facts: dict, now: int) -> tuple[list[dict], int | None]:
        raise NotImplementedError

    def close(self) -> None:
        pass


def decide(events: DataFrame, decider: Decider, schema: str) -> DataFrame:
    """The output rows of ``decider`` for every ``key``.

    They leave the state as JSON: with millions of keys, a table with all columns for each takes longer than its decision.
    """
    changed = events.groupBy("key").transformWithState(decider, "changed string", "Append", "EventTime")
    return changed.select(F.inline(F.from_json("changed", f"array<struct<{schema}>>")))
