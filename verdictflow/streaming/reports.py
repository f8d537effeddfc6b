"""Continuous moderation decisions.

Reports, moderator reviews, objections and objection reviews stream in keyed
by report id, and each report is decided by the rules of the batch job in
whatever order the rows arrive.  The facts of a report are a streaming
aggregation, and whatever changes is decided in the same micro-batch, without
a call to Python for each report.

The deadline for an objection is a timer.  A report whose deadline lies behind
the newest event is decided at once; the few that still wait go on to a keyed
state, where the timer deletes the post unless an objection came first.

Each objection is also labelled: accepted, duplicate, early, late, no-wait or
orphan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictflow import params
from verdictflow.functions.order import MICROS
from verdictflow.operators import moderation as M
from verdictflow.session import ship_library
from verdictflow.streaming.common import run_folder, run_to_end, table_stream
from verdictflow.streaming.state import earliest, flag, typed_row
from verdictflow.streaming.timed import Decider, decide, end_of_input, state_on_disk, with_clock

ABOUT = ["post_id", "post_owner_id", "reporter_id", "signature_id"]
RESULT_SCHEMA = (
    "output string, report_id string, post_id string, post_owner_id string, reporter_id string, signature_id string, reported_us long, "
    "reviewed_us long, report_valid boolean, status string, cause string, decided_us long, seq long, us long, disposition string, version long"
)

EVENT_SCHEMA = "key string, kind string, us long, seq long, post_id string, post_owner_id string, reporter_id string, signature_id string, decision boolean"


def report_events(reports: DataFrame, completions: DataFrame, objections: DataFrame) -> DataFrame:
    """Valid reports, reviews, objections and objection reviews, keyed by report."""

    def shape(df: DataFrame, key: str, kind: str, *more) -> DataFrame:
        return df.select(F.col(key).alias("key"), F.lit(kind).alias("kind"), F.unix_micros("ts").alias("us"), "seq", *more)

    valid = M.validate_reports(reports, distinct=False).where(F.col("error").isNull())
    out = shape(valid, "report_id", "report", *ABOUT)
    for part in (
        shape(completions.where(F.col("form") == params.FORM_CHECK_REPORT), "case_id", "review", "decision"),
        shape(completions.where(F.col("form") == params.FORM_REVIEW_OBJECTION), "case_id", "second", "decision"),
        shape(objections, "report_id", "objection"),
    ):
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def gather(events: DataFrame) -> DataFrame:
    """What is known of every report, and in a row of its own (``tick``) the newest event time."""

    def of(kind: str, *fields: str):
        return F.when(F.col("kind") == kind, F.struct("us", "seq", *fields))

    return events.groupBy("key", (F.col("kind") == "tick").alias("tick")).agg(
        F.max(of("report", *ABOUT)).alias("report"),
        F.min(of("review", "decision")).alias("review"),
        F.collect_set(of("objection")).alias("objections"),
        F.collect_set(of("second", "decision")).alias("seconds"),
        F.max("us").alias("newest"),
    )


def decide_gathered(facts: DataFrame, now: int, window_s: int, early_ttl_s: int) -> DataFrame:
    """One row per report of `gather`: in ``changed`` its result and the labels of its objections, in ``waits`` whether only time can decide it."""
    reviewed, valid = F.col("review.us"), F.coalesce("review.decision", F.lit(False))
    opens, closes = F.greatest("report.us", reviewed - early_ttl_s * MICROS), reviewed + window_s * MICROS
    inside = F.filter("objections", lambda o: F.col("report").isNotNull() & valid & (o["us"] >= opens) & (o["us"] < closes))
    rows = facts.withColumn("objection", F.array_min(inside))
    since = F.greatest("objection.us", reviewed)
    rows = rows.withColumn("second", F.array_min(F.filter("seconds", lambda s: F.col("objection").isNotNull() & (s["us"] >= since))))
    objected, rejected = F.col("objection").isNotNull(), F.col("second.decision")
    decided = M.decide_reports(rows.withColumns({
        "triage_status": F.when(F.col("review").isNull(), "pending-review").when(valid, "awaiting-objection").otherwise("dismissed"),
        "window_result": F.when(objected, "objected").when(valid & (closes <= now), "silent").when(valid, "waiting"),
        "result": F.when(objected, F.when(rejected, "deleted").when(~rejected, "objection-approved").otherwise("objection-received")),
        "reviewed_at": reviewed, "deadline_at": closes, "resolved_at": F.col("second.us"),
    }))

    def row(output: str, **values):
        return typed_row(RESULT_SCHEMA.removesuffix(", version long"), output=F.lit(output), report_id=F.col("key"), **values)

    result = row(
        "result", **{name: F.col(f"report.{name}") for name in [*ABOUT, "seq"]}, reported_us=F.col("report.us"), reviewed_us=reviewed,
        report_valid=F.col("review.decision"), status=F.col("status"), cause=F.col("cause"), decided_us=F.col("decided_at"),
    )

    def label(o):
        place = (
            F.when(F.col("report").isNull(), "orphan").when(~valid, "no-wait").when(o["us"] < opens, "early").when(o["us"] >= closes, "late")
            .when(o == F.col("objection"), "accepted").otherwise("duplicate")
        )
        return row("label", seq=o["seq"], us=o["us"], disposition=place)

    results = F.filter(F.array(F.when(F.col("report").isNotNull(), result)), lambda r: r.isNotNull())
    waits = F.col("report").isNotNull() & (F.col("status") == "awaiting-objection")
    return decided.select("key", "report", "review", "objections", F.concat(results, F.transform("objections", label)).alias("changed"), waits.alias("waits"))


def waiting_events(decided: DataFrame) -> DataFrame:
    """The events of the reports that only time can decide, for the state with timers.

    One pass makes all of them: a union would decide the reports again for each kind of event.
    """

    def event(kind: str, source, *fields: str):
        return typed_row(EVENT_SCHEMA, key=F.col("key"), kind=F.lit(kind), **{name: source[name] for name in ("us", "seq", *fields)})

    once = F.array(event("report", F.col("report"), *ABOUT), event("review", F.col("review"), "decision"))
    return decided.where("waits").select(F.inline(F.concat(once, F.transform("objections", lambda o: event("objection", o)))))


class Report(Decider):
    """Decides one report by a timer and labels its objections."""

    def __init__(self, window_s: int, early_ttl_s: int):
        self.window, self.early = window_s * MICROS, early_ttl_s * MICROS

    def init(self, handle) -> None:
        super().init(handle)
        self.objections = handle.getMapState("objections", "seq long", "us long, label string")
        self.seconds = handle.getMapState("seconds", "seq long", "us long, decision boolean")

    def learn(self, facts: dict, events: list) -> None:
        objections, seconds, before = {}, {}, (facts.get("report"), facts.get("review"))
        for event in events:
            us, seq = int(event.us), int(event.seq)
            if event.kind == "report":
                facts["report"] = [us, seq, *(getattr(event, name) for name in ABOUT)]
            elif event.kind == "review":
                facts["review"] = earliest(facts.get("review"), [us, seq, flag(event.decision)])
            elif event.kind == "second":
                seconds[seq] = (us, flag(event.decision))
            else:
                objections[seq] = (us, None)
        old = "version" in facts
        self.fresh = {seq: o for seq, o in objections.items() if not (old and self.objections.containsKey((seq,)))}
        for seq, second in seconds.items():
            self.seconds.updateValue((seq,), second)

        counted = facts.get("objection")
        if before != (facts.get("report"), facts.get("review")):
            counted = None
            self.read_objections(old)
        inside = [[us, seq] for seq, (us, _) in self.fresh.items() if self.place(facts, us) == "inside"]
        first = min([*inside, *([counted] if counted else [])], default=None)
        if counted and first != counted:  # the objection that counted before is a repeat now
            self.read_objections(old)
        facts["objection"] = first

        since = max(first[0], facts["review"][0]) if first else None
        if since != facts.get("since"):
            facts |= {"since": since, "second": None}
            seconds = {seq: tuple(s) for (seq,), s in self.seconds.iterator()} if since is not None else {}
        for seq, (us, decision) in seconds.items():
            if since is not None and us >= since:
                facts["second"] = earliest(facts["second"], [us, seq, decision])

    def read_objections(self, old: bool) -> None:
        if old:
            self.fresh = {seq: tuple(o) for (seq,), o in self.objections.iterator()} | self.fresh

    def place(self, facts: dict, us: int) -> str:
        """Where an objection falls: inside the time in which it counts, or why not."""
        if "report" not in facts:
            return "orphan"
        reviewed, _, valid = facts.get("review") or (None, None, None)
        if not valid:
            return "no-wait"
        if us < max(facts["report"][0], reviewed - self.early):
            return "early"
        return "inside" if us < reviewed + self.window else "late"

    def settle(self, key: str, facts: dict, now: int) -> tuple[list[dict], int | None]:
        changed, deadline = [], None
        if "report" in facts:
            *result, deadline = self.outcome(facts, now)
            reviewed, _, valid = facts.get("review") or (None, None, None)
            row = dict(zip(["status", "cause", "decided_us", "reviewed_us", "report_valid"], [*result, reviewed, valid], strict=True))
            row |= {"reported_us": facts["report"][0], "seq": facts["report"][1]} | dict(zip(ABOUT, facts["report"][2:], strict=True))
            if row != facts.get("result"):
                facts["result"] = row
                changed.append({"output": "result", "report_id": key, **row})
        for seq, (us, old) in self.fresh.items():
            label = self.place(facts, us)
            if label == "inside":
                label = "accepted" if facts["objection"] == [us, seq] else "duplicate"
            if label != old:
                self.objections.updateValue((seq,), (us, label))
                changed.append({"output": "label", "report_id": key, "seq": seq, "us": us, "disposition": label})
        return changed, deadline

    def outcome(self, facts: dict, now: int) -> tuple[str, str | None, int | None, int | None]:
        """Status, cause, decision time, and the deadline while only time can decide."""
        if "review" not in facts:
            return "pending-review", None, None, None
        reviewed, _, valid = facts["review"]
        if not valid:
            return "dismissed", "invalid", reviewed, None
        if not facts["objection"]:
            end = reviewed + self.window
            return ("deleted", "no-objection", end, None) if end <= now else ("awaiting-objection", None, None, end)
        at, _, rejected = facts["second"] or (None, None, None)
        if rejected is None:
            return "objection-received", None, None, None
        return ("deleted", "objection-rejected", at, None) if rejected else ("objection-approved", "objection-upheld", at, None)


def run(spark: SparkSession, folder: str, run_dir: str | None = None, max_files: int | None = None, as_of=params.AS_OF,
        window_s: int = params.OBJECTION_WINDOW_S, early_ttl_s: int = params.EARLY_OBJECTION_TTL_S) -> str:
    """Process the rows available in ``folder`` up to the time ``as_of``; return the run folder.

    Running again with the same ``run_dir`` resumes from its checkpoint.
    """
    run_dir = run_dir or run_folder(spark, "reports")
    reports = table_stream(spark, folder, "reports", max_files)
    events = report_events(reports, table_stream(spark, folder, "task_completions", max_files), table_stream(spark, folder, "objections", max_files))
    ticks = [reports.select(F.col("report_id").alias("key"), F.col("ts").alias("clock")), end_of_input(spark, run_dir, as_of)]
    for tick in ticks:
        newest = tick.select(F.lit("").alias("key"), F.lit("tick").alias("kind"), F.unix_micros("clock").alias("us"))
        events = events.unionByName(newest, allowMissingColumns=True)

    def write(batch: DataFrame, number: int) -> None:
        batch.persist()
        now = batch.where("tick").agg(F.max("newest")).first()[0] or 0
        facts = batch.where("not tick")
        decided = decide_gathered(facts, now, window_s, early_ttl_s)
        decided.select(F.inline("changed")).withColumn("version", F.lit(number + 1).cast("long")).write.mode("append").parquet(f"{run_dir}/sink")
        young = decide_gathered(facts.where(F.col("review.us") + window_s * MICROS > now), now, window_s, early_ttl_s)
        waiting_events(young).write.mode("append").parquet(f"{run_dir}/waiting")
        batch.unpersist()

    with state_on_disk(spark):
        run_to_end(gather(events).writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", f"{run_dir}/checkpoint"))
        if not spark.read.schema(EVENT_SCHEMA).parquet(f"{run_dir}/waiting").isEmpty():
            ship_library(spark)
            waiting = spark.readStream.schema(EVENT_SCHEMA).parquet(f"{run_dir}/waiting")
            results = decide(with_clock(waiting, ticks), Report(window_s, early_ttl_s), RESULT_SCHEMA)
            timed = results.where(F.col("output") == "result").withColumn("output", F.lit("timed"))
            run_to_end(timed.writeStream.foreachBatch(lambda batch, _: batch.write.mode("append").parquet(f"{run_dir}/sink")).option("checkpointLocation", f"{run_dir}/timed-checkpoint"))
    return run_dir


def read_decided(spark: SparkSession, run_dir: str) -> DataFrame:
    """The current state of every valid report, in the shape of the batch job's decided reports.

    Where a report waits for its deadline, its timer has the last word.
    """
    rows = spark.read.schema(RESULT_SCHEMA).parquet(f"{run_dir}/sink").where(F.col("output").isin("result", "timed"))
    by_time = F.when(F.col("output") == "timed", F.struct("status", "cause", "decided_us"))
    values = F.struct(*ABOUT, "reported_us", "seq", "reviewed_us", "report_valid", "status", "cause", "decided_us")
    last = rows.groupBy("report_id").agg(
        F.max_by(values, F.when(F.col("output") == "result", F.col("version"))).alias("last"),
        F.max_by(by_time, F.when(F.col("output") == "timed", F.col("version"))).alias("timed"),
    )
    ends = (F.col("last.status") == "awaiting-objection") & F.col("timed").isNotNull()
    current = F.when(ends, F.col("timed")).otherwise(F.struct("last.status", "last.cause", "last.decided_us"))
    return last.withColumn("now", current).select(
        "report_id", *[f"last.{name}" for name in ABOUT], F.timestamp_micros("last.reported_us").alias("ts"), "last.seq",
        F.timestamp_micros("last.reviewed_us").alias("reviewed_at"), "last.report_valid", "now.status", "now.cause",
        F.timestamp_micros("now.decided_us").alias("decided_at"),
    )


def read_outcomes(spark: SparkSession, run_dir: str) -> DataFrame:
    """The current outcome of every report."""
    return read_decided(spark, run_dir).select("report_id", "status", "cause", "decided_at")


def read_dispositions(spark: SparkSession, run_dir: str) -> DataFrame:
    """The current label of every objection."""
    rows = spark.read.schema(RESULT_SCHEMA).parquet(f"{run_dir}/sink").where(F.col("output") == "label")
    last = rows.groupBy("seq").agg(F.max_by(F.struct("report_id", "us", "disposition"), "version").alias("last"))
    return last.select("seq", "last.*").select(
        F.lit("objection").alias("source"), "seq", F.col("report_id").alias("case_id"), F.timestamp_micros("us").alias("ts"), "disposition"
    )


def stream_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Report decisions produced by the stream, read back from its sink."""
    return read_outcomes(spark, run(spark, folder))
