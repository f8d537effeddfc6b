"""Continuous verification decisions.

Three streams feed each other.  The registration stream decides users.  The
eligibility stream meets these decisions with the users' requests and says
whether the requester was registered at that moment.  The case stream decides
requests from that, from the peers' verdicts and from the deadline.

What is known of users and cases is kept in streaming aggregations, and
whatever changes is decided in the same micro-batch, without a call to Python
for each case.  A case whose deadline lies behind the newest event is decided
at once; the few that still wait go on to a keyed state, where a timer ends
them.

Each verdict is also labelled: accepted, duplicate, early, late, no-wait,
orphan or invalid.
"""

from __future__ import annotations

import datetime as dt
from bisect import insort

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdictflow import params
from verdictflow.functions.order import MICROS
from verdictflow.operators import verification as V
from verdictflow.session import ship_library
from verdictflow.streaming import registrations as SR
from verdictflow.streaming.common import append_changes, run_folder, run_to_end, table_stream
from verdictflow.streaming.state import typed_row
from verdictflow.streaming.timed import Decider, decide, end_of_input, state_on_disk, with_clock

ELIGIBLE_SCHEMA = "verification_id string, registered boolean, version long"
RESULT_SCHEMA = (
    "output string, verification_id string, user_id string, status string, decided_us long, attempts int, approved_count long, "
    "seq long, us long, disposition string, version long"
)
EVENT_SCHEMA = "key string, kind string, us long, seq long, user_id string, k long, force boolean, version long, registered boolean, peer_id string, approved boolean"
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def eligibility(events: DataFrame) -> DataFrame:
    """For every request of a user whether the user was registered then, by the user's last decision."""
    users = events.groupBy("key").agg(
        F.max_by(F.struct("status", "us"), F.when(F.col("kind") == "user", F.col("version"))).alias("user"),
        F.collect_set(F.when(F.col("kind") == "request", F.struct("verification_id", "us"))).alias("requests"),
    )
    registered = lambda request: F.coalesce((F.col("user.status") == "registered") & (F.col("user.us") <= request["us"]), F.lit(False))
    checked = F.transform("requests", lambda r: F.struct(r["verification_id"].alias("verification_id"), registered(r).alias("registered")))
    return users.select(F.inline(checked))


def gather(events: DataFrame) -> DataFrame:
    """What is known of every case, and in a row of its own (``tick``) the newest event time."""
    kind = F.col("kind")
    return events.groupBy("key", (kind == "tick").alias("tick")).agg(
        F.min(F.when(kind == "request", F.struct("us", "seq", "user_id", "k", "force"))).alias("request"),
        F.max(F.when(kind == "eligible", F.struct("version", "registered"))).alias("eligible"),
        F.collect_list(F.when(kind.isin("verdict", "invalid"), F.struct("us", "seq", "peer_id", "approved"))).alias("verdicts"),
        F.max("us").alias("newest"),
    )


def decide_gathered(facts: DataFrame, now: int, timeout_s: int, max_retries: int) -> DataFrame:
    """One row per verdict of each case of `gather`, and one for a case without any.

    ``changed`` has the verdict's label and, once for each case, the result;
    ``waits`` says whether only time can decide the case.
    """
    wait = V.window_seconds(timeout_s, max_retries) * MICROS
    rows = facts.select("key", "request", "eligible", F.inline_outer("verdicts")).dropDuplicates(["key", "us", "seq", "peer_id", "approved"])
    ts, registered = F.col("request.us"), F.coalesce("eligible.registered", F.lit(False))
    inside = F.coalesce(registered & F.col("peer_id").isNotNull() & (F.col("us") >= ts) & (F.col("us") < ts + wait), F.lit(False))
    rows = rows.withColumn("inside", inside)
    answers = Window.partitionBy("key", "peer_id", "inside").orderBy("us", "seq")
    rows = rows.withColumn("first", F.col("inside") & (F.row_number().over(answers) == 1))
    in_order, whole = Window.partitionBy("key").orderBy("us", "seq"), Window.partitionBy("key")
    counted = F.count_if(F.col("first") & F.col("approved")).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumns({"approvals": counted, "last": F.lead(F.lit(True)).over(in_order).isNull()})
    decides = F.col("first") & (~F.col("approved") | (F.col("approvals") == F.col("request.k")))
    rows = rows.withColumns({
        "decisive": F.min(F.when(decides, F.struct("us", "seq", "approved", "approvals"))).over(whole), "all_approvals": F.max("approvals").over(whole),
    })

    rows = rows.withColumns({
        "registered": registered, "ts": F.timestamp_micros(ts), "decided_at": F.timestamp_micros("decisive.us"),
        "decision": F.when(F.col("decisive.approved"), "approved").when(~F.col("decisive.approved"), "rejected"),
    })
    status, decided_at = V.case_outcome(F.timestamp_micros(ts + wait), EPOCH + dt.timedelta(microseconds=now), ~F.col("request.force"))
    rows = rows.withColumns({"status": status, "decided_us": F.unix_micros(decided_at)})
    sends = F.least(F.lit(max_retries + 1), F.floor((F.col("decided_us") - ts) / (timeout_s * MICROS)) + 1)
    attempts = F.when(~registered, 0).when(F.col("status") == "timed-out", max_retries + 1).when(F.col("status") != "waiting-for-peers", sends)
    late = (F.col("us") >= ts + wait) | F.coalesce(F.struct("us", "seq") > F.struct("decisive.us", "decisive.seq"), F.lit(False)) & F.col("decisive").isNotNull()
    label = (
        F.when(F.col("peer_id").isNull(), "invalid").when(ts.isNull(), "orphan").when(~registered, "no-wait").when(F.col("us") < ts, "early")
        .when(late, "late").when(F.col("first"), "accepted").otherwise("duplicate")
    )

    def row(output: str, **values):
        return typed_row(RESULT_SCHEMA.removesuffix(", version long"), output=F.lit(output), verification_id=F.col("key"), **values)

    result = row(
        "result", user_id=F.col("request.user_id"), status=F.col("status"), decided_us=F.col("decided_us"), attempts=attempts,
        approved_count=F.coalesce("decisive.approvals", "all_approvals"),
    )
    known = F.col("request").isNotNull() & F.col("eligible").isNotNull()
    changed = F.array(F.when(F.col("last") & known, result), F.when(F.col("seq").isNotNull(), row("label", seq=F.col("seq"), us=F.col("us"), disposition=label)))
    waits = known & (F.col("status") == "waiting-for-peers")
    return rows.select("key", "request", "eligible", "us", "seq", "peer_id", "approved", "last", F.filter(changed, lambda c: c.isNotNull()).alias("changed"), waits.alias("waits"))


def waiting_events(decided: DataFrame) -> DataFrame:
    """The events of the cases that only time can decide, for the state with timers.

    One pass makes all of them: a union would decide the cases again for each kind of event.
    """

    def event(kind, **values):
        return typed_row(EVENT_SCHEMA, key=F.col("key"), kind=kind, **values)

    request = event(F.lit("request"), **{name: F.col(f"request.{name}") for name in ("us", "seq", "user_id", "k", "force")})
    eligible = event(F.lit("eligible"), version=F.col("eligible.version"), registered=F.col("eligible.registered"))
    verdict = event(F.when(F.col("peer_id").isNull(), "invalid").otherwise("verdict"), **{name: F.col(name) for name in ("us", "seq", "peer_id", "approved")})
    events = F.array(F.when(F.col("last"), request), F.when(F.col("last"), eligible), F.when(F.col("seq").isNotNull(), verdict))
    return decided.where("waits").select(F.inline(F.filter(events, lambda e: e.isNotNull())))


class Case(Decider):
    """Decides one verification case by a timer and labels its verdicts.

    Every peer and every verdict has an entry of its own in the state, so a new
    verdict reads and writes its own entries, however many peers flood the case.
    """

    def __init__(self, timeout_s: int, max_retries: int):
        self.timeout, self.waits = timeout_s * MICROS, max_retries + 1

    def init(self, handle) -> None:
        super().init(handle)
        self.verdicts = handle.getMapState("verdicts", "seq long", "us long, peer string, approved boolean, label string")
        self.firsts = handle.getMapState("firsts", "peer string", "us long, seq long, approved boolean")

    def learn(self, facts: dict, events: list) -> None:
        """Note the request and new verdicts.

        ``approvals`` keeps the first ones up to the quorum and ``veto`` the first
        rejection.  New verdicts stay in memory until `settle` writes them with
        their labels; ``first`` holds the peers that were looked up.
        """
        self.fresh, self.first, self.reread = {}, {}, False
        for event in events:
            if event.kind == "request" and "ts" not in facts:
                facts |= {"ts": int(event.us), "user": event.user_id, "k": int(event.k), "force": bool(event.force)}
                self.reread = True
            elif event.kind == "eligible" and event.version > facts.get("checked", 0):
                self.reread |= facts.get("registered") != bool(event.registered)
                facts |= {"registered": bool(event.registered), "checked": int(event.version)}
            elif event.kind == "invalid":
                self.fresh[int(event.seq)] = (int(event.us), None, None, None)
            elif event.kind == "verdict":
                self.fresh[int(event.seq)] = (int(event.us), event.peer_id, bool(event.approved), None)
        if "version" in facts:
            self.fresh = {seq: v for seq, v in self.fresh.items() if not self.verdicts.containsKey((seq,))}
        if "ts" not in facts:
            return
        if not self.reread:
            for seq, (us, peer, approved, _) in self.fresh.items():
                if peer is not None and self.inside(facts, us):
                    self.reread |= not self.place(facts, peer, us, seq, approved)
        if self.reread:
            self.read_again(facts)

    def read_again(self, facts: dict) -> None:
        """Find each peer's first verdict from all verdicts of the case."""
        if "version" in facts:
            self.fresh = {seq: tuple(v) for (seq,), v in self.verdicts.iterator()} | self.fresh
        self.first = {}
        for seq, (us, peer, approved, _) in self.fresh.items():
            if peer is not None and self.inside(facts, us) and (us, seq) < self.first.get(peer, (us, seq + 1)):
                self.first[peer] = (us, seq, approved)
        facts |= {"approvals": [], "veto": None}
        for peer, verdict in self.first.items():
            self.firsts.updateValue((peer,), verdict)
        for us, seq, approved in sorted(self.first.values()):
            self.count(facts, us, seq, approved)

    def inside(self, facts: dict, us: int) -> bool:
        return facts["ts"] <= us < facts["ts"] + self.timeout * self.waits

    def first_of(self, peer: str) -> tuple | None:
        if peer not in self.first:
            self.first[peer] = tuple(self.firsts.getValue((peer,))) if self.firsts.containsKey((peer,)) else None
        return self.first[peer]

    def place(self, facts: dict, peer: str, us: int, seq: int, approved: bool) -> bool:
        """Count a verdict if it is its peer's first; False if it replaces one that was counted before."""
        known = self.first_of(peer)
        if known and known[:2] <= (us, seq):
            return True
        if known is None:
            self.first[peer] = (us, seq, approved)
            self.firsts.updateValue((peer,), self.first[peer])
            self.count(facts, us, seq, approved)
        return known is None

    @staticmethod
    def count(facts: dict, us: int, seq: int, approved: bool) -> None:
        if approved:
            insort(facts["approvals"], [us, seq])
            del facts["approvals"][facts["k"] :]
        elif facts["veto"] is None or [us, seq] < facts["veto"]:
            facts["veto"] = [us, seq]

    def settle(self, key: str, facts: dict, now: int) -> tuple[list[dict], int | None]:
        changed, deadline, decisive = [], None, facts.get("decisive")
        if "registered" in facts and "ts" in facts:
            result, decisive, deadline = self.outcome(facts, now)
            if result != facts.get("result"):
                facts["result"] = result
                names = ("status", "decided_us", "attempts", "approved_count")
                changed.append({"output": "result", "verification_id": key, "user_id": facts["user"], **dict(zip(names, result, strict=True))})
        if decisive != facts.get("decisive") and not self.reread and "version" in facts:
            self.fresh = {seq: tuple(v) for (seq,), v in self.verdicts.iterator()} | self.fresh
        facts["decisive"] = decisive
        for seq, (us, peer, approved, old) in self.fresh.items():
            label = self.label(facts, us, seq, peer)
            if label != old:
                self.verdicts.updateValue((seq,), (us, peer, approved, label))
                changed.append({"output": "label", "verification_id": key, "seq": seq, "us": us, "disposition": label})
        return changed, deadline

    def outcome(self, facts: dict, now: int) -> tuple[list, list | None, int | None]:
        """The result, the deciding verdict, and the deadline while nothing is decided."""
        ts, approvals, veto = facts["ts"], facts["approvals"], facts["veto"]
        if not facts["registered"]:
            return ["rejected-unregistered", ts, 0, 0], None, None
        quorum = approvals[-1] if len(approvals) >= facts["k"] else None
        end = ts + self.timeout * self.waits
        if quorum and (veto is None or quorum < veto):
            decisive, status = quorum, "rejected-internal" if facts["force"] else "verified"
        elif veto:
            decisive, status = veto, "rejected-peer"
        elif end <= now:
            return ["timed-out", end, self.waits, len(approvals)], None, None
        else:
            return ["waiting-for-peers", None, None, len(approvals)], None, end
        attempts = min(self.waits, (decisive[0] - ts) // self.timeout + 1)
        return [status, decisive[0], attempts, sum(a <= decisive for a in approvals)], decisive, None

    def label(self, facts: dict, us: int, seq: int, peer: str | None) -> str:
        if peer is None:
            return "invalid"
        if "ts" not in facts:
            return "orphan"
        if not facts.get("registered"):
            return "no-wait"
        if us < facts["ts"]:
            return "early"
        if not self.inside(facts, us) or (facts["decisive"] and [us, seq] > facts["decisive"]):
            return "late"
        return "accepted" if self.first_of(peer)[1] == seq else "duplicate"


def valid_requests(requests: DataFrame) -> DataFrame:
    return V.valid_requests(V.normalize_verifications(requests, distinct=False))


def run_eligibility(spark: SparkSession, folder: str, run_dir: str, max_files: int | None) -> None:
    """Check every new request against the registration decisions in ``run_dir``, and again when these change."""
    requests = valid_requests(table_stream(spark, folder, "verification_requests", max_files)).select(
        F.col("user_id").alias("key"), F.lit("request").alias("kind"), "verification_id", F.unix_micros("ts").alias("us")
    )
    users = SR.decision_stream(spark, f"{run_dir}/registrations").select(
        F.col("user_id").alias("key"), F.lit("user").alias("kind"), F.col("decided_us").alias("us"), "status", "version"
    )
    append_changes(f"{run_dir}/eligible", f"{run_dir}/eligible-checkpoint", eligibility(requests.unionByName(users, allowMissingColumns=True)))


def verification_events(requests: DataFrame, verdicts: DataFrame, eligible: DataFrame) -> DataFrame:
    """Valid requests, their eligibility and all verdicts, keyed by case."""
    us, key = F.unix_micros("ts").alias("us"), F.col("verification_id").alias("key")
    asked = valid_requests(requests).select(
        key, F.lit("request").alias("kind"), us, "seq", "user_id", F.col("required_approval_count").alias("k"), F.col("force_internal_failure").alias("force")
    )
    answers = V.normalize_verdicts(verdicts, distinct=False).select(key, F.lit("verdict").alias("kind"), us, "seq", "peer_id", "approved")
    broken = V.unreadable_verdicts(verdicts).select(key, F.lit("invalid").alias("kind"), us, "seq")
    checked = eligible.select(key, F.lit("eligible").alias("kind"), "registered", "version")
    out = asked
    for part in (answers, broken, checked):
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def run(spark: SparkSession, folder: str, run_dir: str | None = None, max_files: int | None = None, as_of=params.AS_OF,
        timeout_s: int = params.PEER_TIMEOUT_S, max_retries: int = params.MAX_RETRIES) -> str:
    """Process the rows available in ``folder``, registrations included, up to the time ``as_of``; return the run folder.

    Running again with the same ``run_dir`` resumes all streams from their checkpoints.
    """
    run_dir = run_dir or run_folder(spark, "verifications")
    wait = V.window_seconds(timeout_s, max_retries) * MICROS

    def write(batch: DataFrame, number: int) -> None:
        batch.persist()
        now = batch.where("tick").agg(F.max("newest")).first()[0] or 0
        facts = batch.where("not tick")
        decided = decide_gathered(facts, now, timeout_s, max_retries)
        decided.select(F.inline("changed")).withColumn("version", F.lit(number + 1).cast("long")).write.mode("append").parquet(f"{run_dir}/sink")
        young = decide_gathered(facts.where(F.col("request.us") + wait > now), now, timeout_s, max_retries)
        waiting_events(young).write.mode("append").parquet(f"{run_dir}/waiting")
        batch.unpersist()

    SR.run(spark, folder, f"{run_dir}/registrations", max_files)
    with state_on_disk(spark):
        run_eligibility(spark, folder, run_dir, max_files)
        requests = table_stream(spark, folder, "verification_requests", max_files)
        eligible = spark.readStream.schema(ELIGIBLE_SCHEMA).parquet(f"{run_dir}/eligible")
        events = verification_events(requests, table_stream(spark, folder, "peer_verdicts", max_files), eligible)
        ticks = [requests.select(F.col("verification_id").alias("key"), F.col("ts").alias("clock")), end_of_input(spark, run_dir, as_of)]
        for tick in ticks:
            newest = tick.select(F.lit("").alias("key"), F.lit("tick").alias("kind"), F.unix_micros("clock").alias("us"))
            events = events.unionByName(newest, allowMissingColumns=True)
        run_to_end(gather(events).writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", f"{run_dir}/checkpoint"))
        if not spark.read.schema(EVENT_SCHEMA).parquet(f"{run_dir}/waiting").isEmpty():
            ship_library(spark)
            waiting = spark.readStream.schema(EVENT_SCHEMA).parquet(f"{run_dir}/waiting")
            results = decide(with_clock(waiting, ticks), Case(timeout_s, max_retries), RESULT_SCHEMA)
            timed = results.where(F.col("output") == "result").withColumn("output", F.lit("timed"))
            run_to_end(timed.writeStream.foreachBatch(lambda batch, _: batch.write.mode("append").parquet(f"{run_dir}/sink")).option("checkpointLocation", f"{run_dir}/timed-checkpoint"))
    return run_dir


def read_outcomes(spark: SparkSession, run_dir: str) -> DataFrame:
    """The current outcome of every case; where a case waits for its deadline, its timer has the last word."""
    rows = spark.read.schema(RESULT_SCHEMA).parquet(f"{run_dir}/sink").where(F.col("output").isin("result", "timed"))
    values = F.struct("user_id", "status", "decided_us", "attempts", "approved_count")
    last, timed = (F.max_by(values, F.when(F.col("output") == output, F.col("version"))) for output in ("result", "timed"))
    cases = rows.groupBy("verification_id").agg(last.alias("last"), timed.alias("timed"))
    ends = (F.col("last.status") == "waiting-for-peers") & F.col("timed").isNotNull()
    return cases.select("verification_id", F.when(ends, F.col("timed")).otherwise(F.col("last")).alias("now")).select(
        "verification_id", "now.user_id", "now.status", F.timestamp_micros("now.decided_us").alias("decided_at"), "now.attempts", "now.approved_count"
    )


def read_dispositions(spark: SparkSession, run_dir: str) -> DataFrame:
    """The current label of every verdict."""
    rows = spark.read.schema(RESULT_SCHEMA).parquet(f"{run_dir}/sink").where(F.col("output") == "label")
    last = rows.groupBy("seq").agg(F.max_by(F.struct("verification_id", "us", "disposition"), "version").alias("last"))
    return last.select("seq", "last.*").select(
        F.lit("verdict").alias("source"), "seq", F.col("verification_id").alias("case_id"), F.timestamp_micros("us").alias("ts"), "disposition"
    )


def stream_verifications(spark: SparkSession, folder: str) -> DataFrame:
    """Verification outcomes produced by the stream, read back from its sink."""
    return read_outcomes(spark, run(spark, folder)).drop("user_id")
