"""Signature registry: create-or-replace writes and revocations.

A write replaces the whole record of its signature id and makes it valid
again.  A revocation request names a signature id, a content URL or both
(then both must match) and revokes every signature whose *current* version
at the request matches; already revoked signatures match again, and the last
revocation's actor and reason are kept.  Versions are intervals between
consecutive writes of one signature, so "current at time t" is an interval
test on an equi-join, never a nested-loop join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdictflow import params
from verdictflow.functions.ids import content_hash, derived_uuid
from verdictflow.functions.order import before, exact_distinct, first_by, global_position, last_by, utc_day
from verdictflow.functions.ranges import first_after, next_in_order, range_partition, running_sum
from verdictflow.functions.storage import materialize

WRITE_ERROR = "verificationId, userId, contentUrl, and signatureHash are required"
INVALIDATION_ERROR = "signatureId or contentUrl is required"


def _blank(c: str):
    return F.col(c).isNull() | (F.col(c) == "")


def validate_attestations(writes: DataFrame) -> DataFrame:
    """Validate signature writes; generate a missing signature id from seq."""
    rows = exact_distinct(writes)
    missing = _blank("verification_id") | _blank("user_id") | _blank("content_url") | _blank("signature_hash")
    return rows.select(
        "seq",
        F.when(_blank("signature_id"), derived_uuid("att", F.col("seq"))).otherwise(F.col("signature_id")).alias("signature_id"),
        "verification_id",
        "user_id",
        "content_url",
        "signature_hash",
        "ts",
        F.when(missing, F.lit(WRITE_ERROR)).alias("error"),
    )


def validate_invalidations(invalidations: DataFrame) -> DataFrame:
    """Validate revocation requests and fill the default actor and reason."""
    rows = exact_distinct(invalidations)
    sig = F.when(~_blank("signature_id"), F.col("signature_id"))
    url = F.when(~_blank("content_url"), F.col("content_url"))
    return rows.select(
        "seq",
        sig.alias("signature_id"),
        url.alias("content_url"),
        F.coalesce("invalidated_by", F.lit(params.DEFAULT_INVALIDATED_BY)).alias("invalidated_by"),
        F.coalesce("reason", F.lit(params.DEFAULT_INVALIDATION_REASON)).alias("reason"),
        "ts",
        F.when(sig.isNull() & url.isNull(), F.lit(INVALIDATION_ERROR)).alias("error"),
    )


def write_versions(valid_writes: DataFrame) -> DataFrame:
    """Each valid write as a version interval of its signature.

    Adds ``next_ts``/``next_seq``: the next write of the same signature by
    (ts, seq), null for the current version.  The chain is built over range
    partitions, so a signature written very often still spreads over tasks.
    """
    writes = valid_writes.select(
        "signature_id", F.col("seq").alias("write_seq"), "verification_id", "user_id", "content_url", "signature_hash", "ts"
    )
    return next_in_order(writes, ["signature_id"], ["ts", "write_seq"], ["ts", "write_seq"]).withColumnRenamed(
        "next_write_seq", "next_seq"
    )


def _current_at(ts, seq):
    """Version is current at the instant (ts, seq): written before, not yet replaced."""
    return before(F.col("v_ts"), F.col("write_seq"), ts, seq) & (
        F.col("next_ts").isNull() | ~before(F.col("next_ts"), F.col("next_seq"), ts, seq)
    )


def keyed_versions(versions: DataFrame) -> DataFrame:
    """Versions addressable by ('signature', id) and by ('url', content_url).

    A selector that is an id or a URL then finds its versions through one
    equi-join on (kind, key), never an OR condition.
    """
    cols = ["signature_id", "write_seq", F.col("ts").alias("v_ts"), "next_ts", "next_seq", F.col("content_url").alias("v_url")]
    by_id = versions.select(F.lit("signature").alias("kind"), F.col("signature_id").alias("key"), *cols)
    by_url = versions.where(F.col("content_url").isNotNull()).select(
        F.lit("url").alias("kind"), F.col("content_url").alias("key"), *cols
    )
    return by_id.unionByName(by_url)


def invalidate_attestations(versions: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per (revocation request, signature) whose current version matches.

    A request naming a signature id looks the id up (and, when it also names
    a URL, tests it); a URL-only request looks the URL up.  Both go through
    one equi-join against the keyed versions.
    """
    r = requests.select(
        F.col("seq").alias("invalidation_seq"),
        F.col("signature_id").alias("r_sig"),
        F.col("content_url").alias("r_url"),
        "invalidated_by",
        "reason",
        "ts",
    )
    r = r.select(
        "*",
        F.when(F.col("r_sig").isNotNull(), F.lit("signature")).otherwise(F.lit("url")).alias("r_kind"),
        F.coalesce("r_sig", "r_url").alias("r_key"),
    )
    v = keyed_versions(versions)
    j = r.join(v, (F.col("r_kind") == F.col("kind")) & (F.col("r_key") == F.col("key")))
    hit = (F.col("r_url").isNull() | (F.col("r_url") == F.col("v_url"))) & _current_at(F.col("ts"), F.col("invalidation_seq"))
    return j.where(hit).select(
        "invalidation_seq",
        "signature_id",
        F.col("v_url").alias("content_url"),
        "invalidated_by",
        "reason",
        "ts",
    )


def invalidation_counts(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Per valid revocation request: how many signatures it matched.

    Versions and requests with the same selector form one ordered list, in which
    a version's start counts +1 and its end -1; the running sum at a request is
    its number of matches.  So a URL with many versions and many requests costs
    their sum, not their product.
    """
    both = F.struct(F.col("signature_id").alias("signature"), F.col("content_url").alias("url"))
    by_id = F.struct(F.col("signature_id").alias("signature"), F.lit(None).cast("string").alias("url"))
    by_url = F.struct(F.lit(None).cast("string").alias("signature"), F.col("content_url").alias("url"))
    keyed = versions.withColumn("selector", F.explode(F.array(both, by_id, by_url)))
    # At one instant, requests come before the writes they can't see yet.
    steps = keyed.select("selector", F.col("ts").alias("at"), F.col("write_seq").alias("turn"), F.lit(1).alias("rank"), F.lit(1).alias("step"))
    ends = keyed.where(F.col("next_ts").isNotNull()).select(
        "selector", F.col("next_ts").alias("at"), F.col("next_seq").alias("turn"), F.lit(1).alias("rank"), F.lit(-1).alias("step")
    )
    asks = requests.select(both.alias("selector"), F.col("ts").alias("at"), F.col("seq").alias("turn"), F.lit(0).alias("rank"), F.lit(0).alias("step"))
    order = ["at", "turn", "rank"]
    flat = steps.unionByName(ends).unionByName(asks).select("selector.*", *order, "step")
    counted = running_sum(flat, ["signature", "url"], order, "step", "n", null_keys=True).where("rank = 0")
    n = F.col("n").cast("long")
    return counted.select(F.col("turn").alias("invalidation_seq"), F.lit(True).alias("attempted"), (n > 0).alias("found"), n.alias("invalidated"))


def replay_registry(writes: DataFrame, revocations: DataFrame) -> DataFrame:
    """The registry after all writes and revocations, each in its ``turn``, a value that orders them.

    A write replaces its signature's row.  A revocation marks the signatures that
    exist in its turn and match its selectors, and the last one counts.  The row
    that a signature ends with no longer changes after its last write, so only
    the last revocation of each selector can matter: one row per id, URL or pair
    of both meets the signature, however many revocations name it.
    """
    fields = ["verification_id", "user_id", "content_url", "signature_hash", "ts", "turn"]
    latest = last_by(writes, ["signature_id"], fields, order=("turn",))
    mark = F.struct("turn", "ts", F.col("invalidated_by").alias("by"), "reason")
    has_id, has_url = F.col("signature_id").isNotNull(), F.col("content_url").isNotNull()
    j = latest
    for name, chosen, keys in (
        ("by_id", has_id & ~has_url, ["signature_id"]), ("by_url", ~has_id & has_url, ["content_url"]), ("by_both", has_id & has_url, ["signature_id", "content_url"]),
    ):
        j = j.join(revocations.where(chosen).groupBy(*keys).agg(F.max(mark).alias(name)), keys, "left")
    last = F.greatest(*[F.when(F.col(name)["turn"] > F.col("turn"), F.col(name)) for name in ("by_id", "by_url", "by_both")])
    j = j.withColumn("last", last)
    return j.select(
        "signature_id", "verification_id", "user_id", "content_url", "signature_hash", F.col("ts").alias("written_at"),
        F.col("last").isNull().alias("is_valid"), F.col("last.by").alias("invalidated_by"), F.col("last.reason").alias("invalidated_reason"),
        F.col("last.ts").alias("invalidated_at"),
    )


def attestation_registry(valid_writes: DataFrame, valid_revocations: DataFrame) -> DataFrame:
    """Current registry: last write per signature, invalid if revoked after it, by (ts, seq)."""
    turn = F.struct("ts", "seq").alias("turn")
    return replay_registry(valid_writes.select("*", turn), valid_revocations.select("*", turn)).drop("invalidated_at")


REGISTRY_FIELDS = ["verification_id", "user_id", "content_url", "signature_hash", "written_at", "is_valid", "invalidated_by", "invalidated_reason"]


def registry_changes(valid_writes: DataFrame, valid_revocations: DataFrame) -> DataFrame:
    """What changed in the registry from the end of one UTC day to the end of the next.

    At the end of a day only a signature's last write so far counts, and only the
    last revocation of each selector on a day can show.  So writes and
    revocations are first reduced to one row per day and key, and a version meets
    at most one row per selector and day until it is replaced.
    """
    turn = F.struct("ts", "seq").alias("turn")
    fields = ["verification_id", "user_id", "content_url", "signature_hash", "ts", "turn"]
    last = last_by(valid_writes.select("*", turn, utc_day("ts").alias("day")), ["signature_id", "day"], fields, order=("turn",))
    by_day = Window.partitionBy("signature_id").orderBy("day")  # one row per day at most
    versions = materialize(last.withColumn("replaced", F.lead("day").over(by_day)))
    mark = F.struct(turn, F.col("invalidated_by").alias("by"), F.col("reason").alias("reason"))
    has_id, has_url = F.col("signature_id").isNotNull(), F.col("content_url").isNotNull()
    states = versions.withColumn("mark", F.lit(None).cast("struct<turn: struct<ts: timestamp, seq: bigint>, by: string, reason: string>"))
    for chosen, keys in ((has_id & ~has_url, ["signature_id"]), (~has_id & has_url, ["content_url"]), (has_id & has_url, ["signature_id", "content_url"])):
        marks = valid_revocations.where(chosen).groupBy(*keys, utc_day("ts").alias("marked_on")).agg(F.max(mark).alias("mark"))
        current = (F.col("marked_on") >= F.col("day")) & (F.col("replaced").isNull() | (F.col("marked_on") < F.col("replaced")))
        hit = versions.join(marks, keys).where(current & (F.col("mark.turn") > F.col("turn")))
        states = states.unionByName(hit.withColumn("day", F.col("marked_on")).drop("marked_on"))
    version = F.struct("verification_id", "user_id", "content_url", "signature_hash", F.col("ts").alias("written_at"))
    ends = states.groupBy("signature_id", "day").agg(F.any_value(version).alias("v"), F.max("mark").alias("mark"))
    row = F.struct("v.*", F.col("mark").isNull().alias("is_valid"), F.col("mark.by").alias("invalidated_by"), F.col("mark.reason").alias("invalidated_reason"))
    compared = ends.select("signature_id", "day", row.alias("row")).withColumn("old", F.lag("row").over(by_day))
    was, now = F.col("old.is_valid"), F.col("row.is_valid")
    change = F.when(F.col("old").isNull(), "added").when(was & ~now, "revoked").when(~was & now, "restored").otherwise("updated")
    return compared.where(~F.col("row").eqNullSafe(F.col("old"))).select("day", "signature_id", change.alias("change"), "row.*")


def registry_as_of(changes: DataFrame, day) -> DataFrame:
    """The registry at the end of ``day``, from the changes up to then."""
    return last_by(changes.where(F.col("day") <= F.lit(day)), ["signature_id"], REGISTRY_FIELDS, order=("day",))


def closed_loop_registry(given_writes: DataFrame, given_revocations: DataFrame, issued: DataFrame, deletions: DataFrame) -> DataFrame:
    """The registry that also holds the signatures the platform issued and the revocations of its deletions.

    At one moment writes precede revocations, and given rows (by seq) precede
    the platform's own (by verification and report).
    """

    def turn(revokes: int, own: int, seq, name):
        return F.struct(F.col("ts").alias("ts"), F.lit(revokes).alias("revokes"), F.lit(own).alias("own"), seq.cast("long").alias("seq"), name.alias("name")).alias("turn")

    def merged(given: DataFrame, produced: DataFrame, revokes: int, key: str, columns: list[str]) -> DataFrame:
        first = given.select(*columns, turn(revokes, 0, F.col("seq"), F.lit("")))
        return first.unionByName(produced.select(*columns, turn(revokes, 1, F.lit(0), F.coalesce(key, F.lit("")))))

    writes = merged(given_writes, issued, 0, "verification_id", ["signature_id", "verification_id", "user_id", "content_url", "signature_hash", "ts"])
    revocations = merged(given_revocations, deletions, 1, "report_id", ["signature_id", "content_url", "invalidated_by", "reason", "ts"])
    return replay_registry(writes, revocations)


def attestation_versions(versions: DataFrame, matches: DataFrame) -> DataFrame:
    """Each write version with the first revocation inside its interval.

    Versions and revocation matches of a signature are merged in (ts, seq)
    order; a version's revocation is the first match after it, when that
    match comes no later than the next write.  The merge runs over range
    partitions, so no version meets all matches of its signature.
    """
    v = versions.select(
        "signature_id", F.col("ts").alias("t"), F.col("write_seq").alias("s"), F.lit(1).alias("rank"),
        "write_seq", "content_url", "next_ts", "next_seq", F.lit(None).cast("struct<ts:timestamp,seq:bigint,by:string>").alias("m"),
    )
    m = matches.select(
        "signature_id", F.col("ts").alias("t"), F.col("invalidation_seq").alias("s"), F.lit(0).alias("rank"),
        F.lit(None).cast("long").alias("write_seq"), F.lit(None).cast("string").alias("content_url"),
        F.lit(None).cast("timestamp").alias("next_ts"), F.lit(None).cast("long").alias("next_seq"),
        F.struct(F.col("ts").alias("ts"), F.col("invalidation_seq").alias("seq"), F.col("invalidated_by").alias("by")).alias("m"),
    )
    merged = first_after(v.unionByName(m), ["signature_id"], ["t", "s", "rank"], "m", "first_match").where(F.col("rank") == 1)
    fm = F.col("first_match")
    inside = fm.isNotNull() & (F.col("next_ts").isNull() | ~before(F.col("next_ts"), F.col("next_seq"), fm["ts"], fm["seq"]))
    return merged.select(
        "signature_id",
        "write_seq",
        "content_url",
        F.col("t").alias("valid_from"),
        F.col("next_ts").alias("valid_to"),
        F.when(inside, fm["ts"]).alias("revoked_at"),
        F.when(inside, fm["by"]).alias("revoked_by"),
    )


def list_attestations(registry: DataFrame, valid_writes: DataFrame) -> DataFrame:
    """Every registered signature in order of its first write, with the total."""
    firsts = first_by(valid_writes, ["signature_id"], ["ts", "seq"])
    rows = registry.select("signature_id", "content_url", "is_valid").join(firsts, "signature_id")
    ranked = global_position(rows, ["ts", "seq", "signature_id"], "position", total="total")
    return ranked.select("signature_id", "content_url", "is_valid", "position", "total")


def lookup_signatures(ids: DataFrame, registry: DataFrame) -> DataFrame:
    """Resolve signature ids against the registry, marking unknown ones."""
    wanted = ids.select("signature_id").where(~_blank("signature_id")).distinct()
    reg = registry.select("signature_id", "is_valid", "content_url", F.lit(True).alias("found"))
    j = wanted.join(reg, "signature_id", "left")
    return j.select("signature_id", F.coalesce("found", F.lit(False)).alias("found"), "is_valid", "content_url")


def detect_content_drift(registry: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compare each signature's URL snapshots with the first one after signing.

    Only successful fetches (HTTP 200 with content) count.  The first such
    snapshot at or after the write is the baseline (the smallest hash among
    snapshots fetched at the same instant); a later snapshot whose SHA-256
    differs marks the signature tampered.

    No signature is paired with all snapshots of its URL.  Snapshots become one
    group per (URL, fetch instant); each group learns where the run of groups
    with its same single hash ends, and hence its first later mismatch.  Each
    signature then takes the first group at or after its write from a merged,
    time-ordered list of signatures and groups, and counts the snapshots before
    it with a running sum; all ordered steps run over range partitions.
    """
    ok = snapshots.where((F.col("http_status") == 200) & F.col("content").isNotNull()).select(
        "content_url", "fetched_at", content_hash(F.col("content")).alias("hash")
    )
    groups = ok.groupBy("content_url", "fetched_at").agg(
        F.min("hash").alias("minh"), F.max("hash").alias("maxh"), F.count(F.lit(1)).alias("n")
    ).withColumn("u", F.when(F.col("minh") == F.col("maxh"), F.col("minh")))
    g = next_in_order(groups, ["content_url"], ["fetched_at"], ["fetched_at", "u"])
    last_of_run = F.col("u").isNull() | F.col("next_u").isNull() | (F.col("u") != F.col("next_u"))
    g = g.withColumn("end_mark", F.when(last_of_run, F.col("next_fetched_at")))
    g = first_after(g, ["content_url"], ["fetched_at"], "end_mark", "after_mark")
    g = g.withColumn("run_end", F.when(last_of_run, F.col("end_mark")).otherwise(F.col("after_mark")))
    nxt = g.select(F.col("content_url").alias("c_url"), F.col("fetched_at").alias("c_at"), F.col("run_end").alias("next_run_end"))
    g = g.join(nxt, (F.col("content_url") == F.col("c_url")) & (F.col("next_fetched_at") == F.col("c_at")), "left")
    mismatch = (
        F.when(F.col("u").isNotNull(), F.col("run_end"))
        .when(F.col("next_fetched_at").isNull(), F.lit(None).cast("timestamp"))
        .when(F.col("next_u") == F.col("minh"), F.col("next_run_end"))
        .otherwise(F.col("next_fetched_at"))
    )
    group_rows = g.select(
        "content_url", F.col("fetched_at").alias("t"), F.lit(1).alias("rank"), F.lit(None).cast("string").alias("signature_id"),
        F.col("n").alias("step"),
        F.struct(F.col("fetched_at").alias("at"), F.col("minh").alias("hash"), mismatch.alias("mismatch")).alias("group"),
    )
    sig_rows = registry.select(
        "content_url", F.col("written_at").alias("t"), F.lit(0).alias("rank"), "signature_id", F.lit(0).cast("long").alias("step"),
        F.lit(None).cast(group_rows.schema["group"].dataType).alias("group"),
    )
    merged = range_partition(sig_rows.unionByName(group_rows), ["content_url"], ["t", "rank"])
    with_base = first_after(merged, ["content_url"], ["t", "rank"], "group", "baseline").where(F.col("rank") == 0)
    before = running_sum(merged, ["content_url"], ["t", "rank"], "step", "before").where(F.col("rank") == 0).select(
        "signature_id", "before"
    )
    totals = groups.groupBy("content_url").agg(F.sum("n").alias("total"))
    j = with_base.where(F.col("baseline").isNotNull()).join(before, "signature_id").join(totals, "content_url")
    return j.select(
        "signature_id",
        "content_url",
        F.col("baseline.hash").alias("baseline_hash"),
        F.col("baseline.at").alias("baseline_at"),
        (F.col("total") - F.col("before")).cast("long").alias("checks"),
        F.col("baseline.mismatch").isNotNull().alias("tampered"),
        F.col("baseline.mismatch").alias("first_mismatch_at"),
    )


def attestation_failed_events(drift: DataFrame) -> DataFrame:
    """An AttestationFailed envelope for each tampered signature."""
    t = drift.where(F.col("tampered"))
    payload = F.to_json(
        F.struct(
            F.col("signature_id").alias("signature_id"),
            F.col("content_url").alias("content_url"),
            F.col("baseline_hash").alias("baseline_hash"),
            F.col("first_mismatch_at").alias("detected_at"),
        ),
        {"ignoreNullFields": "false"},
    )
    return t.select(
        derived_uuid("drift", F.col("signature_id")).alias("event_id"),
        F.lit("AttestationFailed").alias("type"),
        F.col("first_mismatch_at").alias("ts"),
        payload.alias("payload"),
    )


def signature_churn(versions: DataFrame, registry: DataFrame) -> DataFrame:
    """Per content URL: writes, signatures, re-writes, hash changes and revoked signatures.

    A re-write is a write of a signature that already had a version; a hash
    change is a version whose hash (compared case-insensitively) differs from
    the signature's next version.
    """
    chained = next_in_order(
        versions.select("signature_id", "write_seq", "ts", "content_url", F.lower("signature_hash").alias("hash")),
        ["signature_id"], ["ts", "write_seq"], ["hash"],
    )
    changed = F.col("next_hash").isNotNull() & (F.col("next_hash") != F.col("hash"))
    per_url = chained.groupBy("content_url").agg(
        F.count(F.lit(1)).alias("writes"),
        F.count_distinct("signature_id").alias("signatures"),
        F.count_if(F.col("next_hash").isNotNull()).alias("rewrites"),
        F.count_if(changed).alias("hash_changes"),
    )
    revoked = registry.where(~F.col("is_valid")).groupBy("content_url").agg(F.count(F.lit(1)).alias("revoked_now"))
    j = per_url.join(revoked, "content_url", "left")
    return j.select("content_url", "writes", "signatures", "rewrites", "hash_changes",
                    F.coalesce("revoked_now", F.lit(0)).cast("long").alias("revoked_now"))


def audit_attestations(registry: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compare each registered signature with the case it names, and find verified cases without a signature.

    ``finding`` is the first that applies: unknown-case, not-verified,
    wrong-content, bad-hash, else ok; verified cases that no signature names are
    missing.
    """
    cases = outcomes.select("verification_id", "status", F.col("user_id").alias("c_user"), F.col("content_url").alias("c_url"), F.col("signature_hash").alias("c_hash"))
    finding = (
        F.when(F.col("status").isNull(), "unknown-case").when(F.col("status") != "verified", "not-verified")
        .when(~F.col("content_url").eqNullSafe(F.col("c_url")) | ~F.col("user_id").eqNullSafe(F.col("c_user")), "wrong-content")
        .when(F.lower("signature_hash") != F.col("c_hash"), "bad-hash").otherwise("ok")
    )
    checked = registry.join(cases, "verification_id", "left").select("verification_id", "signature_id", finding.alias("finding"), "is_valid")
    missing = outcomes.where(F.col("status") == "verified").join(registry, "verification_id", "left_anti")
    return checked.unionByName(missing.select("verification_id", "signature_id", F.lit("missing").alias("finding"), F.lit(None).cast("boolean").alias("is_valid")))
