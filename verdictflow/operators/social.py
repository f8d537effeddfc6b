"""Social events: typed envelopes, interaction tables and owner notifications.

Envelopes carry ``event_id, type, ts`` and a JSON payload whose schema
depends on the type.  Valid events feed the post-owner table (latest
creation wins), the live like set (latest like or unlike wins), follower
edges, posts and comments, and notifications of likes and comments to the
post's owner.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdictflow import params
from verdictflow.functions import json as J
from verdictflow.functions.ids import derived_uuid, uuid_text
from verdictflow.functions.order import exact_distinct, first_by, last_by, ts_literal, utc_day

# A UUID is 32 hex digits, optionally grouped 8-4-4-4-12.
UUID_PATTERN = r"^([0-9a-fA-F]{32}|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12})\z"

ALL_FIELDS = ("post_id", "author_id", "user_id", "comment_id", "text", "follower_id", "followee_id")


def _uuid_norm(c: Column) -> Column:
    """Lower-case grouped form of UUID text; null when it is not a UUID."""
    return F.when(c.rlike(UUID_PATTERN), uuid_text(F.regexp_replace(c, "-", "")))


def parse_typed_events(
    events: DataFrame, default_ts=params.AS_OF, distinct: bool = True, types: Mapping[str, tuple[str, ...]] = params.SOCIAL_EVENT_FIELDS
) -> DataFrame:
    """Validate envelopes and type their payloads; invalid rows carry an error.

    A null ``event_id`` is filled from the seq; a malformed one, an unknown
    type, a payload that is not an object, or a missing or mistyped field of
    the type is an error.  With ``distinct`` exact repeats count once.  Each
    field's text and normalized UUID are computed once, in their own step.

    ``types`` maps each accepted type to its payload fields.  Fields whose names
    end in ``_id`` hold UUIDs, others text; each gets a column of its name.
    """
    names = list(dict.fromkeys([*ALL_FIELDS, *(f for fields in types.values() for f in fields)]))
    ids = [f for f in names if f.endswith("_id")]
    rows = exact_distinct(events) if distinct else events
    rows = J.with_fields(rows, "payload", names)
    rows = rows.select("*", *[J.string_only(f).alias(f"__s_{f}") for f in names])
    rows = rows.select(
        "*",
        *[_uuid_norm(F.col(f"__s_{f}")).alias(f"__u_{f}") for f in ids],
        F.when(F.col("event_id").isNull(), derived_uuid("evt", F.col("seq")))
        .otherwise(_uuid_norm(F.col("event_id")))
        .alias("__event_id"),
    )
    t = F.col("type")

    def value(f: str) -> Column:
        return F.col(f"__u_{f}" if f in ids else f"__s_{f}")

    fields_ok = F.lit(False)
    bad_field = F.lit(None).cast("string")
    for kind, fields in types.items():
        ok = F.lit(True)
        first_bad = F.lit(None).cast("string")
        for f in reversed(fields):
            ok = ok & value(f).isNotNull()
            first_bad = F.when(value(f).isNull(), F.lit(f)).otherwise(first_bad)
        fields_ok = F.when(t == kind, ok).otherwise(fields_ok)
        bad_field = F.when(t == kind, first_bad).otherwise(bad_field)
    known = F.coalesce(t.isin(*types), F.lit(False))
    error = (
        F.when(F.col("__event_id").isNull(), F.lit("malformed event_id"))
        .when(~known, F.lit("unknown type"))
        .when(~F.col(J.OBJ), F.lit("payload is not a JSON object"))
        .when(~fields_ok, F.concat(F.lit("bad field "), bad_field))
    )
    rows = rows.select("*", error.alias("error"))
    valid = F.col("error").isNull()

    def typed(f: str) -> Column:
        kinds = [k for k, fields in types.items() if f in fields]
        return F.when(valid & t.isin(*kinds), value(f)).alias(f)

    return rows.select(
        "seq",
        F.when(valid, F.col("__event_id")).otherwise(F.col("event_id")).alias("event_id"),
        "type",
        F.coalesce(F.col("ts"), ts_literal(default_ts)).alias("ts"),
        *[typed(f) for f in names],
        "error",
    )


def wrap_envelopes(typed: DataFrame) -> DataFrame:
    """Valid typed events back into envelopes with a JSON payload of the type's fields."""
    valid = typed.where(F.col("error").isNull())
    payload = F.lit(None).cast("string")
    for kind, fields in params.SOCIAL_EVENT_FIELDS.items():
        obj = F.to_json(F.struct(*[F.col(f).alias(f) for f in fields]), {"ignoreNullFields": "false"})
        payload = F.when(F.col("type") == kind, obj).otherwise(payload)
    return valid.select("event_id", "type", "ts", payload.alias("payload"))


def dedupe_events(
    events: DataFrame, default_ts=params.AS_OF, types: Mapping[str, tuple[str, ...]] = params.SOCIAL_EVENT_FIELDS
) -> DataFrame:
    """One row per event id: the copy first by seq, with the number of copies.

    Copies count every valid delivered row, exact repeats included, so the
    input is parsed without removing repeats; picking the first copy is an
    aggregate, which combines map-side however many copies one id has.
    """
    typed = parse_typed_events(events, default_ts, distinct=False, types=types).where(F.col("error").isNull())
    cols = [c for c in typed.columns if c not in ("event_id", "seq", "error")]
    agg = typed.groupBy("event_id").agg(
        F.min(F.struct("seq", *cols)).alias("first"), F.count(F.lit(1)).alias("copies")
    )
    return agg.select("event_id", F.col("first.seq").alias("seq"), *[F.col(f"first.{c}").alias(c) for c in cols], "copies")


def post_owners(deduped: DataFrame) -> DataFrame:
    """post_id → author, from post creations; the latest event wins."""
    created = deduped.where(F.col("type") == "PostCreated")
    last = last_by(created, ["post_id"], ["author_id", "ts"])
    return last.select("post_id", "author_id", F.col("ts").alias("updated_at"))


def current_likes(deduped: DataFrame) -> DataFrame:
    """Live likes: per (post, user) the latest like or unlike decides."""
    acts = deduped.where(F.col("type").isin("PostLiked", "PostUnliked"))
    last = last_by(acts, ["post_id", "user_id"], ["type", "ts"])
    return last.where(F.col("type") == "PostLiked").select("post_id", "user_id", F.col("ts").alias("liked_at"))


def follow_edges(deduped: DataFrame) -> DataFrame:
    """Distinct follower edges with first time seen and number of follows."""
    f = deduped.where(F.col("type") == "UserFollowed")
    return f.groupBy("follower_id", "followee_id").agg(
        F.min("ts").alias("first_seen"), F.count(F.lit(1)).alias("follows")
    )


def posts_and_comments(deduped: DataFrame) -> DataFrame:
    """One row per post id and per comment id, from their first events."""
    posts = first_by(deduped.where(F.col("type") == "PostCreated"), ["post_id"], ["author_id", "ts"]).select(
        F.col("post_id").alias("id"),
        F.lit("post").alias("kind"),
        "post_id",
        F.col("author_id").alias("user_id"),
        F.lit(None).cast("string").alias("text"),
        F.col("ts").alias("created_at"),
    )
    comments = first_by(
        deduped.where(F.col("type") == "CommentAdded"), ["comment_id"], ["post_id", "user_id", "text", "ts"]
    ).select(
        F.col("comment_id").alias("id"),
        F.lit("comment").alias("kind"),
        "post_id",
        "user_id",
        "text",
        F.col("ts").alias("created_at"),
    )
    return posts.unionByName(comments)


def owner_notification_candidates(deduped: DataFrame, owners: DataFrame) -> DataFrame:
    """Likes and comments joined with the post's owner; unknown posts keep a null owner."""
    acts = deduped.where(F.col("type").isin(*params.OWNER_EVENTS)).select(
        "event_id", "type", "post_id", "user_id", "ts"
    )
    return acts.join(owners.select("post_id", F.col("author_id").alias("owner_id")), "post_id", "left")


def owner_notifications(candidates: DataFrame) -> DataFrame:
    """One notification per like or comment by someone other than the post's owner."""
    n = candidates.where(F.col("owner_id").isNotNull() & ~F.col("user_id").eqNullSafe(F.col("owner_id")))
    return n.select(
        F.col("event_id").alias("source_event_id"),
        F.col("owner_id").alias("recipient_id"),
        "type",
        "post_id",
        F.col("user_id").alias("actor_id"),
        F.col("ts").alias("created_at"),
    )


def unknown_post_events(candidates: DataFrame) -> DataFrame:
    """Likes and comments on posts nobody created: the reject output."""
    return candidates.where(F.col("owner_id").isNull()).drop("owner_id")


def event_feed(deduped: DataFrame, owners: DataFrame, notifying: Collection[str]) -> DataFrame:
    """Every event with its actor and, for the types in ``notifying``, the post's owner as recipient.

    Nobody is notified of their own actions or of events on unknown posts.
    """
    owner = owners.select("post_id", F.col("author_id").alias("owner_id"))
    j = deduped.withColumn("actor_id", F.coalesce("user_id", "author_id", "follower_id")).join(owner, "post_id", "left")
    told = F.col("type").isin(*notifying) & (F.col("owner_id") != F.col("actor_id"))
    return j.select("event_id", "type", "ts", "seq", "actor_id", "post_id", F.when(told, F.col("owner_id")).alias("recipient_id"))


def inbox(notifications: DataFrame, size: int = params.INBOX_SIZE) -> DataFrame:
    """Each user's newest ``size`` notifications, newest first.

    The limit is a literal, so Spark plans a partial top-k per recipient
    before the shuffle: a recipient with millions of notifications sends at
    most ``size`` rows per task across the network.
    """
    w = Window.partitionBy("recipient_id").orderBy(F.col("created_at").desc(), F.col("source_event_id").asc())
    ranked = notifications.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= size)
    return ranked.select("recipient_id", F.col("rank").cast("int").alias("rank"), "source_event_id", "type", "created_at")


def actor_events(deduped: DataFrame) -> DataFrame:
    """(user_id, type, ts) of every action, with the acting user per type."""
    actor = (
        F.when(F.col("type") == "PostCreated", F.col("author_id"))
        .when(F.col("type") == "UserFollowed", F.col("follower_id"))
        .otherwise(F.col("user_id"))
    )
    return deduped.select(actor.alias("user_id"), "type", "ts").where(F.col("user_id").isNotNull())


def unread_inbox(notifications: DataFrame, receipts: DataFrame) -> DataFrame:
    """Notifications that their recipient has not opened yet, newest first.

    A receipt names the source event in any notation of its id.  One is enough,
    also if its clock is wrong; receipts of unknown events change nothing.
    """
    opened = receipts.select(_uuid_norm(F.col("source_event_id")).alias("source_event_id")).where(F.col("source_event_id").isNotNull())
    return notifications.join(opened, "source_event_id", "left_anti").select(
        "recipient_id", "source_event_id", "type", "post_id", "actor_id", "created_at"
    ).orderBy("recipient_id", F.col("created_at").desc(), "source_event_id")


def daily_digest(notifications: DataFrame, receipts: DataFrame) -> DataFrame:
    """Each recipient's unread notifications of a UTC day, one row per post.

    A notification is unread if nobody opened it before its day ended, also by a
    clock that runs behind the event.
    """
    first_read = (
        receipts.select(_uuid_norm(F.col("source_event_id")).alias("source_event_id"), "read_at")
        .where(F.col("source_event_id").isNotNull())
        .groupBy("source_event_id").agg(utc_day(F.min("read_at")).alias("read_on"))
    )
    j = notifications.withColumn("day", utc_day("created_at")).join(first_read, "source_event_id", "left")
    unread = j.where(F.col("read_on").isNull() | (F.col("read_on") > F.col("day")))
    return unread.groupBy("recipient_id", "day", "post_id").agg(
        F.count_if(F.col("type") == "PostLiked").alias("likes"),
        F.count_if(F.col("type") == "CommentAdded").alias("comments"),
        F.count_distinct("actor_id").alias("actors"),
        F.max("created_at").alias("latest_at"),
    )


def follow_suggestions(edges: DataFrame, size: int = params.SUGGESTIONS) -> DataFrame:
    """The ``size`` people whom most of those a user follows follow, for each user.

    Candidates are counted where they are found, and the people a user follows
    already travel along as marks, so that one aggregation, combined before its
    shuffle, both counts and excludes.  The work is one row per follow and
    person followed by its target.
    """
    follows = edges.where("follower_id != followee_id").select("follower_id", "followee_id")
    user, candidate = F.col("a.follower_id").alias("user_id"), F.col("b.followee_id").alias("candidate_id")
    second = follows.alias("a").join(follows.alias("b"), F.col("a.followee_id") == F.col("b.follower_id")).select(user, candidate, F.lit(False).alias("known"))
    known = follows.select(F.col("follower_id").alias("user_id"), F.col("followee_id").alias("candidate_id"), F.lit(True).alias("known"))
    counted = second.where("user_id != candidate_id").unionByName(known).groupBy("user_id", "candidate_id").agg(
        F.count("*").alias("common"), F.max("known").alias("known")
    )
    followers = follows.groupBy(F.col("followee_id").alias("candidate_id")).agg(F.count("*").alias("followers"))
    best = Window.partitionBy("user_id").orderBy(F.col("common").desc(), F.col("followers").desc(), "candidate_id")
    ranked = counted.where(~F.col("known")).join(followers, "candidate_id").withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= size).select("user_id", "rank", "candidate_id", "common", "followers")


def home_feed(entries: DataFrame, edges: DataFrame, likes: DataFrame, posts: DataFrame, size: int = params.INBOX_SIZE) -> DataFrame:
    """Each follower's newest ``size`` posts by the people they follow, with text, likes and comments.

    ``entries`` are posts and comments.  No feed holds more than ``size`` posts of
    one author, so each author's newest are chosen before they meet the author's
    followers: an author with very many posts sends at most ``size`` to each.
    """
    newest = [F.col("created_at").desc(), F.col("post_id")]
    own = Window.partitionBy("author_id").orderBy(*newest)
    written = entries.where(F.col("kind") == "post").select("post_id", F.col("user_id").alias("author_id"), "created_at")
    recent = written.withColumn("__n", F.row_number().over(own)).where(F.col("__n") <= size).drop("__n")
    seen = recent.join(edges.select(F.col("follower_id").alias("user_id"), F.col("followee_id").alias("author_id")), "author_id")
    feed = seen.withColumn("rank", F.row_number().over(Window.partitionBy("user_id").orderBy(*newest))).where(F.col("rank") <= size)
    texts = posts.groupBy("post_id").agg(F.any_value("content").alias("content"))
    liked = likes.groupBy("post_id").agg(F.count("*").alias("likes"))
    answered = entries.where(F.col("kind") == "comment").groupBy("post_id").agg(F.count("*").alias("comments"))
    j = feed.join(texts, "post_id", "left").join(liked, "post_id", "left").join(answered, "post_id", "left").fillna(0, ["likes", "comments"])
    return j.select("user_id", "rank", "post_id", "author_id", "content", "created_at", "likes", "comments")


def activity_summary(deduped: DataFrame, notifications: DataFrame) -> DataFrame:
    """Per user: posts, likes, unlikes, comments, follows and notifications received."""
    acts = actor_events(deduped).select("user_id", "type")
    received = notifications.select(F.col("recipient_id").alias("user_id"), F.lit("notification").alias("type"))
    rows = acts.unionByName(received)
    t = F.col("type")
    return rows.groupBy("user_id").agg(
        F.count_if(t == "PostCreated").alias("posts"),
        F.count_if(t == "PostLiked").alias("likes"),
        F.count_if(t == "PostUnliked").alias("unlikes"),
        F.count_if(t == "CommentAdded").alias("comments"),
        F.count_if(t == "UserFollowed").alias("follows"),
        F.count_if(t == "notification").alias("notifications"),
    )
