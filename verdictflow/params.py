"""Default parameters of the flows.

All time-dependent operators take an ``as_of`` instant and treat a deadline
as passed when ``deadline <= as_of``; until then a case stays open.
"""

from __future__ import annotations

import datetime as _dt

UTC = _dt.timezone.utc

# Evaluation instant for the end-to-end flows (after every input event).
AS_OF = _dt.datetime(2025, 7, 1, tzinfo=UTC)

# Earlier instant used by the point-in-time reconstruction of verifications.
HISTORICAL_AS_OF = _dt.datetime(2025, 6, 15, tzinfo=UTC)

# Verification: one wait of TIMEOUT_S per send, first send plus MAX_RETRIES.
PEER_TIMEOUT_S = 15
MAX_RETRIES = 3
DEFAULT_PEER_COUNT = 3

# Moderation: objection deadline after a valid review, and how long an
# objection that arrives before the review is kept.
OBJECTION_WINDOW_S = 15
EARLY_OBJECTION_TTL_S = 60

# Inbox length, and the number of people suggested to a user.
INBOX_SIZE = 20
SUGGESTIONS = 10

# Accepted values of enumerated request fields.
PEER_MODES = ("manual", "auto-approve", "auto-reject", "auto-mixed")
OBJECTION_MODES = ("manual", "auto-object", "auto-silent")

# Seconds that simulated peers and post owners take to answer unless told otherwise.
PEER_RESPONSE_DELAY_S = 1.0
OBJECTION_DELAY_S = 5.0

# Waiting times in seconds for which past decisions are replayed.
TRIAL_WAITS_S = (5, 15, 60, 3600, 86_400, 259_200)

# Human task forms.
FORM_VERIFY_USER = "verify-user"
FORM_CHECK_REPORT = "check-report-valid"
FORM_REVIEW_OBJECTION = "review-objection"

# Revocation defaults applied when a request leaves actor or reason out.
DEFAULT_INVALIDATED_BY = "reporting-service"
DEFAULT_INVALIDATION_REASON = "Post deleted by moderation"

# The six notification topics consumed by the notification feed.
NOTIFICATION_TOPICS = (
    "user-registered",
    "user-rejected",
    "verification-notification",
    "report-notification",
    "post-deleted",
    "objection-approved",
)

# Social event types and the payload fields each carries.
SOCIAL_EVENT_FIELDS = {
    "PostCreated": ("post_id", "author_id"),
    "PostLiked": ("post_id", "user_id"),
    "PostUnliked": ("post_id", "user_id"),
    "CommentAdded": ("comment_id", "post_id", "user_id", "text"),
    "UserFollowed": ("follower_id", "followee_id"),
}

# Social events that notify the post's owner.
OWNER_EVENTS = ("PostLiked", "CommentAdded")
