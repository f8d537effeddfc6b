-- Live likes, the latest like or unlike per (post, user) by (ts, seq) deciding, for DuckDB over social_events.  Envelopes are validated as the
-- typed parse does (UUID text, string fields, a filled id and time); copies of
-- an event id keep the first by seq.
WITH
raw AS (SELECT * FROM social_events),
f AS (
  SELECT seq, type, ts, event_id,
    json_valid(payload) AND json_type(payload) = 'OBJECT' AS obj,
    CASE WHEN json_valid(payload) AND json_type(payload, '$.post_id') = 'VARCHAR' THEN json_extract_string(payload, '$.post_id') END AS post_id,
    CASE WHEN json_valid(payload) AND json_type(payload, '$.author_id') = 'VARCHAR' THEN json_extract_string(payload, '$.author_id') END AS author_id,
    CASE WHEN json_valid(payload) AND json_type(payload, '$.user_id') = 'VARCHAR' THEN json_extract_string(payload, '$.user_id') END AS user_id,
    CASE WHEN json_valid(payload) AND json_type(payload, '$.comment_id') = 'VARCHAR' THEN json_extract_string(payload, '$.comment_id') END AS comment_id,
    CASE WHEN json_valid(payload) AND json_type(payload, '$.text') = 'VARCHAR' THEN json_extract_string(payload, '$.text') END AS text,
    CASE WHEN json_valid(payload) AND json_type(payload, '$.follower_id') = 'VARCHAR' THEN json_extract_string(payload, '$.follower_id') END AS follower_id,
    CASE WHEN json_valid(payload) AND json_type(payload, '$.followee_id') = 'VARCHAR' THEN json_extract_string(payload, '$.followee_id') END AS followee_id
  FROM raw),
u AS (
  SELECT *,
    CASE WHEN event_id IS NULL THEN md5('evt:' || seq)
         WHEN regexp_full_match(event_id, '[0-9a-fA-F]{32}|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
         THEN lower(replace(event_id, '-', '')) END AS e_hex,
    CASE WHEN regexp_full_match(post_id, '[0-9a-fA-F]{32}|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN lower(replace(post_id, '-', '')) END AS p_hex,
    CASE WHEN regexp_full_match(author_id, '[0-9a-fA-F]{32}|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN lower(replace(author_id, '-', '')) END AS a_hex,
    CASE WHEN regexp_full_match(user_id, '[0-9a-fA-F]{32}|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN lower(replace(user_id, '-', '')) END AS us_hex,
    CASE WHEN regexp_full_match(comment_id, '[0-9a-fA-F]{32}|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN lower(replace(comment_id, '-', '')) END AS c_hex,
    CASE WHEN regexp_full_match(follower_id, '[0-9a-fA-F]{32}|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN lower(replace(follower_id, '-', '')) END AS fr_hex,
    CASE WHEN regexp_full_match(followee_id, '[0-9a-fA-F]{32}|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN lower(replace(followee_id, '-', '')) END AS fe_hex
  FROM f),
valid AS (
  SELECT seq,
    substr(e_hex, 1, 8) || '-' || substr(e_hex, 9, 4) || '-' || substr(e_hex, 13, 4) || '-' || substr(e_hex, 17, 4) || '-' || substr(e_hex, 21, 12) AS event_id,
    type, coalesce(ts, TIMESTAMPTZ '2025-07-01 00:00:00+00') AS ts,
    substr(p_hex, 1, 8) || '-' || substr(p_hex, 9, 4) || '-' || substr(p_hex, 13, 4) || '-' || substr(p_hex, 17, 4) || '-' || substr(p_hex, 21, 12) AS post_id,
    substr(a_hex, 1, 8) || '-' || substr(a_hex, 9, 4) || '-' || substr(a_hex, 13, 4) || '-' || substr(a_hex, 17, 4) || '-' || substr(a_hex, 21, 12) AS author_id,
    substr(us_hex, 1, 8) || '-' || substr(us_hex, 9, 4) || '-' || substr(us_hex, 13, 4) || '-' || substr(us_hex, 17, 4) || '-' || substr(us_hex, 21, 12) AS user_id,
    substr(fr_hex, 1, 8) || '-' || substr(fr_hex, 9, 4) || '-' || substr(fr_hex, 13, 4) || '-' || substr(fr_hex, 17, 4) || '-' || substr(fr_hex, 21, 12) AS follower_id,
    substr(fe_hex, 1, 8) || '-' || substr(fe_hex, 9, 4) || '-' || substr(fe_hex, 13, 4) || '-' || substr(fe_hex, 17, 4) || '-' || substr(fe_hex, 21, 12) AS followee_id
  FROM u
  WHERE e_hex IS NOT NULL AND obj AND (
       (type = 'PostCreated' AND p_hex IS NOT NULL AND a_hex IS NOT NULL)
    OR (type IN ('PostLiked', 'PostUnliked') AND p_hex IS NOT NULL AND us_hex IS NOT NULL)
    OR (type = 'CommentAdded' AND c_hex IS NOT NULL AND p_hex IS NOT NULL AND us_hex IS NOT NULL AND text IS NOT NULL)
    OR (type = 'UserFollowed' AND fr_hex IS NOT NULL AND fe_hex IS NOT NULL))),
deduped AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY seq) AS rn, count(*) OVER (PARTITION BY event_id) AS copies
    FROM valid)
  WHERE rn = 1)
SELECT post_id, user_id, ts AS liked_at FROM (
  SELECT *, row_number() OVER (PARTITION BY post_id, user_id ORDER BY ts DESC, seq DESC) AS rn
  FROM deduped WHERE type IN ('PostLiked', 'PostUnliked'))
WHERE rn = 1 AND type = 'PostLiked'
