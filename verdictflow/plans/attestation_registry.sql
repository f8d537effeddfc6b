-- The current signature registry, for DuckDB over attestation_writes and
-- invalidations: last valid write per signature id; invalid when a
-- revocation matched that signature after its last write.  A revocation
-- matches the signatures whose version current at the request (latest
-- write before it by (ts, seq)) has the named id, the named URL, or both.
WITH
aw AS (SELECT DISTINCT * FROM attestation_writes),
writes AS (
  SELECT CASE WHEN signature_id IS NULL OR signature_id = '' THEN
      substr(md5('att:' || seq), 1, 8) || '-' || substr(md5('att:' || seq), 9, 4) || '-' || substr(md5('att:' || seq), 13, 4)
      || '-' || substr(md5('att:' || seq), 17, 4) || '-' || substr(md5('att:' || seq), 21, 12)
    ELSE signature_id END AS signature_id, verification_id, user_id, content_url, signature_hash, ts, seq
  FROM aw
  WHERE coalesce(verification_id, '') <> '' AND coalesce(user_id, '') <> ''
    AND coalesce(content_url, '') <> '' AND coalesce(signature_hash, '') <> ''),
versions AS (
  SELECT *, lead(ts) OVER w AS next_ts, lead(seq) OVER w AS next_seq
  FROM writes WINDOW w AS (PARTITION BY signature_id ORDER BY ts, seq)),
inv AS (
  SELECT seq, nullif(signature_id, '') AS sig, nullif(content_url, '') AS url,
    coalesce(invalidated_by, 'reporting-service') AS invalidated_by,
    coalesce(reason, 'Post deleted by moderation') AS reason, ts
  FROM (SELECT DISTINCT * FROM invalidations)
  WHERE nullif(signature_id, '') IS NOT NULL OR nullif(content_url, '') IS NOT NULL),
matches AS (
  SELECT i.seq AS m_seq, i.ts AS m_ts, i.invalidated_by, i.reason, v.signature_id
  FROM inv i JOIN versions v
    ON ((i.sig IS NOT NULL AND v.signature_id = i.sig AND (i.url IS NULL OR v.content_url = i.url))
        OR (i.sig IS NULL AND v.content_url = i.url))
  WHERE (v.ts < i.ts OR (v.ts = i.ts AND v.seq < i.seq))
    AND (v.next_ts IS NULL OR NOT (v.next_ts < i.ts OR (v.next_ts = i.ts AND v.next_seq < i.seq)))),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY signature_id ORDER BY ts DESC, seq DESC) AS rn FROM writes) WHERE rn = 1),
last_rev AS (
  SELECT * FROM (
    SELECT m.*, row_number() OVER (PARTITION BY m.signature_id ORDER BY m.m_ts DESC, m.m_seq DESC) AS rn
    FROM matches m JOIN latest l USING (signature_id)
    WHERE l.ts < m.m_ts OR (l.ts = m.m_ts AND l.seq < m.m_seq))
  WHERE rn = 1)
SELECT l.signature_id, l.verification_id, l.user_id, l.content_url, l.signature_hash, l.ts AS written_at,
  r.signature_id IS NULL AS is_valid, r.invalidated_by, r.reason AS invalidated_reason
FROM latest l LEFT JOIN last_rev r USING (signature_id)
