-- For each deleted report, what its deletion revokes and how many signatures
-- it matches, for DuckDB over the raw tables (same rules as report_outcomes).
WITH
rp AS (SELECT DISTINCT * FROM reports),
f AS (
  SELECT report_id, ts, seq,
    json_valid(body) AND json_type(body) = 'OBJECT' AS obj,
    json_type(body, '$.reporterId') AS t1, json_extract_string(body, '$.reporterId') AS s1,
    json_type(body, '$.postId') AS t2, json_extract_string(body, '$.postId') AS s2,
    json_type(body, '$.postOwnerId') AS t3, json_extract_string(body, '$.postOwnerId') AS s3,
    json_type(body, '$.signatureId') AS t4, json_extract_string(body, '$.signatureId') AS s4,
    json_type(body, '$.objectionMode') AS t5, json_extract_string(body, '$.objectionMode') AS s5
  FROM rp),
valid AS (
  SELECT report_id, ts, seq, s1 AS reporter_id, s2 AS post_id, s3 AS post_owner_id,
    CASE WHEN t4 IS NULL OR t4 = 'NULL' THEN NULL ELSE s4 END AS signature_id
  FROM f
  WHERE obj
    AND NOT (t1 IS NULL OR t1 = 'NULL' OR (t1 = 'VARCHAR' AND s1 = '') OR (t1 IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(s1 AS DOUBLE) = 0)
             OR (t1 = 'BOOLEAN' AND s1 = 'false') OR (t1 IN ('ARRAY', 'OBJECT') AND s1 IN ('[]', '{}')))
    AND NOT (t2 IS NULL OR t2 = 'NULL' OR (t2 = 'VARCHAR' AND s2 = '') OR (t2 IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(s2 AS DOUBLE) = 0)
             OR (t2 = 'BOOLEAN' AND s2 = 'false') OR (t2 IN ('ARRAY', 'OBJECT') AND s2 IN ('[]', '{}')))
    AND NOT (t3 IS NULL OR t3 = 'NULL' OR (t3 = 'VARCHAR' AND s3 = '') OR (t3 IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(s3 AS DOUBLE) = 0)
             OR (t3 = 'BOOLEAN' AND s3 = 'false') OR (t3 IN ('ARRAY', 'OBJECT') AND s3 IN ('[]', '{}')))
    AND (t5 IS NULL OR (t5 = 'VARCHAR' AND s5 IN ('manual', 'auto-object', 'auto-silent')))),
tc AS (SELECT DISTINCT * FROM task_completions),
review AS (
  SELECT case_id, decision, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY ts, seq) AS rn FROM tc WHERE form = 'check-report-valid')
  WHERE rn = 1),
tri AS (
  SELECT v.*, r.ts AS reviewed_at, r.decision AS report_valid,
    CASE WHEN r.ts IS NOT NULL AND r.decision THEN r.ts + INTERVAL 15 SECOND END AS deadline_at
  FROM valid v LEFT JOIN review r ON r.case_id = v.report_id),
ob AS (SELECT DISTINCT * FROM objections),
counted AS (
  SELECT report_id, o_ts, o_seq FROM (
    SELECT t.report_id, o.ts AS o_ts, o.seq AS o_seq,
      row_number() OVER (PARTITION BY t.report_id ORDER BY o.ts, o.seq) AS rn
    FROM tri t JOIN ob o ON o.report_id = t.report_id
    WHERE t.deadline_at IS NOT NULL
      AND o.ts >= greatest(t.ts, t.reviewed_at - INTERVAL 60 SECOND) AND o.ts < t.deadline_at)
  WHERE rn = 1),
win AS (
  SELECT t.*, c.o_ts, c.o_seq, greatest(c.o_ts, t.reviewed_at) AS effective_at
  FROM tri t LEFT JOIN counted c USING (report_id)),
second AS (
  SELECT report_id, decision, c_ts FROM (
    SELECT w.report_id, c.decision, c.ts AS c_ts,
      row_number() OVER (PARTITION BY w.report_id ORDER BY c.ts, c.seq) AS rn
    FROM win w JOIN tc c ON c.case_id = w.report_id AND c.form = 'review-objection'
    WHERE w.o_ts IS NOT NULL AND c.ts >= w.effective_at)
  WHERE rn = 1),
decided AS (
  SELECT w.*,
    CASE WHEN w.reviewed_at IS NULL THEN 'pending-review'
         WHEN NOT coalesce(w.report_valid, false) THEN 'dismissed'
         WHEN w.o_ts IS NULL AND w.deadline_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00' THEN 'deleted'
         WHEN w.o_ts IS NULL THEN 'awaiting-objection'
         WHEN s.decision THEN 'deleted'
         WHEN NOT s.decision THEN 'objection-approved'
         ELSE 'objection-received' END AS status,
    CASE WHEN w.reviewed_at IS NULL THEN NULL
         WHEN NOT coalesce(w.report_valid, false) THEN 'invalid'
         WHEN w.o_ts IS NULL AND w.deadline_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00' THEN 'no-objection'
         WHEN w.o_ts IS NULL THEN NULL
         WHEN s.decision THEN 'objection-rejected'
         WHEN NOT s.decision THEN 'objection-upheld' END AS cause,
    CASE WHEN w.reviewed_at IS NULL THEN NULL
         WHEN NOT coalesce(w.report_valid, false) THEN w.reviewed_at
         WHEN w.o_ts IS NULL AND w.deadline_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00' THEN w.deadline_at
         WHEN w.o_ts IS NULL THEN NULL
         WHEN s.decision IS NOT NULL THEN s.c_ts END AS decided_at
  FROM win w LEFT JOIN second s USING (report_id)),
first_report AS (
  SELECT post_id, signature_id AS post_sig FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY ts, seq) AS rn FROM valid) WHERE rn = 1),
aw AS (SELECT DISTINCT * FROM attestation_writes),
writes AS (
  SELECT CASE WHEN signature_id IS NULL OR signature_id = '' THEN
      substr(md5('att:' || seq), 1, 8) || '-' || substr(md5('att:' || seq), 9, 4) || '-' || substr(md5('att:' || seq), 13, 4)
      || '-' || substr(md5('att:' || seq), 17, 4) || '-' || substr(md5('att:' || seq), 21, 12)
    ELSE signature_id END AS signature_id, content_url, ts, seq
  FROM aw
  WHERE coalesce(verification_id, '') <> '' AND coalesce(user_id, '') <> ''
    AND coalesce(content_url, '') <> '' AND coalesce(signature_hash, '') <> ''),
versions AS (
  SELECT *, lead(ts) OVER (PARTITION BY signature_id ORDER BY ts, seq) AS next_ts FROM writes),
targets AS (
  SELECT d.report_id,
    CASE WHEN coalesce(p.post_sig, '') <> '' THEN 'signature' WHEN coalesce(d.signature_id, '') <> '' THEN 'signature' ELSE 'url' END AS selector,
    CASE WHEN coalesce(p.post_sig, '') <> '' THEN p.post_sig WHEN coalesce(d.signature_id, '') <> '' THEN d.signature_id ELSE d.post_id END AS value,
    d.decided_at
  FROM decided d LEFT JOIN first_report p USING (post_id)
  WHERE d.status = 'deleted'),
counts AS (
  SELECT t.report_id, count(DISTINCT v.signature_id) AS n
  FROM targets t LEFT JOIN versions v
    ON ((t.selector = 'signature' AND v.signature_id = t.value) OR (t.selector = 'url' AND v.content_url = t.value))
   AND v.ts <= t.decided_at AND (v.next_ts IS NULL OR v.next_ts > t.decided_at)
  GROUP BY t.report_id)
SELECT t.report_id, d.post_id, t.selector, t.value AS selector_value, t.decided_at, CAST(coalesce(c.n, 0) AS BIGINT) AS invalidated_count
FROM targets t JOIN decided d USING (report_id) LEFT JOIN counts c USING (report_id)
