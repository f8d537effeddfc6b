-- Whether each valid verification request's user was registered at request
-- time, for DuckDB over the raw tables (same rules as verification_outcomes).
WITH
reg AS (SELECT DISTINCT * FROM registration_requests),
users AS (SELECT user_id FROM reg WHERE username IS NOT NULL AND username <> ''),
tc AS (SELECT DISTINCT * FROM task_completions),
first_check AS (
  SELECT case_id, decision, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY ts, seq) AS rn
    FROM tc WHERE form = 'verify-user') WHERE rn = 1),
registered AS (
  SELECT u.user_id, c.ts AS registered_at
  FROM users u JOIN first_check c ON c.case_id = u.user_id WHERE c.decision),
vr AS (SELECT DISTINCT * FROM verification_requests),
fields AS (
  SELECT verification_id, ts, seq, body,
    json_valid(body) AND json_type(body) = 'OBJECT' AS obj,
    json_type(body, '$.userId') AS t_user, json_extract_string(body, '$.userId') AS s_user,
    json_type(body, '$.contentUrl') AS t_url, json_extract_string(body, '$.contentUrl') AS s_url,
    json_type(body, '$.peerMode') AS t_mode, json_extract_string(body, '$.peerMode') AS s_mode,
    json_type(body, '$.requestedPeerCount') AS t_rpc, json_extract_string(body, '$.requestedPeerCount') AS s_rpc,
    json_type(body, '$.requiredApprovalCount') AS t_rac, json_extract_string(body, '$.requiredApprovalCount') AS s_rac,
    json_type(body, '$.forceInternalFailure') AS t_fif, json_extract_string(body, '$.forceInternalFailure') AS s_fif
  FROM vr),
typed AS (
  SELECT *,
    (t_user IS NULL OR t_user = 'NULL' OR (t_user = 'VARCHAR' AND s_user = '')
      OR (t_user IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(s_user AS DOUBLE) = 0)
      OR (t_user = 'BOOLEAN' AND s_user = 'false') OR (t_user IN ('ARRAY', 'OBJECT') AND s_user IN ('[]', '{}'))) AS miss_user,
    (t_url IS NULL OR t_url = 'NULL' OR (t_url = 'VARCHAR' AND s_url = '')
      OR (t_url IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(s_url AS DOUBLE) = 0)
      OR (t_url = 'BOOLEAN' AND s_url = 'false') OR (t_url IN ('ARRAY', 'OBJECT') AND s_url IN ('[]', '{}'))) AS miss_url,
    greatest(1, coalesce(CASE
      WHEN t_rpc = 'BOOLEAN' THEN CASE WHEN s_rpc = 'true' THEN 1 ELSE 0 END
      WHEN t_rpc IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(s_rpc AS INTEGER)
      WHEN t_rpc = 'DOUBLE' THEN TRY_CAST(trunc(CAST(s_rpc AS DOUBLE)) AS INTEGER)
      WHEN t_rpc = 'VARCHAR' AND regexp_full_match(s_rpc, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(s_rpc, E' \t\n\r\x0B\x0C') AS INTEGER)
    END, 3)) AS rpc,
    CASE
      WHEN t_fif IS NULL OR t_fif = 'NULL' THEN false
      WHEN t_fif = 'BOOLEAN' THEN s_fif = 'true'
      WHEN t_fif = 'VARCHAR' THEN lower(trim(s_fif)) IN ('1', 'true', 'yes', 'on')
      WHEN t_fif IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(s_fif AS DOUBLE) <> 0
      WHEN t_fif IN ('ARRAY', 'OBJECT') THEN s_fif NOT IN ('[]', '{}')
      ELSE false END AS fif
  FROM fields),
requests AS (
  SELECT verification_id, ts, seq, s_user AS user_id, s_url AS content_url, fif,
    least(rpc, greatest(1, coalesce(CASE
      WHEN t_rac = 'BOOLEAN' THEN CASE WHEN s_rac = 'true' THEN 1 ELSE 0 END
      WHEN t_rac IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(s_rac AS INTEGER)
      WHEN t_rac = 'DOUBLE' THEN TRY_CAST(trunc(CAST(s_rac AS DOUBLE)) AS INTEGER)
      WHEN t_rac = 'VARCHAR' AND regexp_full_match(s_rac, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(s_rac, E' \t\n\r\x0B\x0C') AS INTEGER)
    END, rpc))) AS k
  FROM typed
  WHERE obj AND NOT miss_user AND NOT miss_url
    AND (t_mode IS NULL OR (t_mode = 'VARCHAR' AND s_mode IN ('manual', 'auto-approve', 'auto-reject', 'auto-mixed')))),
cases AS (
  SELECT r.*, g.registered_at, coalesce(g.registered_at <= r.ts, false) AS registered
  FROM requests r LEFT JOIN registered g ON g.user_id = r.user_id),
pv AS (SELECT DISTINCT * FROM peer_verdicts),
verdicts AS (
  SELECT verification_id, ts, seq,
    CASE WHEN json_type(body, '$.peerId') IS NULL OR json_type(body, '$.peerId') = 'NULL'
           OR json_extract_string(body, '$.peerId') IN ('', 'false')
           OR (json_type(body, '$.peerId') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract_string(body, '$.peerId') AS DOUBLE) = 0)
         THEN 'manual-peer-' || substr(md5('peer:' || seq), 1, 8)
         ELSE json_extract_string(body, '$.peerId') END AS peer_id,
    CASE
      WHEN json_type(body, '$.approved') IS NULL OR json_type(body, '$.approved') = 'NULL' THEN false
      WHEN json_type(body, '$.approved') = 'BOOLEAN' THEN json_extract_string(body, '$.approved') = 'true'
      WHEN json_type(body, '$.approved') = 'VARCHAR' THEN lower(trim(json_extract_string(body, '$.approved'))) IN ('1', 'true', 'yes', 'on')
      WHEN json_type(body, '$.approved') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(body, '$.approved') AS DOUBLE) <> 0
      WHEN json_type(body, '$.approved') IN ('ARRAY', 'OBJECT') THEN json_extract_string(body, '$.approved') NOT IN ('[]', '{}')
      ELSE false END AS approved
  FROM pv WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
inwin AS (
  SELECT v.* FROM verdicts v JOIN cases c USING (verification_id)
  WHERE c.registered AND v.ts >= c.ts AND v.ts < c.ts + INTERVAL 60 SECOND),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY verification_id, peer_id ORDER BY ts, seq) AS rn FROM inwin)
  WHERE rn = 1),
walk AS (
  SELECT f.*, c.k,
    sum(CASE WHEN approved THEN 1 ELSE 0 END) OVER (PARTITION BY f.verification_id ORDER BY f.ts, f.seq
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS appr_so_far
  FROM firsts f JOIN cases c USING (verification_id)),
deciding AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY verification_id ORDER BY ts, seq) AS dn
    FROM walk WHERE NOT approved OR appr_so_far = k)
  WHERE dn = 1),
approvals AS (
  SELECT verification_id, count(*) FILTER (WHERE approved) AS n FROM firsts GROUP BY verification_id),
joined AS (
  SELECT c.*, d.approved AS d_approved, d.ts AS d_ts, d.peer_id AS d_peer, d.appr_so_far, a.n
  FROM cases c LEFT JOIN deciding d USING (verification_id) LEFT JOIN approvals a USING (verification_id)),
labelled AS (
  SELECT *,
    CASE WHEN NOT registered THEN 'rejected-unregistered'
         WHEN d_approved AND fif THEN 'rejected-internal'
         WHEN d_approved THEN 'verified'
         WHEN d_ts IS NOT NULL THEN 'rejected-peer'
         WHEN ts + INTERVAL 60 SECOND <= TIMESTAMPTZ '2025-07-01 00:00:00+00' THEN 'timed-out'
         ELSE 'waiting-for-peers' END AS status,
    CASE WHEN NOT registered THEN ts
         WHEN d_ts IS NOT NULL THEN d_ts
         WHEN ts + INTERVAL 60 SECOND <= TIMESTAMPTZ '2025-07-01 00:00:00+00' THEN ts + INTERVAL 60 SECOND END AS decided_at
  FROM joined)
SELECT verification_id, user_id, ts, registered_at, registered FROM cases
