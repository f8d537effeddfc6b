-- Registration decisions, one row per valid user, for DuckDB over
-- registration_requests and task_completions: the user's first verify-user
-- completion by (ts, seq) decides.
WITH
reg AS (SELECT DISTINCT * FROM registration_requests),
users AS (SELECT * FROM reg WHERE username IS NOT NULL AND username <> ''),
first_check AS (
  SELECT case_id, decision, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY ts, seq) AS rn
    FROM task_completions
    WHERE form = 'verify-user')
  WHERE rn = 1)
SELECT u.user_id, u.username,
  CASE WHEN c.decision THEN 'registered' WHEN NOT c.decision THEN 'rejected' ELSE 'pending' END AS status,
  coalesce(c.decision, false) AS registered,
  CASE WHEN c.decision IS NOT NULL THEN c.ts END AS decided_at,
  CASE WHEN NOT c.decision THEN 'Background check failed' END AS rejection_reason
FROM users u LEFT JOIN first_check c ON c.case_id = u.user_id
