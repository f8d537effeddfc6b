-- First review of each valid report, for DuckDB over reports and
-- task_completions.
WITH
rp AS (SELECT DISTINCT * FROM reports),
f AS (
  SELECT report_id,
    json_valid(body) AND json_type(body) = 'OBJECT' AS obj,
    json_type(body, '$.reporterId') AS t1, json_extract_string(body, '$.reporterId') AS s1,
    json_type(body, '$.postId') AS t2, json_extract_string(body, '$.postId') AS s2,
    json_type(body, '$.postOwnerId') AS t3, json_extract_string(body, '$.postOwnerId') AS s3,
    json_type(body, '$.objectionMode') AS t5, json_extract_string(body, '$.objectionMode') AS s5
  FROM rp),
valid AS (
  SELECT report_id FROM f
  WHERE obj
    AND NOT (t1 IS NULL OR t1 = 'NULL' OR (t1 = 'VARCHAR' AND s1 = '') OR (t1 IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(s1 AS DOUBLE) = 0)
             OR (t1 = 'BOOLEAN' AND s1 = 'false') OR (t1 IN ('ARRAY', 'OBJECT') AND s1 IN ('[]', '{}')))
    AND NOT (t2 IS NULL OR t2 = 'NULL' OR (t2 = 'VARCHAR' AND s2 = '') OR (t2 IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(s2 AS DOUBLE) = 0)
             OR (t2 = 'BOOLEAN' AND s2 = 'false') OR (t2 IN ('ARRAY', 'OBJECT') AND s2 IN ('[]', '{}')))
    AND NOT (t3 IS NULL OR t3 = 'NULL' OR (t3 = 'VARCHAR' AND s3 = '') OR (t3 IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(s3 AS DOUBLE) = 0)
             OR (t3 = 'BOOLEAN' AND s3 = 'false') OR (t3 IN ('ARRAY', 'OBJECT') AND s3 IN ('[]', '{}')))
    AND (t5 IS NULL OR (t5 = 'VARCHAR' AND s5 IN ('manual', 'auto-object', 'auto-silent')))),
review AS (
  SELECT case_id, decision, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY ts, seq) AS rn
    FROM task_completions
    WHERE form = 'check-report-valid')
  WHERE rn = 1)
SELECT v.report_id, r.ts AS reviewed_at, r.decision AS report_valid,
  CASE WHEN r.ts IS NULL THEN 'pending-review' WHEN r.decision THEN 'awaiting-objection' ELSE 'dismissed' END AS triage_status,
  CASE WHEN r.decision THEN r.ts + INTERVAL 15 SECOND END AS deadline_at
FROM valid v LEFT JOIN review r ON r.case_id = v.report_id
