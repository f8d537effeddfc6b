-- Every distinct sign-up with its validation result, for DuckDB over
-- registration_requests: a null or empty username is an error.
SELECT user_id, username,
  CASE WHEN username IS NULL OR username = '' THEN NULL ELSE 'pending' END AS status,
  CASE WHEN username IS NULL OR username = '' THEN NULL ELSE false END AS registered,
  ts, seq,
  CASE WHEN username IS NULL OR username = '' THEN 'username required' END AS error
FROM (SELECT DISTINCT * FROM registration_requests)
