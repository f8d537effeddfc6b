-- Per load-test run and topic partition: sent, received, lost and the
-- largest number of sent-but-not-received messages at any send or receive
-- instant, for DuckDB over delivery_log.
WITH
msgs AS (
  SELECT run_id, topic, "partition", "offset", min(ts) AS sent_at, min(received_at) AS received_at
  FROM delivery_log GROUP BY run_id, topic, "partition", "offset"),
steps AS (
  SELECT run_id, topic, "partition", sent_at AS instant, 1 AS step FROM msgs
  UNION ALL
  SELECT run_id, topic, "partition", received_at AS instant, -1 AS step FROM msgs WHERE received_at IS NOT NULL),
per_instant AS (
  SELECT run_id, topic, "partition", instant, sum(step) AS step FROM steps GROUP BY run_id, topic, "partition", instant),
lag AS (
  SELECT run_id, topic, "partition",
    sum(step) OVER (PARTITION BY run_id, topic, "partition" ORDER BY instant ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS lag
  FROM per_instant)
SELECT m.run_id, m.topic, m."partition",
  count(*) AS sent, count(m.received_at) AS received, count(*) - count(m.received_at) AS lost,
  CAST(greatest(0, max(l.max_lag)) AS BIGINT) AS max_lag
FROM msgs m
JOIN (SELECT run_id, topic, "partition", max(lag) AS max_lag FROM lag GROUP BY ALL) l USING (run_id, topic, "partition")
GROUP BY m.run_id, m.topic, m."partition"
