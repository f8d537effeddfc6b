-- Per load-test run: messages sent and received, duplicates, throughput,
-- nearest-rank 95th percentile latency and the longest gap between
-- consecutive first receipts, for DuckDB over delivery_log.
WITH
msgs AS (
  SELECT run_id, topic, "partition", "offset", min(ts) AS sent_at, min(received_at) AS received_at,
    count(received_at) AS receipts
  FROM delivery_log GROUP BY run_id, topic, "partition", "offset"),
lat AS (
  SELECT run_id, (epoch_us(received_at) - epoch_us(sent_at)) / 1000.0 AS ms,
    row_number() OVER (PARTITION BY run_id ORDER BY epoch_us(received_at) - epoch_us(sent_at)) AS rk,
    count(*) OVER (PARTITION BY run_id) AS n
  FROM msgs WHERE received_at IS NOT NULL),
p95 AS (SELECT run_id, ms AS p95_latency_ms FROM lat WHERE rk = ceil(0.95 * n)),
gaps AS (
  SELECT run_id, epoch_us(received_at) - lag(epoch_us(received_at)) OVER (PARTITION BY run_id ORDER BY received_at) AS gap_us
  FROM msgs WHERE received_at IS NOT NULL),
longest AS (SELECT run_id, coalesce(max(gap_us), 0) / 1e6 AS longest_gap_s FROM gaps GROUP BY run_id),
base AS (
  SELECT run_id, count(*) AS sent, count(received_at) AS received, sum(greatest(receipts - 1, 0)) AS duplicates,
    (epoch_us(max(sent_at)) - epoch_us(min(sent_at))) / 1e6 AS span
  FROM msgs GROUP BY run_id)
SELECT b.run_id, b.sent, b.received, b.sent - b.received AS missed, CAST(b.duplicates AS BIGINT) AS duplicates,
  CASE WHEN b.span > 0 THEN b.sent / b.span END AS throughput_msg_s,
  p.p95_latency_ms, coalesce(l.longest_gap_s, 0.0) AS longest_gap_s
FROM base b LEFT JOIN p95 p USING (run_id) LEFT JOIN longest l USING (run_id)
