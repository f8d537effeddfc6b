-- Every distinct revocation request with defaults filled, for DuckDB over
-- invalidations: empty selectors are absent; one selector is required.
SELECT seq, nullif(signature_id, '') AS signature_id, nullif(content_url, '') AS content_url,
  coalesce(invalidated_by, 'reporting-service') AS invalidated_by,
  coalesce(reason, 'Post deleted by moderation') AS reason, ts,
  CASE WHEN nullif(signature_id, '') IS NULL AND nullif(content_url, '') IS NULL
       THEN 'signatureId or contentUrl is required' END AS error
FROM (SELECT DISTINCT * FROM invalidations)
