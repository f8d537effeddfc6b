-- Every distinct signature write with its validation result, for DuckDB over
-- attestation_writes: a blank signature id is derived from the seq.
SELECT seq,
  CASE WHEN signature_id IS NULL OR signature_id = '' THEN
      substr(md5('att:' || seq), 1, 8) || '-' || substr(md5('att:' || seq), 9, 4) || '-' || substr(md5('att:' || seq), 13, 4)
      || '-' || substr(md5('att:' || seq), 17, 4) || '-' || substr(md5('att:' || seq), 21, 12)
    ELSE signature_id END AS signature_id,
  verification_id, user_id, content_url, signature_hash, ts,
  CASE WHEN coalesce(verification_id, '') = '' OR coalesce(user_id, '') = '' OR coalesce(content_url, '') = ''
         OR coalesce(signature_hash, '') = ''
       THEN 'verificationId, userId, contentUrl, and signatureHash are required' END AS error
FROM (SELECT DISTINCT * FROM attestation_writes)
