-- Oracle for assign claims.
WITH arts AS (
    SELECT * FROM (SELECT DISTINCT * FROM review_artifacts)
    WHERE coalesce(review_version, 0) = 1 AND lower(regexp_replace(docket_support_status, '^[\s\x0B\pZ\x{85}]+|[\s\x0B\pZ\x{85}]+$', '', 'g')) = 'supported'
      AND final_total_offense_level IS NOT NULL
), cand AS (
    SELECT *, coalesce(review_version, 0) = 1 AS same FROM review_state
    WHERE coalesce(review_version, 0) = 1 OR coalesce(lower(regexp_replace(claim_status, '^[\s\x0B\pZ\x{85}]+|[\s\x0B\pZ\x{85}]+$', '', 'g')) = 'completed', false)
), best AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY docket_id ORDER BY same DESC,
               CASE WHEN same THEN 0 ELSE coalesce(review_version, 0) END DESC, updated_at_utc DESC) AS rn
        FROM cand) WHERE rn = 1
), queue AS (
SELECT a.docket_id, a.source_run_id, a.final_total_offense_level, b.reviewer_name, b.claim_status, b.claim_token,
       b.claimed_at_utc, b.review_decision, b.review_version AS review_source_version,
       b.docket_id IS NOT NULL AND coalesce(b.review_version, 0) <> 1 AS carried_forward
FROM arts a LEFT JOIN best b USING (docket_id)
), team AS (
    SELECT reviewer_name, 'tok-' || replace(lower(reviewer_name), ' ', '') AS claim_token,
           (row_number() OVER (ORDER BY reviewer_name) - 1) AS slot
    FROM (SELECT DISTINCT reviewer_name FROM review_state WHERE reviewer_name IS NOT NULL)
), parsed AS (
    SELECT *, coalesce(
        try_strptime(regexp_replace(claimed_at_utc, '^[\s\x0B\pZ\x{85}]+|[\s\x0B\pZ\x{85}]+$', '', 'g'),
                     ['%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z', '%Y-%m-%d %H:%M:%S.%f%z', '%Y-%m-%d %H:%M:%S%z']),
        try_strptime(regexp_replace(claimed_at_utc, '^[\s\x0B\pZ\x{85}]+|[\s\x0B\pZ\x{85}]+$', '', 'g'),
                     ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S'])
            ::TIMESTAMPTZ) AS claimed_ts
    FROM queue
), eligible AS (
    SELECT docket_id FROM parsed
    WHERE coalesce(claim_status, '') <> 'completed'
      AND (reviewer_name IS NULL OR reviewer_name = '' OR coalesce(claim_status, '') <> 'claimed'
           OR claimed_ts IS NULL OR claimed_ts < TIMESTAMPTZ '2021-01-01 00:00:00+00' - INTERVAL 45 MINUTE)
), ranked AS (
    SELECT docket_id, row_number() OVER (ORDER BY sha256(docket_id), docket_id) AS k FROM eligible
)
SELECT r.docket_id, t.reviewer_name, t.claim_token, TIMESTAMP '2021-01-01 00:00:00' AS claimed_at_utc,
       'claimed' AS claim_status
FROM ranked r JOIN team t ON t.slot = (r.k - 1) % (SELECT count(*) FROM team)
