-- Oracle for review queue.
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
)
SELECT a.docket_id, a.source_run_id, a.final_total_offense_level, b.reviewer_name, b.claim_status, b.claim_token,
       b.claimed_at_utc, b.review_decision, b.review_version AS review_source_version,
       b.docket_id IS NOT NULL AND coalesce(b.review_version, 0) <> 1 AS carried_forward
FROM arts a LEFT JOIN best b USING (docket_id)
