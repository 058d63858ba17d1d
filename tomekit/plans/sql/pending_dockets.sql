-- Dockets without a stored review artifact at version 1.
WITH keys AS (
    SELECT DISTINCT regexp_replace(docket_id, '^[\s\x0B\pZ\x{85}]+|[\s\x0B\pZ\x{85}]+$', '', 'g') AS docket_id
    FROM filing_exports
), done AS (
    SELECT DISTINCT regexp_replace(docket_id, '^[\s\x0B\pZ\x{85}]+|[\s\x0B\pZ\x{85}]+$', '', 'g') AS docket_id
    FROM review_artifacts WHERE coalesce(review_version, 0) = 1
)
SELECT docket_id, false AS has_stored FROM keys WHERE docket_id NOT IN (SELECT docket_id FROM done)
