-- Oracle for upsert artifacts.
WITH t AS (
    SELECT *, regexp_replace(docket_id, '^[\s\x0B\pZ\x{85}]+|[\s\x0B\pZ\x{85}]+$', '', 'g') AS k1, coalesce(review_version, 0) AS k2
    FROM review_artifacts WHERE generated_at_utc < '2020-01-01'
), s AS (
    SELECT * FROM (
        SELECT *, regexp_replace(docket_id, '^[\s\x0B\pZ\x{85}]+|[\s\x0B\pZ\x{85}]+$', '', 'g') AS k1, coalesce(review_version, 0) AS k2,
               row_number() OVER (PARTITION BY regexp_replace(docket_id, '^[\s\x0B\pZ\x{85}]+|[\s\x0B\pZ\x{85}]+$', '', 'g'), coalesce(review_version, 0)
                                  ORDER BY updated_at_utc DESC, source_run_id DESC) AS rn
        FROM review_artifacts WHERE NOT (generated_at_utc < '2020-01-01')) WHERE rn = 1
)
SELECT s.* EXCLUDE (k1, k2, rn) FROM t JOIN s USING (k1, k2)
UNION ALL
SELECT t.* EXCLUDE (k1, k2) FROM t WHERE (k1, k2) NOT IN (SELECT (k1, k2) FROM s)
UNION ALL
SELECT s.* EXCLUDE (k1, k2, rn) FROM s WHERE (k1, k2) NOT IN (SELECT (k1, k2) FROM t)
