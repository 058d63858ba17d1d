-- Oracle for sanitize case facts.
WITH arts AS (
    SELECT a.*, regexp_replace(a.docket_id, '^[\s\x0B\pZ\x{85}]+|[\s\x0B\pZ\x{85}]+$', '', 'g') AS docket, coalesce(a.review_version, 0) AS version,
           artifact_json AS j
    FROM (SELECT DISTINCT * FROM review_artifacts) a
    WHERE json_valid(artifact_json) AND json_type(artifact_json) = 'OBJECT'
), facts AS (
    SELECT *, list_filter(kept, lambda f, i: list_position(list_transform(kept, lambda u: lower(u)), lower(f)) = i) AS facts
    FROM (
        SELECT *, list_filter(texts, lambda t: t <> '' AND NOT list_bool_or(list_transform(['offense level', 'guideline range', 'guidelines range', 'u.s.s.g.', 'acceptance of responsibility', 'criminal history category', 'base offense', 'total offense', 'reduction will be appropriate', 'enhancement', 'tax table', 'psr computed', 'guideline calculation', 'guidelines computation'], lambda p: contains(lower(t), p)))) AS kept
        FROM (
            SELECT *, list_transform(
                     coalesce(CASE WHEN json_type(j, '$.case_facts') = 'ARRAY' THEN json_extract(j, '$.case_facts[*]') END, []::JSON[]),
                     lambda f: coalesce(regexp_replace(regexp_replace(json_extract_string(f, '$.fact'), '[\s\x0B\pZ\x{85}]+', ' ', 'g'), '^[\s\x0B\pZ\x{85}]+|[\s\x0B\pZ\x{85}]+$', '', 'g'), '')) AS texts
            FROM arts
        )
    )
)
SELECT docket AS docket_id, version::INTEGER AS version, source_run_id, facts, len(facts)::INTEGER AS n_facts FROM facts
