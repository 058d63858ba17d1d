-- Oracle for apply decisions.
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
), gated AS (
    SELECT docket AS docket_id, version AS review_version, generated_at_utc, updated_at_utc, guideline_year,
           coalesce(json_extract_string(j, '$.docket_support_status'), '') AS docket_support_status, queue_label,
           replace(to_json(facts)::VARCHAR, '","', '", "') AS input_case_facts_json,
           array_to_string(list_transform(facts, lambda f: '- ' || f), chr(10)) AS input_case_facts_text,
           len(facts)::INTEGER AS input_case_fact_count,
           TRY_CAST(json_extract_string(j, '$.final_total_offense_level') AS INTEGER) AS ground_truth_offense_level,
           NULL::BOOLEAN AS approved, NULL::VARCHAR AS review_decision, NULL::VARCHAR AS reviewed_at_utc,
           NULL::VARCHAR AS approved_by, source_run_id
    FROM facts
    WHERE lower(regexp_replace(coalesce(json_extract_string(j, '$.docket_support_status'), ''), '^[\s\x0B\pZ\x{85}]+|[\s\x0B\pZ\x{85}]+$', '', 'g')) = 'supported'
      AND NOT coalesce(list_bool_or(list_transform(
            coalesce(CASE WHEN json_type(j, '$.offense_level_steps') = 'ARRAY' THEN json_extract(j, '$.offense_level_steps[*]') END, []::JSON[]),
            lambda s: coalesce(json_extract_string(s, '$.included_in_total_offense_level') = 'true', false)
                      AND coalesce(lower(regexp_replace(json_extract_string(s, '$.support_strength'), '^[\s\x0B\pZ\x{85}]+|[\s\x0B\pZ\x{85}]+$', '', 'g')) = 'weak', false))), false)
      AND TRY_CAST(json_extract_string(j, '$.final_total_offense_level') AS INTEGER) IS NOT NULL
      AND len(facts) > 0
), decisions AS (
    SELECT docket_id, review_version, decision, reviewer FROM (
        SELECT regexp_replace(docket_id, '^[\s\x0B\pZ\x{85}]+|[\s\x0B\pZ\x{85}]+$', '', 'g') AS docket_id, coalesce(review_version, 0) AS review_version,
               review_decision AS decision, reviewer_name AS reviewer,
               row_number() OVER (PARTITION BY regexp_replace(docket_id, '^[\s\x0B\pZ\x{85}]+|[\s\x0B\pZ\x{85}]+$', '', 'g'), coalesce(review_version, 0)
                                  ORDER BY updated_at_utc DESC) AS rn
        FROM review_state
        WHERE lower(regexp_replace(claim_status, '^[\s\x0B\pZ\x{85}]+|[\s\x0B\pZ\x{85}]+$', '', 'g')) = 'completed'
          AND review_decision IS NOT NULL AND regexp_replace(review_decision, '^[\s\x0B\pZ\x{85}]+|[\s\x0B\pZ\x{85}]+$', '', 'g') <> ''
    ) WHERE rn = 1
), decided AS (
    SELECT g.docket_id, g.review_version, g.generated_at_utc,
           CASE WHEN d.decision IS NOT NULL THEN '2021-01-01T00:00:00+00:00' ELSE g.updated_at_utc END AS updated_at_utc,
           g.guideline_year, g.docket_support_status, g.queue_label,
           CASE WHEN d.decision IS NOT NULL THEN lower(regexp_replace(d.decision, '^[\s\x0B\pZ\x{85}]+|[\s\x0B\pZ\x{85}]+$', '', 'g')) = 'approved' ELSE g.approved END AS approved,
           CASE WHEN d.decision IS NOT NULL THEN regexp_replace(d.decision, '^[\s\x0B\pZ\x{85}]+|[\s\x0B\pZ\x{85}]+$', '', 'g') ELSE g.review_decision END AS review_decision,
           CASE WHEN d.decision IS NOT NULL THEN '2021-01-01T00:00:00+00:00' ELSE g.reviewed_at_utc END AS reviewed_at_utc,
           CASE WHEN d.decision IS NOT NULL THEN
                CASE WHEN d.reviewer IS NULL OR regexp_replace(d.reviewer, '^[\s\x0B\pZ\x{85}]+|[\s\x0B\pZ\x{85}]+$', '', 'g') = '' THEN 'anonymous_reviewer' ELSE regexp_replace(d.reviewer, '^[\s\x0B\pZ\x{85}]+|[\s\x0B\pZ\x{85}]+$', '', 'g') END
                ELSE g.approved_by END AS approved_by,
           g.input_case_facts_json, g.input_case_facts_text, g.input_case_fact_count,
           g.ground_truth_offense_level, g.source_run_id
    FROM gated g LEFT JOIN decisions d USING (docket_id, review_version)
)
SELECT docket_id, review_version, source_run_id, approved, review_decision, approved_by, reviewed_at_utc,
       ground_truth_offense_level FROM decided
