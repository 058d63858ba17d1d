-- Oracle for artifact records.
WITH a AS (
    SELECT *, CASE WHEN json_valid(artifact_json) THEN json_type(artifact_json) = 'OBJECT' ELSE false END AS json_ok
    FROM (SELECT DISTINCT * FROM review_artifacts)
), v AS (
    SELECT *, CASE WHEN json_ok THEN artifact_json END AS jj FROM a
), p AS (
    SELECT *,
      CASE WHEN json_ok THEN json_extract_string(jj, '$.docket_support_status') END AS status,
      CASE WHEN json_ok THEN TRY_CAST(json_extract_string(jj, '$.final_total_offense_level') AS INTEGER) END AS total,
      CASE WHEN json_ok THEN (CASE WHEN json_type(jj, '$.selected_documents') = 'ARRAY'
           THEN json_array_length(jj, '$.selected_documents') ELSE 0 END)::INTEGER END AS n_documents,
      CASE WHEN json_ok THEN (CASE WHEN json_type(jj, '$.offense_level_steps') = 'ARRAY'
           THEN json_array_length(jj, '$.offense_level_steps') ELSE 0 END)::INTEGER END AS n_steps,
      CASE WHEN json_ok THEN (CASE WHEN json_type(jj, '$.case_facts') = 'ARRAY'
           THEN json_array_length(jj, '$.case_facts') ELSE 0 END)::INTEGER END AS n_facts
    FROM v
)
SELECT docket_id, review_version, source_run_id, json_ok, status, total, n_documents, n_steps, n_facts,
       json_ok AND docket_support_status IS NOT DISTINCT FROM status
               AND final_total_offense_level IS NOT DISTINCT FROM total
               AND selected_document_count IS NOT DISTINCT FROM n_documents
               AND offense_level_step_count IS NOT DISTINCT FROM n_steps
               AND case_facts_count IS NOT DISTINCT FROM n_facts AS consistent
FROM p
