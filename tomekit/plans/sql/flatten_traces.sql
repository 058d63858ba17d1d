-- Oracle for flatten traces.
WITH sp AS (
    SELECT *, (end_time_unix_nano - start_time_unix_nano) / 1e9 AS duration_s,
           CASE WHEN json_valid(attributes) THEN attributes END AS attrs
    FROM (SELECT DISTINCT ON (trace_id, span_id) * FROM trace_spans)
), spans AS (
    SELECT *, TRY_CAST(json_extract_string(attrs, '$.usage.input_tokens') AS BIGINT) AS input_tokens,
              TRY_CAST(json_extract_string(attrs, '$.usage.output_tokens') AS BIGINT) AS output_tokens
    FROM sp
), summary AS (
    SELECT trace_id, arg_min(name, span_id) FILTER (WHERE parent_span_id IS NULL) AS root_name,
           count(*)::INTEGER AS trace_spans_count, min(start_time_unix_nano) AS trace_start_ns
    FROM spans GROUP BY trace_id
)
SELECT s.trace_id, s.span_id,
       row_number() OVER (PARTITION BY s.trace_id ORDER BY s.start_time_unix_nano, s.span_id)::INTEGER AS start_order,
       s.name, s.span_type, p.name AS parent_name, s.duration_s, length(s.attributes)::INTEGER AS payload_chars,
       s.input_tokens, s.output_tokens, m.root_name, m.trace_spans_count, m.trace_start_ns
FROM spans s
LEFT JOIN spans p ON p.trace_id = s.trace_id AND p.span_id = s.parent_span_id
JOIN summary m ON m.trace_id = s.trace_id
