-- Oracle for slowest spans.
WITH sp AS (
    SELECT *, (end_time_unix_nano - start_time_unix_nano) / 1e9 AS duration_s,
           CASE WHEN json_valid(attributes) THEN attributes END AS attrs
    FROM (SELECT DISTINCT ON (trace_id, span_id) * FROM trace_spans)
), spans AS (
    SELECT *, TRY_CAST(json_extract_string(attrs, '$.usage.input_tokens') AS BIGINT) AS input_tokens,
              TRY_CAST(json_extract_string(attrs, '$.usage.output_tokens') AS BIGINT) AS output_tokens
    FROM sp
)
SELECT row_number() OVER (ORDER BY duration_s DESC, trace_id, span_id)::INTEGER AS rank,
       trace_id, span_id, name, span_type, duration_s
FROM spans WHERE parent_span_id IS NOT NULL AND duration_s IS NOT NULL
ORDER BY rank LIMIT 20
