-- Oracle for context growth.
WITH sp AS (
    SELECT *, (end_time_unix_nano - start_time_unix_nano) / 1e9 AS duration_s,
           CASE WHEN json_valid(attributes) THEN attributes END AS attrs
    FROM (SELECT DISTINCT ON (trace_id, span_id) * FROM trace_spans)
), spans AS (
    SELECT *, TRY_CAST(json_extract_string(attrs, '$.usage.input_tokens') AS BIGINT) AS input_tokens,
              TRY_CAST(json_extract_string(attrs, '$.usage.output_tokens') AS BIGINT) AS output_tokens
    FROM sp
), calls AS (
    SELECT *, row_number() OVER (PARTITION BY trace_id ORDER BY start_time_unix_nano, span_id) AS fwd,
              row_number() OVER (PARTITION BY trace_id ORDER BY start_time_unix_nano DESC, span_id DESC) AS bwd
    FROM spans WHERE span_type = 'CHAT_MODEL'
), growth AS (
    SELECT trace_id, count(*)::INTEGER AS model_calls,
           avg(duration_s) FILTER (WHERE fwd <= 5) AS first_mean_s, avg(duration_s) FILTER (WHERE bwd <= 5) AS last_mean_s,
           avg(input_tokens) FILTER (WHERE fwd <= 5) AS first_mean_tokens,
           avg(input_tokens) FILTER (WHERE bwd <= 5) AS last_mean_tokens
    FROM calls GROUP BY trace_id
), shares AS (
    SELECT trace_id, sum(duration_s) FILTER (WHERE span_type = 'CHAT_MODEL') AS model_s,
           sum(duration_s) FILTER (WHERE span_type = 'TOOL') AS tool_s,
           arg_min(duration_s, span_id) FILTER (WHERE parent_span_id IS NULL) AS root_s
    FROM spans GROUP BY trace_id
)
SELECT g.trace_id, g.model_calls, g.first_mean_s, g.last_mean_s, g.first_mean_tokens, g.last_mean_tokens,
       CASE WHEN s.root_s IS NOT NULL AND s.root_s <> 0 THEN coalesce(s.model_s, 0) / s.root_s END AS model_share,
       CASE WHEN s.root_s IS NOT NULL AND s.root_s <> 0 THEN coalesce(s.tool_s, 0) / s.root_s END AS tool_share
FROM growth g JOIN shares s USING (trace_id)
