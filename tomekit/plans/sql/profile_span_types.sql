-- Oracle for profile span types.
WITH sp AS (
    SELECT *, (end_time_unix_nano - start_time_unix_nano) / 1e9 AS duration_s,
           CASE WHEN json_valid(attributes) THEN attributes END AS attrs
    FROM (SELECT DISTINCT ON (trace_id, span_id) * FROM trace_spans)
), spans AS (
    SELECT *, TRY_CAST(json_extract_string(attrs, '$.usage.input_tokens') AS BIGINT) AS input_tokens,
              TRY_CAST(json_extract_string(attrs, '$.usage.output_tokens') AS BIGINT) AS output_tokens
    FROM sp
)
SELECT span_type, count(*) AS n_spans, sum(duration_s) AS total_s, avg(duration_s) AS mean_s, max(duration_s) AS max_s,
       coalesce(sum(input_tokens), 0)::BIGINT AS input_tokens, coalesce(sum(output_tokens), 0)::BIGINT AS output_tokens,
       sum(duration_s) / (SELECT sum(duration_s) FROM spans WHERE parent_span_id IS NULL) AS share
FROM spans GROUP BY span_type
