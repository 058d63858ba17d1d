-- Oracle for tool usage.
WITH sp AS (
    SELECT *, (end_time_unix_nano - start_time_unix_nano) / 1e9 AS duration_s,
           CASE WHEN json_valid(attributes) THEN attributes END AS attrs
    FROM (SELECT DISTINCT ON (trace_id, span_id) * FROM trace_spans)
), spans AS (
    SELECT *, TRY_CAST(json_extract_string(attrs, '$.usage.input_tokens') AS BIGINT) AS input_tokens,
              TRY_CAST(json_extract_string(attrs, '$.usage.output_tokens') AS BIGINT) AS output_tokens
    FROM sp
), turns AS (
    SELECT *, json_type(attrs, '$.outputs.content') AS ctype,
           CASE WHEN json_type(attrs, '$.outputs.tool_calls') = 'ARRAY'
                THEN json_extract(attrs, '$.outputs.tool_calls[*]') ELSE []::JSON[] END AS calls
    FROM spans WHERE span_type = 'CHAT_MODEL'
), turn_text AS (
    SELECT *, CASE WHEN ctype = 'VARCHAR' THEN json_extract_string(attrs, '$.outputs.content') END AS as_string,
           CASE WHEN ctype = 'ARRAY' THEN list_filter(list_transform(json_extract(attrs, '$.outputs.content[*]'),
                lambda p: json_extract_string(p, '$.text')), lambda t: t IS NOT NULL) END AS parts
    FROM turns
)
SELECT trace_id, count(*)::INTEGER AS turns, sum(len(calls))::INTEGER AS tool_calls,
       max(len(calls))::INTEGER AS max_calls_per_turn,
       list_sort(list_distinct(flatten(list(list_filter(list_transform(calls, lambda c: json_extract_string(c, '$.name')),
                                                         lambda n: n IS NOT NULL))))) AS tools,
       coalesce(sum(coalesce(list_sum(list_transform(calls, lambda c: coalesce(length(json_extract_string(c, '$.name')), 0)
                                                   + coalesce(length(json_extract_string(c, '$.args')), 0))), 0)), 0)::BIGINT AS args_chars,
       sum(coalesce(length(as_string), list_sum(list_transform(parts, lambda t: length(t))), 0))::BIGINT AS content_chars
FROM turn_text GROUP BY trace_id
