-- Oracle for flatten messages.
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
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY trace_id ORDER BY start_time_unix_nano, span_id)::INTEGER AS turn_no,
           count(*) OVER (PARTITION BY trace_id) AS n_turns
    FROM turn_text
)
SELECT trace_id, span_id, turn_no,
       coalesce(as_string, CASE WHEN parts IS NOT NULL THEN array_to_string(parts, chr(10)) END) AS text,
       list_transform(calls, lambda c: json_extract_string(c, '$.name')) AS tool_names,
       turn_no = n_turns AS is_answer
FROM numbered
