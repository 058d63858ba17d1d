-- Oracle for parse model outputs.
WITH d AS (
    SELECT DISTINCT * FROM model_outputs
), f AS (
    SELECT *, CASE WHEN starts_with(t0, '```')
                   THEN regexp_replace(regexp_replace(regexp_replace(t0, '^```(json)?', ''), '```$', ''), '^[\s\x0B\pZ\x{85}]+|[\s\x0B\pZ\x{85}]+$', '', 'g')
                   ELSE t0 END AS t1
    FROM (SELECT *, regexp_replace(raw_output, '^[\s\x0B\pZ\x{85}]+|[\s\x0B\pZ\x{85}]+$', '', 'g') AS t0 FROM d)
), o AS (
    SELECT *, CASE WHEN json_valid(t1) THEN json_type(t1) = 'OBJECT' ELSE false END AS whole_ok,
           CASE WHEN strpos(t1, '{') > 0 AND strpos(t1, '}') > 0
                     AND length(t1) - strpos(reverse(t1), '}') + 1 >= strpos(t1, '{')
                THEN substr(t1, strpos(t1, '{'), length(t1) - strpos(reverse(t1), '}') + 2 - strpos(t1, '{')) END AS span
    FROM f
), p AS (
    SELECT *, CASE WHEN whole_ok THEN t1
                   WHEN span IS NOT NULL AND json_valid(span) THEN CASE WHEN json_type(span) = 'OBJECT' THEN span END
              END AS obj
    FROM o
), parsed AS (
    SELECT run_id, method, variant, case_id, created_at, status, expected, runtime_ms,
           CASE WHEN status = 'error' THEN 'failed_run' WHEN obj IS NOT NULL THEN 'ok' ELSE 'error' END AS parse_status,
           CASE WHEN status <> 'error' AND obj IS NOT NULL AND starts_with(method, 'icd_') THEN
                list_filter(list_transform(
                    CASE WHEN json_type(obj, '$.predicted_icd_codes') = 'ARRAY'
                         THEN json_extract_string(obj, '$.predicted_icd_codes[*]') ELSE []::VARCHAR[] END,
                    lambda c: regexp_replace(upper(regexp_replace(c, '^[\s\x0B\pZ\x{85}]+|[\s\x0B\pZ\x{85}]+$', '', 'g')), '[^A-Z0-9]', '', 'g')), lambda c: c <> '') END AS predicted_codes,
           CASE WHEN status <> 'error' AND obj IS NOT NULL AND starts_with(method, 'legal_') THEN
                CASE WHEN json_type(obj, '$.offense_level') IN ('BIGINT', 'UBIGINT')
                          THEN TRY_CAST(json_extract_string(obj, '$.offense_level') AS INTEGER)
                     WHEN json_type(obj, '$.offense_level') = 'VARCHAR'
                          AND regexp_full_match(regexp_replace(json_extract_string(obj, '$.offense_level'), '^[\s\x0B\pZ\x{85}]+|[\s\x0B\pZ\x{85}]+$', '', 'g'), '[-+]?[0-9]+')
                          THEN TRY_CAST(ltrim(regexp_replace(json_extract_string(obj, '$.offense_level'), '^[\s\x0B\pZ\x{85}]+|[\s\x0B\pZ\x{85}]+$', '', 'g'), '+') AS INTEGER) END
           END AS offense_level,
           CASE WHEN status <> 'error' AND obj IS NOT NULL AND starts_with(method, 'legal_') THEN
                list_filter(list_transform(
                    CASE WHEN json_type(obj, '$.justifications') = 'ARRAY'
                         THEN json_extract_string(obj, '$.justifications[*]') ELSE []::VARCHAR[] END,
                    lambda j: regexp_replace(j, '^[\s\x0B\pZ\x{85}]+|[\s\x0B\pZ\x{85}]+$', '', 'g')), lambda j: j <> '') END AS justifications
    FROM p
)
SELECT run_id, method, variant, case_id, created_at, parse_status, predicted_codes, offense_level, justifications FROM parsed
