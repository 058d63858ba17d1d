-- Oracle for label diff.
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
), icd AS (
    SELECT *, list_filter(coalesce(predicted_codes, []::VARCHAR[]), lambda c, i: list_position(coalesce(predicted_codes, []::VARCHAR[]), c) = i) AS pset,
           list_filter(CASE WHEN expected IS NULL OR regexp_replace(expected, '^[\s\x0B\pZ\x{85}]+|[\s\x0B\pZ\x{85}]+$', '', 'g') = '' THEN []::VARCHAR[] ELSE list_filter(list_transform(
    CASE WHEN json_valid(expected) AND json_type(CASE WHEN json_valid(expected) THEN expected END) = 'ARRAY'
              THEN json_extract_string(expected, '$[*]')
         WHEN regexp_matches(expected, '[,\n\r;|]')
              THEN string_split(regexp_replace(replace(expected, chr(13), chr(10)), '[;|\n]', ',', 'g'), ',')
         ELSE [expected] END, lambda c: regexp_replace(upper(regexp_replace(c, '^[\s\x0B\pZ\x{85}]+|[\s\x0B\pZ\x{85}]+$', '', 'g')), '[^A-Z0-9]', '', 'g')), lambda c: c <> '') END, lambda c, i: list_position(CASE WHEN expected IS NULL OR regexp_replace(expected, '^[\s\x0B\pZ\x{85}]+|[\s\x0B\pZ\x{85}]+$', '', 'g') = '' THEN []::VARCHAR[] ELSE list_filter(list_transform(
    CASE WHEN json_valid(expected) AND json_type(CASE WHEN json_valid(expected) THEN expected END) = 'ARRAY'
              THEN json_extract_string(expected, '$[*]')
         WHEN regexp_matches(expected, '[,\n\r;|]')
              THEN string_split(regexp_replace(replace(expected, chr(13), chr(10)), '[;|\n]', ',', 'g'), ',')
         ELSE [expected] END, lambda c: regexp_replace(upper(regexp_replace(c, '^[\s\x0B\pZ\x{85}]+|[\s\x0B\pZ\x{85}]+$', '', 'g')), '[^A-Z0-9]', '', 'g')), lambda c: c <> '') END, c) = i) AS eset
    FROM parsed WHERE starts_with(method, 'icd_')
), s0 AS (
    SELECT *, len(pset) AS np, len(eset) AS ne, len(list_intersect(pset, eset)) AS tp FROM icd
), s1 AS (
    SELECT *, CASE WHEN np > 0 THEN tp / np ELSE 0.0 END AS p, CASE WHEN ne > 0 THEN tp / ne ELSE 0.0 END AS r FROM s0
), scores AS (
    SELECT run_id, method, variant, case_id, created_at, status, runtime_ms, pset, eset,
           np::INTEGER AS predicted_count, ne::INTEGER AS expected_count, tp::INTEGER AS tp,
           round(p, 6) AS precision, round(r, 6) AS recall,
           round(CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0.0 END, 6) AS f1,
           CASE WHEN np = ne AND tp = ne THEN 1.0 ELSE 0.0 END AS exact_match,
           CASE WHEN eset[1] IS NOT NULL AND eset[1] = pset[1] THEN 1.0 ELSE 0.0 END AS primary_accuracy
    FROM s1
), codes AS (
    SELECT run_id, variant, case_id, created_at, pset, eset, unnest(list_distinct(list_concat(pset, eset))) AS code FROM scores
)
SELECT run_id, variant, case_id, created_at, code,
       CASE WHEN list_contains(pset, code) AND list_contains(eset, code) THEN 'correct'
            WHEN list_contains(eset, code) THEN 'missed' ELSE 'unexpected' END AS membership
FROM codes
