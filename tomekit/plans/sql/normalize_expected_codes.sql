-- Oracle for normalize expected codes.
WITH d AS (SELECT DISTINCT * FROM model_outputs WHERE starts_with(method, 'icd_'))
SELECT run_id, variant, case_id, created_at, CASE WHEN expected IS NULL OR regexp_replace(expected, '^[\s\x0B\pZ\x{85}]+|[\s\x0B\pZ\x{85}]+$', '', 'g') = '' THEN []::VARCHAR[] ELSE list_filter(list_transform(
    CASE WHEN json_valid(expected) AND json_type(CASE WHEN json_valid(expected) THEN expected END) = 'ARRAY'
              THEN json_extract_string(expected, '$[*]')
         WHEN regexp_matches(expected, '[,\n\r;|]')
              THEN string_split(regexp_replace(replace(expected, chr(13), chr(10)), '[;|\n]', ',', 'g'), ',')
         ELSE [expected] END, lambda c: regexp_replace(upper(regexp_replace(c, '^[\s\x0B\pZ\x{85}]+|[\s\x0B\pZ\x{85}]+$', '', 'g')), '[^A-Z0-9]', '', 'g')), lambda c: c <> '') END AS expected_codes FROM d
