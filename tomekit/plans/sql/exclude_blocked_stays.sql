-- ICD-10 rows of stays carrying no code touched by the 2018-2020 change lists.
WITH lines AS (
    SELECT unnest(parts) AS line
    FROM (SELECT string_split_regex(content, '\r\n|\r|\n') AS parts
          FROM manual_files WHERE starts_with(path, 'icd/addenda/') AND edition IN (2018, 2019, 2020))
), toks AS (
    SELECT regexp_extract(regexp_replace(line, '^[\s\x0B\pZ\x{85}]+|[\s\x0B\pZ\x{85}]+$', '', 'g'),
                          '^(?:Add|Delete|Revise from|Revise to):[\s\x0B\pZ\x{85}]*([^\s\x0B\pZ\x{85}]+)', 1) AS tok
    FROM lines
), blocked AS (
    SELECT DISTINCT upper(replace(tok, '.', '')) AS code FROM toks WHERE tok <> ''
), rows AS (
    SELECT subject_id, hadm_id, seq_num, icd_code, upper(replace(icd_code, '.', '')) AS icd_code_norm
    FROM diagnoses WHERE icd_version = 10 AND hadm_id IS NOT NULL
), touched AS (
    SELECT DISTINCT hadm_id FROM rows WHERE icd_code_norm IN (SELECT code FROM blocked)
)
SELECT subject_id, hadm_id, seq_num, icd_code, icd_code_norm
FROM rows WHERE hadm_id NOT IN (SELECT hadm_id FROM touched)
