-- The 2017-2019 labelled cohort: one note and the ordered ICD-10 codes per stay.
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
    SELECT hadm_id, seq_num, upper(replace(icd_code, '.', '')) AS code
    FROM diagnoses WHERE icd_version = 10 AND hadm_id IS NOT NULL
), kept AS (
    SELECT * FROM rows
    WHERE hadm_id NOT IN (SELECT DISTINCT hadm_id FROM rows WHERE code IN (SELECT code FROM blocked))
), labels AS (
    SELECT hadm_id, array_agg(code ORDER BY seq_num, code NULLS FIRST) AS codes FROM kept GROUP BY hadm_id
), adm AS (
    SELECT DISTINCT subject_id, hadm_id,
           try_strptime(replace(dischtime, 'T', ' '), '%Y-%m-%d %H:%M:%S') AS dischtime
    FROM admissions
    WHERE regexp_full_match(dischtime, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
), win AS (
    SELECT a.hadm_id, a.subject_id, a.dischtime,
           TRY_CAST(NULLIF(regexp_extract(p.anchor_year_group, '([0-9]{4})', 1), '') AS INTEGER)
             + (year(a.dischtime) - p.anchor_year) AS ymin,
           TRY_CAST(NULLIF(regexp_extract(p.anchor_year_group, '.*([0-9]{4})', 1), '') AS INTEGER)
             + (year(a.dischtime) - p.anchor_year) AS ymax
    FROM adm a JOIN patients p USING (subject_id)
    WHERE a.dischtime IS NOT NULL
), notes AS (
    SELECT hadm_id, arg_min(note_id, note_id) AS note_id, arg_min(text, note_id) AS input_text
    FROM discharge_notes WHERE hadm_id IS NOT NULL GROUP BY hadm_id
)
SELECT w.hadm_id, w.subject_id, n.note_id, n.input_text, l.codes AS output_icd_codes, w.dischtime,
       w.ymin::INTEGER AS real_discharge_year_min, w.ymax::INTEGER AS real_discharge_year_max
FROM win w JOIN labels l USING (hadm_id) JOIN notes n USING (hadm_id)
WHERE w.ymin >= 2017 AND w.ymax <= 2019
