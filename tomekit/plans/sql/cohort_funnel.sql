-- Stays surviving each cohort filter, note coverage and blocked-code count.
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
    SELECT hadm_id, upper(replace(icd_code, '.', '')) AS code
    FROM diagnoses WHERE icd_version = 10 AND hadm_id IS NOT NULL
), coded AS (
    SELECT DISTINCT hadm_id FROM rows
    WHERE hadm_id NOT IN (SELECT DISTINCT hadm_id FROM rows WHERE code IN (SELECT code FROM blocked))
), adm AS (
    SELECT DISTINCT subject_id, hadm_id,
           try_strptime(replace(dischtime, 'T', ' '), '%Y-%m-%d %H:%M:%S') AS dischtime
    FROM admissions
    WHERE regexp_full_match(dischtime, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
), win AS (
    SELECT DISTINCT a.hadm_id
    FROM adm a JOIN patients p USING (subject_id)
    WHERE a.dischtime IS NOT NULL
      AND TRY_CAST(NULLIF(regexp_extract(p.anchor_year_group, '([0-9]{4})', 1), '') AS INTEGER)
            + (year(a.dischtime) - p.anchor_year) >= 2017
      AND TRY_CAST(NULLIF(regexp_extract(p.anchor_year_group, '.*([0-9]{4})', 1), '') AS INTEGER)
            + (year(a.dischtime) - p.anchor_year) <= 2019
), noted AS (
    SELECT DISTINCT hadm_id FROM discharge_notes WHERE hadm_id IS NOT NULL
), cohort AS (
    SELECT hadm_id, hadm_id IN (SELECT hadm_id FROM noted) AS has_note
    FROM win WHERE hadm_id IN (SELECT hadm_id FROM coded)
)
SELECT (SELECT count(*) FROM win) AS window_admissions,
       (SELECT count(*) FROM coded) AS coded_admissions,
       (SELECT count(*) FROM cohort) AS cohort_admissions,
       (SELECT count(*) FROM cohort WHERE has_note) AS with_discharge_note,
       (SELECT count(*) FROM cohort WHERE NOT has_note) AS without_discharge_note,
       (SELECT count(*) FROM cohort WHERE has_note) AS final_rows,
       (SELECT count(*) FROM cohort WHERE has_note) AS unique_hadm_ids,
       (SELECT count(*) FROM blocked) AS blocked_codes
