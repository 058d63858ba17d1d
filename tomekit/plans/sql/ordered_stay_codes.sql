-- Each stay's ICD-10 codes in (sequence, code) order, nulls first, duplicates kept.
WITH rows AS (
    SELECT hadm_id, seq_num, upper(replace(icd_code, '.', '')) AS code
    FROM diagnoses WHERE icd_version = 10 AND hadm_id IS NOT NULL
), agg AS (
    SELECT hadm_id, array_agg(code ORDER BY seq_num, code NULLS FIRST) AS codes
    FROM rows GROUP BY hadm_id
)
SELECT hadm_id, codes, len(codes)::INTEGER AS n_codes, codes[1] AS primary_code FROM agg
