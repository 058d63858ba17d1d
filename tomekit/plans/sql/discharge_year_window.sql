-- Real discharge year range per stay from shifted dates, and the 2017-2019 window flag.
WITH adm AS (
    SELECT DISTINCT subject_id, hadm_id,
           try_strptime(replace(dischtime, 'T', ' '), '%Y-%m-%d %H:%M:%S') AS dischtime
    FROM admissions
    WHERE regexp_full_match(dischtime, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
), j AS (
    SELECT a.hadm_id, a.subject_id, a.dischtime,
           (year(a.dischtime) - p.anchor_year)::INTEGER AS year_offset,
           TRY_CAST(NULLIF(regexp_extract(p.anchor_year_group, '([0-9]{4})', 1), '') AS INTEGER) AS y1,
           TRY_CAST(NULLIF(regexp_extract(p.anchor_year_group, '.*([0-9]{4})', 1), '') AS INTEGER) AS y2
    FROM adm a JOIN patients p USING (subject_id)
    WHERE a.dischtime IS NOT NULL
)
SELECT hadm_id, subject_id, dischtime, year_offset,
       (y1 + year_offset)::INTEGER AS real_discharge_year_min,
       (y2 + year_offset)::INTEGER AS real_discharge_year_max,
       (y1 + year_offset >= 2017) AND (y2 + year_offset <= 2019) AS in_window
FROM j
