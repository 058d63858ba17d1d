-- Oracle for pick manual editions.
WITH cand AS (
    SELECT path, TRY_CAST(regexp_extract(path, '^usc/([0-9]+)/.+', 1) AS INTEGER) AS year,
           regexp_extract(path, '[^/]+$', 0) AS name
    FROM manual_files WHERE regexp_matches(path, '^usc/[0-9]+/.+')
), ranked AS (
    SELECT *, CASE WHEN regexp_full_match(name, 'title18\.html') THEN 1
                   WHEN regexp_full_match(name, '.*usc18.*\.htm.*') THEN 2
                   WHEN regexp_full_match(name, 'PRELIMusc18\.htm') THEN 3
                   WHEN regexp_full_match(name, '.*\.html') THEN 4
                   WHEN regexp_full_match(name, '.*\.htm') THEN 5 END AS pattern_rank
    FROM cand
)
SELECT year, arg_min(path, (pattern_rank, path)) AS chosen_path, min(pattern_rank)::INTEGER AS pattern_rank
FROM ranked WHERE pattern_rank IS NOT NULL GROUP BY year
