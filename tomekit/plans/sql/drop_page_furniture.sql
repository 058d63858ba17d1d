-- Oracle for drop page furniture.
WITH files AS (
    SELECT path, edition, content FROM manual_files
    WHERE media_type = 'application/json' AND json_valid(content)
), arrays AS (
    SELECT path, edition, json_extract(content, '$.pages[*]') AS pages FROM files
    WHERE json_type(content, '$.pages') = 'ARRAY'
), pages AS (
    SELECT path, edition, unnest(pages) AS page, generate_subscripts(pages, 1) AS page_no FROM arrays
), texts AS (
    SELECT path, edition, page_no,
           string_split_regex(CASE WHEN json_type(page) = 'OBJECT' THEN coalesce(json_extract_string(page, '$.text'), '')
                                   WHEN json_type(page) = 'VARCHAR' THEN json_extract_string(page, '$')
                                   ELSE '' END, '\r\n|\r|\n') AS parts
    FROM pages
), exploded AS (
    SELECT path, edition, page_no, unnest(parts) AS line, generate_subscripts(parts, 1) AS idx FROM texts
), lines AS (
    SELECT path, edition, page_no::INTEGER AS page_no,
           row_number() OVER (PARTITION BY path ORDER BY page_no, idx)::INTEGER AS line_no, line
    FROM exploded
), marked AS (
    SELECT *, regexp_replace(regexp_replace(translate(line, '‘’“”', '''''""'), '[ \t]+', ' ', 'g'), '^[\s\x0B\pZ\x{85}]+|[\s\x0B\pZ\x{85}]+$', '', 'g') AS n, regexp_replace(line, '^[\s\x0B\pZ\x{85}]+|[\s\x0B\pZ\x{85}]+$', '', 'g') AS t FROM lines
)
SELECT path, edition, page_no, line_no, line FROM marked
WHERE NOT CASE
    WHEN path = 'icd/2019/guidelines.json' THEN
         n = '' OR n = 'FY ' || edition::VARCHAR
         OR n IN ('ICD-10-CM Official Guidelines for Coding and Reporting', 'ICD-10-CM Official Guidelines for Coding and Reporting.')
         OR regexp_full_match(n, 'Page [0-9]+ of [0-9]+')
    WHEN regexp_full_match(path, 'guidelines/[0-9]+/[^/]*\.json') THEN
         t = '' OR t IN ('=', 'Il', 'ǁ', '|', '*', '**') OR regexp_full_match(t, '[0-9]+')
         OR t = 'Guidelines Manual (November 1, ' || edition::VARCHAR || ')'
    ELSE false END
