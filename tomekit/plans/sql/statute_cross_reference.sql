-- Oracle for statute cross reference.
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
), manual AS (
    SELECT * FROM lines WHERE regexp_full_match(path, 'guidelines/[0-9]+/[^/]*\.json')
), pg AS (
    SELECT path, page_no, bool_or(contains(line, 'APPENDIX A')) AS has_app,
           bool_or(contains(line, 'INDEX TO GUIDELINES MANUAL')) AS has_idx
    FROM manual GROUP BY path, page_no
), start AS (
    SELECT path, min(page_no) AS start_page FROM pg WHERE has_app GROUP BY path
), body AS (
    SELECT m.*, regexp_replace(m.line, '^[\s\x0B\pZ\x{85}]+|[\s\x0B\pZ\x{85}]+$', '', 'g') AS t FROM manual m JOIN start s USING (path) WHERE m.page_no >= s.start_page
), seg AS (
    SELECT path, edition, page_no, line_no, t,
           regexp_full_match(t, '[0-9]+\s+U\.S\.C\.\s+§{1,2}\s+.+') AS statute,
           sum((regexp_full_match(t, '[0-9]+\s+U\.S\.C\.\s+§{1,2}\s+.+')
                OR contains(t, 'APPENDIX A') OR contains(t, 'INDEX TO GUIDELINES MANUAL'))::INTEGER)
               OVER (PARTITION BY path, page_no ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg,
           regexp_extract_all(t, '\b[0-9][A-Z][0-9]+\.[0-9]+\b') AS refs
    FROM body WHERE t <> ''
), heads AS (
    SELECT path, edition, page_no, seg, t AS statute_citation FROM seg WHERE statute
), firsts AS (
    SELECT path, page_no, seg, arg_min(refs, line_no) AS refs FROM seg
    WHERE NOT statute AND len(refs) > 0 GROUP BY path, page_no, seg
), entries AS (
    SELECT h.path, h.edition, h.page_no, h.statute_citation,
           list_filter(f.refs, lambda r, i: list_position(f.refs, r) = i) AS guideline_sections
    FROM heads h JOIN firsts f USING (path, page_no, seg)
), first_entry AS (
    SELECT path, min(page_no) AS first_page FROM entries GROUP BY path
), ends AS (
    SELECT p.path, min(p.page_no) AS end_page FROM pg p JOIN first_entry f USING (path)
    WHERE p.has_idx AND p.page_no > f.first_page GROUP BY p.path
)
SELECT DISTINCT e.path, e.edition, e.statute_citation, e.guideline_sections
FROM entries e LEFT JOIN ends x USING (path)
WHERE x.end_page IS NULL OR e.page_no < x.end_page
