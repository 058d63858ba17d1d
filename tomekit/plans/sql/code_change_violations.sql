-- Mismatched and unclosed revise blocks of the change lists.
WITH lines AS (
    SELECT path, edition, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT path, edition, string_split_regex(content, '\r\n|\r|\n') AS parts
          FROM manual_files WHERE starts_with(path, 'icd/addenda/'))
), trimmed AS (
    SELECT path, line_no, regexp_replace(line, '^[\s\x0B\pZ\x{85}]+|[\s\x0B\pZ\x{85}]+$', '', 'g') AS t
    FROM lines
), revise AS (
    SELECT path, line_no,
           regexp_extract(t, '^(Revise from|Revise to):', 1) AS label,
           upper(replace(regexp_extract(t, '^(?:Revise from|Revise to):[\s\x0B\pZ\x{85}]*([^\s\x0B\pZ\x{85}]+)', 1), '.', '')) AS code,
           regexp_extract(t, '^(?:Revise from|Revise to):[\s\x0B\pZ\x{85}]*([^\s\x0B\pZ\x{85}]+)', 1) AS tok
    FROM trimmed
    WHERE regexp_matches(t, '^(Revise from|Revise to):')
), seq AS (
    SELECT path, line_no, label, code,
           lag(label) OVER w AS prev_label, lag(code) OVER w AS prev_code, lead(label) OVER w AS next_label
    FROM revise WHERE tok <> ''
    WINDOW w AS (PARTITION BY path ORDER BY line_no)
)
SELECT path, line_no::INTEGER AS line_no, 'mismatched_revise' AS kind, prev_code AS from_code, code AS to_code
FROM seq WHERE label = 'Revise to' AND prev_label = 'Revise from' AND prev_code <> code
UNION ALL
SELECT path, line_no::INTEGER, 'unclosed_revise', code, NULL::VARCHAR
FROM seq WHERE label = 'Revise from' AND next_label IS NULL
