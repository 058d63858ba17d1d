-- White-space normalized discharge summaries, one per note id.
WITH notes AS (SELECT DISTINCT ON (note_id) note_id, text FROM discharge_notes),
cleaned AS (
    SELECT note_id,
           regexp_replace(
             regexp_replace(
               regexp_replace(regexp_replace(text, '\r\n?', chr(10), 'g'), '[ \t]+', ' ', 'g'),
               '\n{3,}', chr(10) || chr(10), 'g'),
             '^[\s\x0B\pZ\x{85}]+|[\s\x0B\pZ\x{85}]+$', '', 'g') AS clean_text
    FROM notes
)
SELECT note_id, clean_text, length(clean_text)::INTEGER AS n_chars FROM cleaned
