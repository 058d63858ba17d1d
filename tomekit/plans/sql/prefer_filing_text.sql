-- One usable text per filing: the page export, else the full text, else none.
WITH f AS (
    SELECT DISTINCT ON (source_pdf_path) source_pdf_path, docket_id, full_text, pages FROM filing_exports
), c AS (
    SELECT source_pdf_path, docket_id, full_text,
           coalesce(list_bool_or(list_transform(pages, lambda p:
               coalesce(regexp_replace(p.text, '^[\s\x0B\pZ\x{85}]+|[\s\x0B\pZ\x{85}]+$', '', 'g'), '') <> '')), false) AS has_text,
           array_to_string(list_transform(list_sort(pages), lambda p: coalesce(p.text, '')), chr(10) || chr(10)) AS joined,
           full_text IS NOT NULL
             AND regexp_replace(full_text, '^[\s\x0B\pZ\x{85}]+|[\s\x0B\pZ\x{85}]+$', '', 'g') <> '' AS full_ok
    FROM f
)
SELECT source_pdf_path, docket_id,
       CASE WHEN has_text THEN 'pages' WHEN full_ok THEN 'full_text' ELSE 'none' END AS source,
       CASE WHEN has_text THEN joined WHEN full_ok THEN full_text END AS text
FROM c
