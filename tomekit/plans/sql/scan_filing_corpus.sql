-- Filing corpus inventory per docket directory.
WITH f AS (
    SELECT DISTINCT ON (source_pdf_path) *,
           TRY_CAST(regexp_extract(source_pdf_path, '^/corpus/dockets/([0-9]+)/', 1) AS BIGINT) AS docket_key
    FROM filing_exports
)
SELECT docket_key, count(*)::INTEGER AS files,
       (count(*) FILTER (WHERE page_count IS NULL))::INTEGER AS failed_files,
       coalesce(sum(page_count), 0)::BIGINT AS pages,
       coalesce(sum(content_length), 0)::BIGINT AS chars,
       count(DISTINCT docket_id)::INTEGER AS docket_id_variants
FROM f WHERE docket_key IS NOT NULL
GROUP BY docket_key
