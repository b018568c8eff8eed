-- The last non-NULL announced catalogue revision, in (cycle_no, start_offset) order.
SELECT (SELECT rev FROM (
            SELECT TRY_CAST(json_extract_string(body, '$.globalCatalog.schemaRevision') AS BIGINT) AS rev,
                   cycle_no, start_offset
            FROM registry_pages)
        WHERE rev IS NOT NULL ORDER BY cycle_no DESC, start_offset DESC LIMIT 1) AS schema_revision
