-- Per registry cycle: registry rows with both ids, pairs and distinct pages landed, their entries,
-- pruned (410) pages, and whether nothing was applied or moved.
WITH cycles AS (SELECT DISTINCT cycle_no FROM registry_pages),
reg AS (
    SELECT cycle_no, count(*) AS registry_rows FROM (
        SELECT cycle_no, unnest(json_extract(body, '$.entries[*]')) AS e FROM registry_pages)
    WHERE regexp_full_match(e->>'customerId', '[0-9]+') AND regexp_full_match(e->>'tenantId', '[0-9]+')
      AND TRY_CAST(e->>'customerId' AS BIGINT) IS NOT NULL AND TRY_CAST(e->>'tenantId' AS BIGINT) IS NOT NULL
    GROUP BY 1
),
pages AS (SELECT DISTINCT ON (fetch_id) * FROM feed_pages),
per AS (
    SELECT cycle_no, count(DISTINCT (customer_id, tenant_id)) AS pairs, count(*) AS pages,
           sum(CASE WHEN status = 200 THEN coalesce(json_array_length(body, '$.entries'), 0) ELSE 0 END) AS entries,
           count(*) FILTER (WHERE status = 410) AS gone,
           bool_or(status = 410 OR (status = 200 AND coalesce(TRY_CAST(json_extract_string(body, '$.nextOffset') AS BIGINT), start_offset) > start_offset)) AS moved
    FROM pages GROUP BY 1
)
SELECT c.cycle_no, coalesce(registry_rows, 0) AS registry_rows, coalesce(pairs, 0) AS pairs,
       coalesce(pages, 0) AS pages, CAST(coalesce(entries, 0) AS BIGINT) AS entries, coalesce(gone, 0) AS gone,
       coalesce(entries, 0) = 0 AND NOT coalesce(moved, false) AS idle
FROM cycles c LEFT JOIN reg USING (cycle_no) LEFT JOIN per USING (cycle_no)
