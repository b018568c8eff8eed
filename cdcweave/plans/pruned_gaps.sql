-- Per distinct 410 page: where the pull stood, where it resumed (registry head + 1) and the skipped count.
WITH reg AS (
    SELECT r.cycle_no,
           CASE WHEN regexp_full_match(e->>'customerId', '[0-9]+') THEN TRY_CAST(e->>'customerId' AS BIGINT) END AS customer_id,
           CASE WHEN regexp_full_match(e->>'tenantId', '[0-9]+') THEN TRY_CAST(e->>'tenantId' AS BIGINT) END AS tenant_id,
           coalesce(CASE WHEN regexp_full_match(e->>'lastChangeId', '[0-9]+') THEN TRY_CAST(e->>'lastChangeId' AS BIGINT) END, 0) AS last_change_id
    FROM (SELECT cycle_no, unnest(json_extract(body, '$.entries[*]')) AS e FROM registry_pages) r
),
heads AS (SELECT cycle_no, customer_id, tenant_id, max(last_change_id) + 1 AS resume_offset
          FROM reg WHERE customer_id IS NOT NULL AND tenant_id IS NOT NULL GROUP BY ALL),
gone AS (SELECT DISTINCT ON (fetch_id) * FROM feed_pages WHERE status = 410)
SELECT g.cycle_no, g.customer_id, g.tenant_id, g.start_offset AS from_offset, h.resume_offset,
       CASE WHEN h.resume_offset IS NOT NULL THEN greatest(h.resume_offset - g.start_offset, 0) END AS skipped
FROM gone g LEFT JOIN heads h USING (cycle_no, customer_id, tenant_id)
