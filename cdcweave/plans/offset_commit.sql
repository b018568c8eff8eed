-- Saved change offset per pair: the largest of the saved offset (1 if none), every
-- status-200 page's nextOffset (else its start) and, per 410 page, 1 + the pair's
-- registry head in that cycle.
WITH reg AS (
    SELECT r.cycle_no,
           CASE WHEN regexp_full_match(e->>'customerId', '[0-9]+') THEN TRY_CAST(e->>'customerId' AS BIGINT) END AS customer_id,
           CASE WHEN regexp_full_match(e->>'tenantId', '[0-9]+') THEN TRY_CAST(e->>'tenantId' AS BIGINT) END AS tenant_id,
           coalesce(CASE WHEN regexp_full_match(e->>'lastChangeId', '[0-9]+') THEN TRY_CAST(e->>'lastChangeId' AS BIGINT) END, 0) AS last_change_id
    FROM (SELECT cycle_no, unnest(json_extract(body, '$.entries[*]')) AS e FROM registry_pages) r
),
heads AS (
    SELECT cycle_no, customer_id, tenant_id, max(last_change_id) AS head
    FROM reg WHERE customer_id IS NOT NULL AND tenant_id IS NOT NULL GROUP BY ALL
),
moves AS (
    SELECT customer_id, tenant_id,
           coalesce(TRY_CAST(json_extract_string(body, '$.nextOffset') AS BIGINT), start_offset) AS moved
    FROM feed_pages WHERE status = 200
    UNION ALL
    SELECT f.customer_id, f.tenant_id, h.head + 1
    FROM feed_pages f JOIN heads h USING (cycle_no, customer_id, tenant_id) WHERE f.status = 410
),
pairs AS (
    SELECT customer_id, tenant_id FROM change_cursor UNION SELECT customer_id, tenant_id FROM feed_pages
),
saved AS (SELECT customer_id, tenant_id, max(next_change_offset) AS saved FROM change_cursor GROUP BY ALL),
moved AS (SELECT customer_id, tenant_id, max(moved) AS moved FROM moves GROUP BY ALL)
SELECT p.customer_id, p.tenant_id,
       greatest(coalesce(s.saved, 1), coalesce(m.moved, coalesce(s.saved, 1))) AS next_change_offset
FROM pairs p LEFT JOIN saved s USING (customer_id, tenant_id) LEFT JOIN moved m USING (customer_id, tenant_id)
