-- One head per cycle and pair from the registry rows that name both ids.
WITH reg AS (
    SELECT r.cycle_no,
           CASE WHEN regexp_full_match(e->>'seq', '[0-9]+') THEN TRY_CAST(e->>'seq' AS BIGINT) END AS seq,
           CASE WHEN regexp_full_match(e->>'customerId', '[0-9]+') THEN TRY_CAST(e->>'customerId' AS BIGINT) END AS customer_id,
           CASE WHEN regexp_full_match(e->>'tenantId', '[0-9]+') THEN TRY_CAST(e->>'tenantId' AS BIGINT) END AS tenant_id,
           coalesce(CASE WHEN regexp_full_match(e->>'lastChangeId', '[0-9]+') THEN TRY_CAST(e->>'lastChangeId' AS BIGINT) END, 0) AS last_change_id
    FROM (SELECT cycle_no, unnest(json_extract(body, '$.entries[*]')) AS e FROM registry_pages) r
)
SELECT cycle_no, customer_id, tenant_id, max(last_change_id) AS head, min(seq) AS pair_order, count(*) AS "rows"
FROM reg WHERE customer_id IS NOT NULL AND tenant_id IS NOT NULL
GROUP BY cycle_no, customer_id, tenant_id
