-- Typed registry rows with both ids present; a missing lastChangeId is 0.
WITH reg AS (
    SELECT fetch_id, cycle_no, unnest(json_extract(body, '$.entries[*]')) AS e FROM registry_pages
),
typed AS (
    SELECT fetch_id, cycle_no,
           CASE WHEN regexp_full_match(e->>'seq', '[0-9]+') THEN TRY_CAST(e->>'seq' AS BIGINT) END AS seq,
           CASE WHEN regexp_full_match(e->>'customerId', '[0-9]+') THEN TRY_CAST(e->>'customerId' AS BIGINT) END AS customer_id,
           CASE WHEN regexp_full_match(e->>'tenantId', '[0-9]+') THEN TRY_CAST(e->>'tenantId' AS BIGINT) END AS tenant_id,
           coalesce(CASE WHEN regexp_full_match(e->>'lastChangeId', '[0-9]+') THEN TRY_CAST(e->>'lastChangeId' AS BIGINT) END, 0) AS last_change_id
    FROM reg
)
SELECT * FROM typed WHERE customer_id IS NOT NULL AND tenant_id IS NOT NULL
