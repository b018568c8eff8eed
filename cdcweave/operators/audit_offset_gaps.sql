-- Missing change-id ranges per pair over the stored audit plus the appended rows.
WITH pages AS (SELECT * FROM feed_pages WHERE status = 200 AND body IS NOT NULL),
entries AS (SELECT customer_id, tenant_id, unnest(json_extract(body, '$.entries[*]')) AS e FROM pages),
appended AS (
    SELECT customer_id, tenant_id,
           CASE WHEN regexp_full_match(e->>'id', '[0-9]+') THEN TRY_CAST(e->>'id' AS BIGINT) END AS change_id
    FROM entries WHERE (e->>'entityType') IS NOT NULL AND (e->>'action') IS NOT NULL
),
ids AS (
    SELECT DISTINCT customer_id, tenant_id, change_id FROM (
        SELECT customer_id, tenant_id, change_id FROM change_audit
        UNION ALL SELECT * FROM appended)
    WHERE change_id IS NOT NULL
),
nexts AS (
    SELECT *, lead(change_id) OVER (PARTITION BY customer_id, tenant_id ORDER BY change_id) AS next_id FROM ids
)
SELECT customer_id, tenant_id, change_id + 1 AS gap_start, next_id - 1 AS gap_end
FROM nexts WHERE next_id > change_id + 1
