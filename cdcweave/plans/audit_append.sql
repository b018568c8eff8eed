-- Rows appended to the audit: well-formed entries of all landed pages, first per
-- (customer_id, tenant_id, change_id) in apply order, not already in change_audit.
WITH pages AS (SELECT * FROM feed_pages WHERE status = 200 AND body IS NOT NULL),
entries AS (
    SELECT fetch_id, cycle_no, pair_order, page_no, customer_id, tenant_id,
           generate_subscripts(ents, 1) - 1 AS pos, unnest(ents) AS e
    FROM (SELECT *, json_extract(body, '$.entries[*]') AS ents FROM pages)
),
typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(e->>'id', '[0-9]+') THEN TRY_CAST(e->>'id' AS BIGINT) END AS change_id,
        e->>'entityType' AS entity_type, e->>'action' AS action,
        CASE WHEN regexp_full_match(e->>'entityId', '[0-9]+') THEN TRY_CAST(e->>'entityId' AS BIGINT) END AS entity_id,
        CASE WHEN regexp_full_match(e->>'activationId', '[0-9]+') THEN TRY_CAST(e->>'activationId' AS BIGINT) END AS activation_id,
        CASE WHEN regexp_full_match(e->>'txnId', '[0-9]+') THEN TRY_CAST(e->>'txnId' AS BIGINT) END AS txn_id,
        CASE WHEN regexp_full_match(e->>'changedAt', '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})')
             THEN TRY_CAST(e->>'changedAt' AS TIMESTAMPTZ) END AS changed_at,
        CASE WHEN regexp_full_match(e->>'changedBy', '[0-9]+') THEN TRY_CAST(e->>'changedBy' AS BIGINT) END AS changed_by,
        CAST(e->'machine' AS VARCHAR) AS payload, CAST(e->'human' AS VARCHAR) AS display_payload
    FROM entries
),
firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id, tenant_id, change_id
                                     ORDER BY cycle_no, pair_order, page_no, fetch_id, pos) AS rn
        FROM typed WHERE change_id IS NOT NULL AND entity_type IS NOT NULL AND action IS NOT NULL)
    WHERE rn = 1
)
SELECT change_id, customer_id, tenant_id, entity_type, entity_id, action, activation_id, txn_id,
       changed_at, changed_by, payload, display_payload
FROM firsts f
WHERE NOT EXISTS (SELECT 1 FROM change_audit a WHERE a.customer_id = f.customer_id
                  AND a.tenant_id = f.tenant_id AND a.change_id = f.change_id)
